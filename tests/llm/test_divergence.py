"""Source divergence against brute force, on small tables made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tellerscope.llm import divergence
from tests.llm.texts import random_documents

SCHEMA = "doc_id long, text string, lang string, source string, value long"


def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """The same by counting in dictionaries; rows are (text, lang, source)."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()

    def ranked(lang, source, part, values, last=None):
        order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
        found.update((lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(order))

    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in documents[lang].items() if n >= least]
        own = {source: c for (x, source), c in counts.items() if x == lang}

        def shares(count):
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 5) // (total + 5 * len(kept)) for term in kept}

        usual, of = shares(sum(own.values(), Counter())), {source: shares(count) for source, count in own.items()}
        for source, share in of.items():
            ranked(lang, source, "pair", {x: sum(abs(share[t] - other[t]) for t in kept) for x, other in of.items() if x != source})
            ranked(lang, source, "term", {t: share[t] - usual[t] for t in kept if own[source][t] and share[t] > usual[t]}, top)
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    texts = [text for _, text, _ in random_documents()] * 3 + ["Straße straße ÉTÉ été x1y", "퟿ \x7f@", None, "", "7 8 9"]
    picked = [(text, [None, "en", "", "de"][rng.integers(4)], [None, "a", "b", "é", "B"][rng.integers(5)]) for text in texts]
    return [*picked, ("only here", "fr", "a"), (None, "fr", "z")]


@pytest.mark.parametrize("bound", [None, 1])
def test_divergence_matches_counting(spark, rows, bound, monkeypatch):
    if bound:  # many shards, many passes, small blocks, and counts handed on at once
        for name, value in {"SHARD_TERMS": 7, "TERMS_AT_ONCE": 30, "BLOCK_SLOTS": 3, "HELD_COUNTS": 5}.items():
            monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame([(k, *row, 0) for k, row in enumerate(rows)], SCHEMA).repartition(3)
    found = [tuple(r) for r in divergence.source_divergence(docs, 4, 5).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, 4, 5)


def test_divergence_of_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_perfect_hash_is_minimal():
    for size in (0, 1, 2, 1000):
        hashes = divergence.hash_terms([f"t{k}" for k in range(size)])
        found = divergence.find_slots(hashes, *divergence.perfect_hash(hashes))
        assert sorted(found.tolist()) == list(range(size))
