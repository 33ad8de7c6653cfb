"""The overlap join against comparing all pairs, on small tables made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tellerscope.llm import overlap_join
from tests.llm.texts import SCHEMA, random_documents


def plain_sets(texts: list, width: int) -> list[frozenset]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(frozenset(tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset())
    return sets


def plain_groups(sets: list[frozenset], percent: int) -> list[int]:
    group = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if group[a] != group[b] and one and other and 100 * len(one & other) >= percent * len(one | other):
                group = [group[b] if x == group[a] else x for x in group]
    return group


def edited_documents() -> list[tuple]:
    """Chains of versions, each with a few words changed, of texts from 4 to 300 words."""
    rng, rows = random.Random(11), random_documents()
    for size in (4, 7, 8, 12, 20, 33, 60, 110, 300):
        for _ in range(3):
            words = [f"v{rng.randrange(900)}" for _ in range(size)]
            for _ in range(6):
                rows.append((1000 + len(rows), " ".join(words), None))
                for _ in range(rng.randrange(1 + size // 25 + 1)):
                    words[rng.randrange(len(words))] = f"v{rng.randrange(900)}"
                if rng.random() < 0.3:
                    words.append("end")
    return rows


@pytest.mark.parametrize("width, percent, block", [(4, 85, None), (2, 80, 100), (5, 80, None)])
def test_join_matches_all_pairs(spark, monkeypatch, width, percent, block):
    if block:
        monkeypatch.setattr(overlap_join, "BLOCK_SHINGLES", block)
    rows = edited_documents()
    sets = plain_sets([text for _, text, _ in rows], width)
    group, lowest = plain_groups(sets, percent), {}
    for k, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            lowest[group[k]] = min(doc_id, lowest.get(group[k], doc_id))
    wanted = Counter((r[0], len(sets[k]), lowest.get(group[k]) if sets[k] else r[0]) for k, r in enumerate(rows))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert Counter(tuple(r) for r in overlap_join.overlap_components(docs, width, percent).collect()) == wanted


def test_join_of_nothing(spark):
    assert overlap_join.overlap_components(spark.createDataFrame([], SCHEMA)).collect() == []


def test_similar_sets_share_a_part():
    """Sets with as many differences as the similarity allows, at every size."""
    rng = np.random.default_rng(1)
    for size in [*range(1, 130), 500, 4000]:
        for more in range(0, size * 15 // 85 + 1, max(1, size // 20)):
            base = rng.choice(1 << 52, size + more, replace=False).astype(np.uint64)
            lost = max(0, (15 * size - 85 * more) // 100) if more else 0
            one, other = base[:size], base[lost:]
            if 100 * (size - lost) < 85 * (size + more):
                continue
            row, keys = overlap_join.part_keys(np.concatenate([one, other]), np.array([len(one), len(other)]), 85)
            assert np.intersect1d(keys[row == 0], keys[row == 1]).size


def test_a_common_line_brings_few_sets_together():
    """Sets that share a tenth of their shingles, as texts with the same footer do."""
    rng = np.random.default_rng(2)
    line = rng.choice(1 << 52, 28, replace=False)
    sets = [np.sort(np.append(line, rng.choice(1 << 52, 252, replace=False))).astype(np.uint64) for _ in range(500)]
    row, keys = overlap_join.part_keys(np.concatenate(sets), np.full(500, 280), 85)
    _, found, times = np.unique(keys, return_inverse=True, return_counts=True)
    assert len(np.unique(row[times[found] > 1])) < 150
