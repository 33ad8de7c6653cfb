"""Spelling variants against comparing all pairs of words, on small texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tellerscope.llm import spellings


def is_near(one: str, other: str) -> bool:
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(texts: list, min_length: int, min_count: int) -> set[tuple]:
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    counts = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    near = {word: [x for x in counts if is_near(word, x)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    found = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return found


@pytest.fixture(scope="module")
def texts():
    """Words of few syllables, so that many are near, with mistakes; some so frequent that forms follow one another."""
    rng = random.Random(3)
    syllables = ["tion", "con", "é", "ÿa", "in", "a", "ß", "ment", "Ver"]
    words = ["".join(rng.choice(syllables) for _ in range(rng.randrange(2, 6))) for _ in range(300)]
    words += ["referencing"] * 300 + ["referencin"] * 25 + ["eferencin"] * 2 + ["aaaaaaa"] * 2 + ["aaaaaaaa"] * 3 + ["x" * 5000] * 2 + ["x" * 5001] * 30
    for word in rng.choices(words[:300], k=900):
        at = rng.randrange(len(word))
        words += [word, word[:at] + rng.choice(["", "e", "É", word[at] * 2]) + word[at + 1:]]
    rng.shuffle(words)
    return [None, "", "7 ×÷ Ł", *(" ".join(words[k:k + 40]) + rng.choice([".", "1", "ā"]) for k in range(0, len(words), 40))]


@pytest.mark.parametrize("share", [3, 2000])
def test_variants_match_all_pairs(spark, texts, share, monkeypatch):
    monkeypatch.setattr(spellings, "DICTIONARY_SHARE", share)
    docs = spark.createDataFrame([(text, "extra") for text in texts], "text string, word string").repartition(3)
    for length in (4, 7):
        found = [tuple(r) for r in spellings.spelling_variants(docs, length).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_variants(texts, length, 2)


def test_variants_of_nothing(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
