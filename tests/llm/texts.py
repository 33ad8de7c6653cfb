"""Documents made up for the tests: near-copies, shared passages and odd rows."""

import random
import re

SCHEMA = "doc_id long, text string, lang string"
DOCUMENTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank", "en"),
    (2, "Alpha beta gamma delta, epsilon zeta.\nEta theta iota kappa lambda mu", "en"),
    (3, None, None), (4, "", "en"), (5, " \n\t ", None), (6, "One", "en"), (7, "one", "en"), (8, "Bêta! gamma ßß", "de"), (9, "###", None),
    (None, "alpha beta gamma delta epsilon zeta", "en"), (None, None, None), (1, "The quick brown fox jumps over the lazy dog near the river bank", "en"),
    (1, "another text under an id that is taken already", "en"),
]


def random_documents() -> list[tuple]:
    """The same documents at every call."""
    rng = random.Random(7)
    vocabulary = ["alpha", "beta", "gamma", "delta", "The", "of", "in", "x,", "y.", "zwölf", "A1"] + [f"w{k}" for k in range(60)]
    rows, passage = list(DOCUMENTS), rng.choices(vocabulary, k=15)
    for doc_id in range(20, 90):
        words = rng.choices(vocabulary, k=rng.randrange(3, 70))
        if doc_id % 4 == 0:  # a near-copy of an earlier text
            words = (rows[-3][1] or "").split() or words
            for _ in range(len(words) // 25):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if doc_id % 5 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((doc_id, "".join(w + rng.choice([" ", " ", "\n", "  "]) for w in words), "en"))
    return rows


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
