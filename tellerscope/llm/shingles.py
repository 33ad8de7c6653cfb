"""Texts as sets of shingles: their distinct runs of consecutive words, A-Z in lower case."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tellerscope.llm.texts import GRAM_FACTOR, mix, split_words, text_slices, word_runs

SHINGLE_BITS = 52


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle values of every text, one text after another, and each text's set size."""
    words = split_words(column, lower=True)
    runs, whole = word_runs(words, width)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    single = words.hashes[words.first[short]].copy()
    for k in range(1, width - 1):
        more = counts[short] > k
        single[more] = single[more] * GRAM_FACTOR + words.hashes[words.first[short[more]] + k]
    values = np.concatenate([runs[whole], mix(single + counts[short].astype(np.uint64))]) >> np.uint64(64 - SHINGLE_BITS)
    text = np.concatenate([words.text[:len(runs)][whole], short]).astype(np.uint64)
    keys = np.sort(text << np.uint64(SHINGLE_BITS) | values)
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    sizes = np.bincount((keys >> np.uint64(SHINGLE_BITS)).astype(np.int64), minlength=len(column))
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), sizes


def sliced_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of batches with their texts' shingle sets, each of no more texts than the bits above a shingle can number."""
    for batch in text_slices(batches, max_rows=1 << 64 - SHINGLE_BITS):
        yield batch, *shingle_sets(batch.column("text"), width)


def set_ids(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for every set, equal for equal sets; sets begin at ``starts`` and none is empty."""
    return (np.add.reduceat(mix(values), starts) if len(starts) else np.zeros(0, np.uint64)).view(np.int64)
