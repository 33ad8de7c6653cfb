"""Words and word sequences of many texts at once, as numpy arrays.

Arrow hands a batch of strings over as one run of UTF-8 bytes. The functions
here split that run into words and give every word a 64-bit hash without a
Python step per word, so whole texts of any length are read at memory speed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 19
GRAM_FACTOR = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF95

# Bytes that part words: the ASCII blanks, or everything but digits, letters and non-ASCII text, or digits as well.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
NOT_LETTERS = np.zeros(256, bool)
NOT_LETTERS[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True

STOPPABLE = np.zeros(256, bool)
STOPPABLE[[*range(65, 91), *range(97, 123)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * GRAM_FACTOR)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, for positions below ``size``."""
    if len(_powers[0]) < size:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of some texts in order: byte bounds, the text each lies in, and hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # first word of every text, and the number of words at the end

    def word(self, k: int) -> str:
        return self.data[self.starts[k]:self.ends[k]].tobytes().decode()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20, max_rows: int = 1 << 30):
    """Cut Arrow batches so that the texts of a slice hold about ``max_bytes``; a longer text is a slice alone."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(lengths, dtype=np.int64), 0
        while begin < batch.num_rows:
            limit = (total[begin - 1] if begin else 0) + max_bytes
            end = min(begin + max_rows, max(begin + 1, int(np.searchsorted(total, limit, side="right"))))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column (null: empty) and the offsets of its texts in them."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False, stops: bytes = b"") -> Words:
    """Words of every text of a string column; with ``lower`` the hashes ignore the case of A-Z.

    A byte of ``stops`` that follows an ASCII letter begins a word of its own.
    """
    data, offsets = text_bytes(column)
    starts, ends = word_bounds(data, offsets, ~(separators[LOWER] if lower else separators)[data], stops)
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(data, starts, ends, text, _hash_words(data, starts, ends, lower), first)


def numbered_words(column: pa.Array, inside: np.ndarray, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a string column, the number in them of every word, and the first word of every text.

    ``inside`` tells which bytes of the column's text belong to words. Words are told apart by their text, not by a hash.
    """
    data, offsets = text_bytes(column)
    starts, ends = word_bounds(data, offsets, inside)
    letters = (LOWER[data] if lower else data)[inside]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, stops: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of ``inside`` within one text."""
    bounds = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[bounds] = inside[bounds]
    closes[:-1] &= ~inside[1:]
    closes[bounds[1:] - 1] = inside[bounds[1:] - 1]
    if stops:
        cuts = np.flatnonzero(STOPPABLE[data[:-1]] & np.isin(data[1:], np.frombuffer(stops, np.uint8)) & ~opens[1:])
        opens[cuts + 1] = closes[cuts] = True
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    values = BYTE_VALUES[LOWER] if lower else BYTE_VALUES
    out, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        begin = starts[k]
        stop = max(k + 1, int(np.searchsorted(ends, begin + BLOCK, side="right")))
        size = int(ends[stop - 1] - begin)
        powers, inverses = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[begin:begin + size]] * powers[:size], out=sums[1:])
        first, last = starts[k:stop] - begin, ends[k:stop] - begin
        out[k:stop] = (sums[last] - sums[first]) * inverses[first]
        k = stop
    return mix(out)


def word_beginnings(words: Words, size: int, lower: bool = False) -> np.ndarray:
    """Hash of the first ``size`` bytes of every word, as hashed for a word of just those."""
    return _hash_words(words.data, words.starts, np.minimum(words.starts + size, words.ends), lower)


def word_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` consecutive words from each position, and whether they lie in one text."""
    count = max(0, len(words.hashes) - length + 1)
    out = words.hashes[:count].copy()
    for k in range(1, length):
        out *= GRAM_FACTOR
        out += words.hashes[k:k + count]
    return mix(out), words.text[:count] == words.text[length - 1:length - 1 + count]
