"""Find benchmark passages inside training documents with suffix arrays.

Every shard of the training text gets an array of its sorted word suffixes.
Each suffix of each benchmark item is looked up in it by binary search, which
gives its longest verbatim match and all places of a match. No document leaves
its task. Words that no benchmark item has cannot match, so they part a
document into runs, and runs shorter than the shortest window are left out.

A window is ``window`` consecutive words of an item; an item of fewer words, but
not none, is one window. Words are runs of ASCII letters, ASCII digits and
non-ASCII characters, with A-Z in lower case. A null text has no words. The
benchmark is read in blocks of bounded size, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerscope.llm.texts import NOT_ALPHANUMERIC, split_words, text_slices

MATCHES_TYPE = "struct<n_words:long,longest:long,items:array<string>,spans:array<struct<start:long,length:long>>>"
MATCHES_ARROW = pa.struct([
    ("n_words", pa.int64()), ("longest", pa.int64()), ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
])


@dataclass
class BenchmarkBlock:
    """Words of some benchmark items as codes from 1, items parted by 0, and the windows among them."""

    vocabulary: np.ndarray
    codes: np.ndarray
    names: list[str]
    window_at: np.ndarray
    window_size: np.ndarray
    window_item: np.ndarray

    @classmethod
    def of(cls, names: list[str], texts: list[str], window: int) -> BenchmarkBlock:
        words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        vocabulary, codes = np.unique(words.hashes, return_inverse=True)
        counts = np.diff(words.first)
        codes = np.append(np.insert(codes + 1, words.first[:-1], 0), 0)
        sizes = np.minimum(counts, window)
        number = np.where(counts > 0, counts - sizes + 1, 0)
        item = np.repeat(np.arange(len(names)), number)
        within = np.arange(len(item)) - np.repeat(np.cumsum(number) - number, number)
        return cls(vocabulary, codes, names, (words.first[:-1] + np.arange(len(names)) + 1)[item] + within, sizes[item], item)


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; a suffix ends at the next 0, and ``codes`` ends with 0.

    Ranks by the first 1, 2, 4 ... words are refined until they stay the same.
    """
    ends = np.flatnonzero(codes == 0)
    left = ends[np.searchsorted(ends, np.arange(len(codes)))] - np.arange(len(codes))
    _, rank = np.unique(codes, return_inverse=True)
    width = 1
    while width < left.max(initial=0):
        after = np.zeros_like(rank)
        after[:-width] = rank[width:]
        after[left <= width] = 0
        before = rank.max()
        _, rank = np.unique(rank * (before + 1) + after, return_inverse=True)
        if rank.max() == before:
            break
        width *= 2
    order = np.argsort(rank, kind="stable")
    return order[len(ends):]


def common_words(one: np.ndarray, at: np.ndarray, other: np.ndarray, place: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
    """How many words two suffixes share from their starts, ``most`` at most."""
    shared, going = np.zeros(len(at), np.int64), np.arange(len(at))
    while len(going):
        a, b = one[at[going] + shared[going]], other[place[going] + shared[going]]
        same = (a == b) & (a != 0)
        if most is not None:
            same &= shared[going] < most[going]
        going = going[same]
        shared[going] += 1
    return shared


def search(shard: np.ndarray, order: np.ndarray, items: np.ndarray, at: np.ndarray, size: np.ndarray | None = None, after: bool = False) -> np.ndarray:
    """Binary search of every item suffix among the shard's sorted suffixes.

    With ``size`` only so many words count, and ``after`` gives the place behind
    those that are equal.
    """
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        place, own = order[middle], at[open_]
        shared = common_words(shard, place, items, own, None if size is None else size[open_])
        less = shard[place + shared] < items[own + shared]
        if size is not None:
            less = np.where(shared == size[open_], after, less)
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


def _match_slice(column: pa.Array, block: BenchmarkBlock, earlier: list[dict | None]) -> list[dict]:
    """Matches of one shard's documents, joined with those of earlier blocks."""
    words = split_words(column, NOT_ALPHANUMERIC, lower=True)
    counts = np.diff(words.first)
    found = [{"n_words": n, "longest": 0, "items": set(), "spans": []} for n in counts.tolist()]
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    for k, old in enumerate(earlier):
        if old:
            found[k] |= {"longest": old["longest"], "items": set(old["items"])}
            for span in old["spans"]:
                covered[words.first[k] + span["start"]] += 1
                covered[words.first[k] + span["start"] + span["length"]] -= 1
    if len(block.vocabulary) and len(words.hashes):
        near = np.minimum(np.searchsorted(block.vocabulary, words.hashes), len(block.vocabulary) - 1)
        known = np.flatnonzero(block.vocabulary[near] == words.hashes)
        runs = np.flatnonzero(np.diff(known, prepend=-2) != 1)
        runs = np.union1d(runs, np.flatnonzero(np.diff(words.text[known], prepend=-1))).astype(np.int64)
        sizes = np.diff(np.append(runs, len(known)))
        kept = sizes >= block.window_size.min(initial=1 << 60)
        if kept.any():
            place = known[np.repeat(kept, sizes)]
            cuts = np.cumsum(sizes[kept])
            shard, place = np.insert(near[place] + 1, cuts, 0), np.insert(place, cuts, -1)
            order = suffix_array(shard)
            at, size, item = block.window_at, block.window_size, block.window_item
            low = search(shard, order, block.codes, at)
            best = np.maximum(*(common_words(shard, order[np.clip(k, 0, len(order) - 1)], block.codes, at) for k in (low - 1, low)))
            hit = np.flatnonzero(best >= size)
            at, size, item = at[hit], size[hit], item[hit]
            begin = search(shard, order, block.codes, at, size)
            number = search(shard, order, block.codes, at, size, after=True) - begin
            each = np.repeat(np.arange(len(hit)), number)
            where = order[np.repeat(begin - (np.cumsum(number) - number), number) + np.arange(len(each))]
            longest = common_words(shard, where, block.codes, at[each])
            np.add.at(covered, place[where], 1)
            np.add.at(covered, place[where] + size[each], -1)
            pairs = np.stack([words.text[place[where]], item[each], longest], axis=1)
            pairs = pairs[np.lexsort((-pairs[:, 2], pairs[:, 1], pairs[:, 0]))]
            first = np.any(np.diff(pairs[:, :2], axis=0, prepend=-1), axis=1)
            for text, own, length in pairs[first].tolist():
                found[text]["items"].add(block.names[own])
                found[text]["longest"] = max(found[text]["longest"], length)
    inside = np.cumsum(covered[:-1]) > 0
    opens = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]) | np.isin(np.arange(len(inside)), words.first) & inside)
    closes = np.append(opens[1:], len(inside)) if len(opens) else opens
    total = np.concatenate([[0], np.cumsum(inside)])
    for start, length, text in zip(opens.tolist(), (total[closes] - total[opens]).tolist(), words.text[opens].tolist()):
        found[text]["spans"].append({"start": start - int(words.first[text]), "length": length})
    return [x | {"items": sorted(x["items"])} for x in found]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` with a column ``matches`` (one of that name is replaced).

    It holds the document's number of words, its longest verbatim match, the
    ids of the items with a window in it (sorted as text) and the word spans
    that windows cover. Items without an id are searched for as item ``''``.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    out = docs.withColumn("matches", F.lit(None).cast(MATCHES_TYPE))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k).orderBy("name", "text").collect()
        shared = spark.sparkContext.broadcast(BenchmarkBlock.of([x["name"] for x in rows], [x["text"] for x in rows], window))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                place = batch.schema.get_field_index("matches")
                found = _match_slice(batch.column("text"), shared.value, batch.column(place).to_pylist())
                yield batch.set_column(place, "matches", pa.array(found, MATCHES_ARROW))

        out = out.mapInArrow(match, out.schema)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, unchanged."""
    return benchmark_matches(docs, benchmark, window).where("size(matches.items) = 0").select(*docs.columns)
