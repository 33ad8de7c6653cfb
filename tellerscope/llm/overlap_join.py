"""Exact similarity join of texts by T-occurrence search in inverted lists.

A text is the set of its distinct shingles. For a set of n shingles, any partner
shares at least T of them, so only sets that occur in T of its n inverted lists
matter. As in DivideSkip, the longest lists are set aside: the short ones are
merged, which leaves few candidates, and those are looked up in the long lists
by binary search. A set stays if it reaches the overlap that both sizes require.

To search in parallel, sets are first brought together without losing a pair.
The shingles are dealt by hash into more parts than two similar sets of that
size can have differences, so such sets agree in a whole part. Sets that agree in
one are joined into clusters, and each cluster has inverted lists of its own.
Clusters too large for a task are cut in blocks; every two blocks meet in one.
Only links that join two groups are handed on, never all pairs.

Rows: a text with fewer words than a shingle is one shingle; a text without
words, or null, has the empty set and is linked with nothing. Repeated rows are
equal sets. A row without ``doc_id`` takes part but never names a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerscope.llm.shingles import set_ids, sliced_sets
from tellerscope.llm.texts import GRAM_FACTOR, mix
from tellerscope.operators.components import connected_components
from tellerscope.session import ensure_checkpoint_dir

BUCKET_BYTES = 8 << 20
BLOCK_SHINGLES = 2_000_000


@cache
def size_classes(percent: int) -> np.ndarray:
    """Lowest sizes of classes such that similar sets lie in one class or in two neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def part_keys(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all parts of every (non-empty) set: ``(set, key)``. Similar sets share a key.

    A set is dealt once for partners up to its own size class and once for those
    in the next, into a number of spare parts more than it needs. It leaves out as
    many, those of the fewest shingles: a part of one or two is often just a piece
    of a common line. Similar sets agree in one part more than that, and the
    largest of these is left out by neither.
    """
    bounds, starts = size_classes(percent), np.cumsum(sizes) - sizes
    own, spread = np.searchsorted(bounds, sizes, side="right") - 1, mix(values + np.uint64(7)) >> np.uint64(32)
    weights, found = mix(values * GRAM_FACTOR), []
    for family in (own, own + 1):
        differences = 2 * (bounds[family + 1] - 1) * (100 - percent) // (100 + percent)
        spare = 1 + differences // 3
        parts = differences + 1 + spare
        first = np.cumsum(parts) - parts
        at = np.repeat(first, sizes) + (spread * np.repeat(parts, sizes).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(parts.sum(), np.uint64)
        np.add.at(sums, at, weights)
        row = np.repeat(np.arange(len(sizes)), parts)
        place = np.arange(len(sums)) - first[row]
        keys = mix(sums + mix((place + (family[row] << 40)).astype(np.uint64)))
        order = np.lexsort((keys, np.bincount(at, minlength=len(sums)), row))
        use = order[place >= spare[row]]
        found.append((row[use], keys[use]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _lowest_links(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys once each with their lowest id, and distinct links from the other ids with that key to it."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    low = np.repeat(ids[first], np.diff(np.append(first, len(keys))))
    apart = ids != low
    return keys[first], ids[first], np.unique(np.stack([ids[apart], low[apart]], axis=1), axis=0)


def _met_sets(docs: DataFrame, width: int, percent: int, buckets: int) -> DataFrame:
    """Links ``(src, dst)`` between sets that share a key; they connect all sets of a key."""

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values, sizes in sliced_sets(batches, width):
            sizes = sizes[sizes > 0]
            row, keys = part_keys(values, sizes, percent)
            keys, ids, links = _lowest_links(keys, set_ids(values, np.cumsum(sizes) - sizes)[row])
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            filled, first = np.unique(bucket[order], return_index=True)
            cuts = np.append(first, len(keys)).tolist()
            columns = [[x[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for x in (keys, ids)]
            known = [x.tobytes() for x in np.array_split(links, max(1, len(filled)))][:len(filled)]
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), *(pa.array(x, pa.binary()) for x in (*columns, known))], ["bucket", "keys", "ids", "known"])

    def link(rows: pa.Table) -> pa.Table:
        keys, ids, known = (np.frombuffer(b"".join(rows.column(x).to_pylist()), kind) for x, kind in (("keys", np.uint64), ("ids", np.int64), ("known", np.int64)))
        links = np.unique(np.concatenate([_lowest_links(keys, ids)[2], known.reshape(-1, 2)]), axis=0)
        return pa.table([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())], ["src", "dst"])

    packed = docs.select("text").mapInArrow(ship, "bucket long, keys binary, ids binary, known binary")
    return packed.groupBy("bucket").applyInArrow(link, "src long, dst long")


class InvertedLists:
    """For every shingle the sets that have it, smallest set first."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        """``tokens`` are those of ``rows``, one set after another; ``rows`` rise with ``sizes``."""
        self.rows, self.sizes = rows, sizes
        self.keys = np.sort(tokens * len(rows) + np.repeat(np.arange(len(rows)), sizes))

    def search(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """Sets whose similarity to the set of ``tokens`` reaches ``percent``."""
        size, number = len(tokens), len(self.rows)
        low, high = np.searchsorted(self.sizes, [-(-size * percent // 100), size * 100 // percent + 1])
        if low == high:
            return self.rows[:0]
        begin, end = np.searchsorted(self.keys, tokens * number + low), np.searchsorted(self.keys, tokens * number + high)
        order = np.argsort(end - begin, kind="stable")
        tokens, begin, lengths = tokens[order], begin[order], (end - begin)[order]
        least = -(-percent * (size + int(self.sizes[low])) // (100 + percent))
        # The more an entry of a long list costs to merge, the more lists are looked up instead.
        aside = min(least - 1, int(least / (0.01 * np.log2(1 + lengths[-1]) + 1)))
        short = lengths[:size - aside]
        merged = self.keys[np.repeat(begin[:size - aside] - (np.cumsum(short) - short), short) + np.arange(short.sum())] % number
        shared = np.bincount(merged, minlength=high)[low:]
        needed = -(-percent * (size + self.sizes[low:high]) // (100 + percent))
        maybe = np.flatnonzero(shared >= needed - aside)
        shared = shared[maybe]
        if aside and len(maybe):
            wanted = tokens[size - aside:, None] * number + low + maybe
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            shared = shared + (self.keys[at] == wanted).sum(axis=0)
        return self.rows[low + maybe[shared >= needed[maybe]]]


def linked_sets(ids: np.ndarray, values: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets alike to ``percent``, directly or through others.

    Every set reached searches those not yet reached, whose lists are built anew when half are gone.
    """
    sizes = np.array([len(x) for x in values])
    order = np.argsort(sizes, kind="stable")
    ids, sizes = ids[order], sizes[order]
    _, tokens = np.unique(np.concatenate([values[k] for k in order]), return_inverse=True)
    sets = np.split(tokens, np.cumsum(sizes)[:-1])
    left, links = np.ones(len(ids), bool), []
    lists = InvertedLists(tokens, sizes, np.arange(len(ids)))
    for root in range(len(ids)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue and left.any():
            if 2 * left.sum() < len(lists.rows):
                rest = np.flatnonzero(left)
                lists = InvertedLists(np.concatenate([sets[k] for k in rest]), sizes[rest], rest)
            near = lists.search(sets[queue.pop()], percent)
            near = near[left[near]]
            left[near] = False
            links += [(int(ids[root]), int(k)) for k in ids[near]]
            queue += near.tolist()
    return links


def _block_pairs(blocks: Column) -> Column:
    """Pairs of blocks in which a set meets the others of its cluster, its own block being given by its id."""
    own = F.pmod(F.xxhash64("set_id"), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.struct(F.least(own, k).alias("low"), F.greatest(own, k).alias("high")))


def _searched(texts: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links of all similar sets of each cluster; ``clusters`` is (ref, set_id, cluster, blocks) and ``texts`` (ref, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values, sizes in sliced_sets(batches, width):
            starts, full = np.cumsum(sizes) - sizes, sizes > 0
            same = np.zeros(len(sizes), bool)
            same[full] = set_ids(values, starts[full]) == batch.column("set_id").to_numpy()[full]
            sets = [values[begin:begin + size].tobytes() for begin, size in zip(starts[same].tolist(), sizes[same].tolist())]
            own = [batch.column(x).filter(pa.array(same)) for x in ("cluster", "blocks", "set_id")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(sets, pa.binary())], ["cluster", "blocks", "set_id", "shingles"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id")
        values = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        return pd.DataFrame(linked_sets(rows["set_id"].to_numpy(), values, percent), columns=["src", "dst"])

    sets = texts.join(clusters, "ref").select("cluster", "blocks", "set_id", "text").mapInArrow(read, "cluster long, blocks long, set_id long, shingles binary")
    dealt = sets.withColumn("pair", F.explode(_block_pairs(F.col("blocks")))).select("cluster", "pair", "set_id", "shingles")
    return dealt.groupBy("cluster", "pair").applyInPandas(search, "src long, dst long")


def overlap_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every row.

    Texts are linked if the shared shingles are at least ``percent`` of all in
    both. ``component_id`` is the smallest id that links reach.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = F.col("doc_id").cast("long")
    texts = docs.select(F.coalesce(own, F.xxhash64("text")).alias("ref"), own.alias("doc_id"), "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values, sizes in sliced_sets(batches, width):
            ids = np.zeros(len(sizes), np.int64)
            ids[sizes > 0] = set_ids(values, (np.cumsum(sizes) - sizes)[sizes > 0])
            yield pa.RecordBatch.from_arrays([batch.column("ref"), batch.column("doc_id"), pa.array(sizes), pa.array(ids)], ["ref", "doc_id", "n_shingles", "set_id"])

    rows = texts.mapInArrow(read, "ref long, doc_id long, n_shingles long, set_id long").checkpoint()
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("ref").alias("ref"), F.max("n_shingles").alias("size"))
    # As many bytes as parts of sets take, two of every seven shingles or so.
    shipped = 5 * (rows.agg(F.sum("n_shingles")).first()[0] or 0)
    buckets = max(-(-shipped // BUCKET_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    clusters = connected_components(_met_sets(texts, width, percent, buckets)).withColumnsRenamed({"node": "set_id", "component": "cluster"})
    sized = clusters.join(sets, "set_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    links = _searched(texts.select("ref", "text"), sized.join(blocks, "cluster").select("ref", "set_id", "cluster", "blocks"), width, percent)
    groups = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "group"})
    placed = sets.join(groups, "set_id", "left").select("set_id", "first_id", F.coalesce("group", "set_id").alias("group"))
    names = placed.join(placed.groupBy("group").agg(F.min("first_id").alias("component_id")), "group").select("set_id", "component_id")
    found = rows.withColumn("set_id", F.when(F.col("n_shingles") > 0, F.col("set_id"))).join(names, "set_id", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
