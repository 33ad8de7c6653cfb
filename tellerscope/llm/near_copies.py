"""Groups of near-copies: a set similarity join by chosen paths, confirmed on full sets.

A document is the set of its distinct shingles (runs of ``width`` words, A-Z in
lower case). Equal sets are one set from the start. Independent trees branch
the sets: at every node one or two of the minwise tokens are selected, and a set
goes on to the child named by its own token there, so sets stay together as
often as they are alike. The leaves are small and compared exhaustively by
sketch. Sets that meet as possible near-copies form a cluster, and within every
cluster the full sets are compared, so each link is exact.

The depth of the trees follows the number of documents, and the number of trees
follows from the depth and the recall asked for. Clusters too large for a task
are dealt in blocks, each pair of blocks to a task of its own. Only links that
join two groups are handed on, never all pairs.

Rows: a text with fewer words than a shingle is one shingle; a text without
words, or null, has the empty set and is linked with nothing. Rows that share a
``doc_id`` are one document for ``kept``. A row without ``doc_id`` never names
its group; if no row of a group has an id, one of them is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerscope.llm.shingles import SHINGLE_BITS, set_ids, sliced_sets
from tellerscope.llm.texts import GRAM_FACTOR, mix
from tellerscope.operators.components import connected_components
from tellerscope.session import ensure_checkpoint_dir

TOKENS = 128
SECOND_BRANCH = 0.25
CHUNK_ROWS = 50_000
BLOCK_SHINGLES = 2_000_000


def minwise_tokens(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``TOKENS`` minwise tokens of every set, as (token, set)."""
    factors = mix(np.arange(2 * TOKENS, dtype=np.uint64) + np.uint64(99)).astype(np.uint32)
    short, out = (values >> np.uint64(SHINGLE_BITS - 32)).astype(np.uint32), np.empty((TOKENS, len(starts)), np.uint32)
    for k in range(TOKENS):
        out[k] = np.minimum.reduceat(short * (factors[2 * k] | np.uint32(1)) + factors[2 * k + 1], starts)
    return out


def survival(depth: int, similarity: float) -> float:
    """Chance that a pair of this similarity shares a leaf of one tree."""
    together = 1.0
    for _ in range(depth):
        apart = 1 - similarity * together
        together = 1 - (1 - SECOND_BRANCH) * apart - SECOND_BRANCH * apart * apart
    return together


def leaves(tokens: np.ndarray, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves that every set reaches in all trees: (set, node) pairs."""
    number = tokens.shape[1]
    own = np.tile(np.arange(number), trees)
    node = mix(np.repeat(np.arange(trees, dtype=np.uint64), number))
    for _ in range(depth):
        chosen = (node % np.uint64(TOKENS)).astype(np.int64)
        step = 1 + (node >> np.uint64(20)) % np.uint64(TOKENS - 1)
        both = np.flatnonzero((node >> np.uint64(40)) % np.uint64(100) < int(100 * SECOND_BRANCH))
        other = (chosen[both] + step[both].astype(np.int64)) % TOKENS
        own, node, chosen = np.append(own, own[both]), np.append(node, node[both]), np.append(chosen, other)
        node = mix(node * GRAM_FACTOR + (tokens[chosen, own].astype(np.uint64) << np.uint64(8)) + chosen.astype(np.uint64))
    return own, node


def _sketches(tokens: np.ndarray) -> np.ndarray:
    """One bit of every token, as (set, 2) words of 64 bits."""
    bits = (tokens * np.uint32(0x9E3779B1) >> np.uint32(31)).astype(np.uint8)
    return np.packbits(bits, axis=0).T.copy().view(np.int64)


def _apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)).sum(axis=-1)


def most_apart(similarity: float) -> int:
    """Sketch bits in which a pair of this similarity differs at most (but for one in 100,000)."""
    share = (1 - similarity) / 2
    return math.ceil(TOKENS * share + 4.3 * math.sqrt(TOKENS * share * (1 - share)))


def _alike_in_node(sketches: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Links that join all rows of a node which are alike directly or through others.

    Each row reached is compared with all rows not yet reached, and only those.
    """
    rest = np.arange(len(sketches))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            row = queue.pop()
            near = _apart(sketches[rest], sketches[row]) <= limit
            yield from ((row, other) for other in rest[near].tolist())
            queue += rest[near].tolist()
            rest = rest[~near]


def _block_pairs(blocks: Column) -> Column:
    """All pairs of blocks that a set takes part in, its own block being given by its id."""
    own = F.pmod(F.xxhash64("set_id"), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.struct(F.least(own, k).alias("low"), F.greatest(own, k).alias("high")))


def _candidates(nodes: DataFrame, similarity: float) -> DataFrame:
    """Links between sets that share a leaf and have like sketches; ``nodes`` is (node, set_id, a, b)."""
    limit = most_apart(similarity)

    def compare(rows: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        """Links of all complete nodes, and the rows of the last one to go on with."""
        node, ids = rows.column("node").to_numpy(), rows.column("set_id").to_numpy()
        sketches = np.stack([rows.column("a").to_numpy(), rows.column("b").to_numpy()], axis=1)
        cuts = np.append(np.flatnonzero(np.diff(node, prepend=~node[:1])), len(node))
        sizes = np.diff(cuts)
        pairs = []
        small = np.repeat(np.where(sizes <= 8, sizes, 0), sizes)
        for k in range(1, 8):
            at = np.flatnonzero(small[k:] > k)
            at = at[node[at] == node[at + k]]
            at = at[_apart(sketches[at], sketches[at + k]) <= limit]
            pairs.append(np.stack([at, at + k], axis=1))
        for group in np.flatnonzero(sizes > 8).tolist():
            own = list(_alike_in_node(sketches[cuts[group]:cuts[group + 1]], limit))
            pairs.append(np.array(own, np.int64).reshape(-1, 2) + cuts[group])
        pairs = np.concatenate(pairs)
        links = pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["src", "dst"])
        last = np.arange(cuts[-2], len(node)) if len(node) else np.arange(0)
        return links, rows.take(last)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            size += batch.num_rows
            if size > CHUNK_ROWS:
                links, last = compare(pa.concat_tables(held).combine_chunks())
                yield links
                held, size = [last], 0
        if held:
            yield compare(pa.concat_tables(held).combine_chunks())[0]

    # Larger nodes are dealt in blocks, and every pair of blocks meets in a node of its own.
    large = nodes.groupBy("node").count().where(F.col("count") > CHUNK_ROWS).select("node", F.ceil(F.col("count") / CHUNK_ROWS).alias("blocks"))
    met = F.transform(_block_pairs(F.col("blocks")), lambda pair: F.xxhash64("node", pair))
    dealt = nodes.join(F.broadcast(large), "node", "left").withColumn("node", F.explode(F.when(F.col("blocks").isNull(), F.array("node")).otherwise(met)))
    return dealt.drop("blocks").repartition("node").sortWithinPartitions("node", "set_id").mapInArrow(link, "src long, dst long").distinct()


def linked_sets(ids: np.ndarray, values: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that join all sets whose similarity reaches ``similarity``, directly or through others.

    A set reached is compared with the sets not yet reached. Distances obey the
    triangle inequality, so those far from the first set of the group are passed over.
    """
    tokens, sizes = np.concatenate(values), np.array([len(x) for x in values])
    _, tokens = np.unique(tokens, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked, percent = np.zeros(tokens.max() + 1, np.int64), round(100 * similarity)
    links, rest = [], np.arange(len(ids))

    def shares(row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the intersections and unions of one set with others."""
        marked[tokens[starts[row]:starts[row] + sizes[row]]] = 1
        own = sizes[others]
        first = np.cumsum(own) - own
        both = np.add.reduceat(marked[tokens[np.repeat(starts[others] - first, own) + np.arange(own.sum())]], first)
        marked[tokens[starts[row]:starts[row] + sizes[row]]] = 0
        return both, sizes[row] + own - both

    while len(rest):
        root, rest = rest[0], rest[1:]
        queue, away = [(root, 0.0)], None
        while queue and len(rest):
            row, distance = queue.pop()
            # Rounding must not pass over a pair at the threshold.
            seen = np.arange(len(rest)) if away is None else np.flatnonzero(away <= distance + 1 - similarity + 1e-9)
            if not len(seen):
                continue
            both, union = shares(row, rest[seen])
            if away is None:
                away = 1 - both / union
            near = seen[100 * both >= percent * union]
            links += [(int(ids[root]), int(ids[k])) for k in rest[near]]
            queue += zip(rest[near].tolist(), away[near].tolist())
            stay = np.ones(len(rest), bool)
            stay[near] = False
            rest, away = rest[stay], away[stay]
    return links


def _confirmed(texts: DataFrame, clusters: DataFrame, width: int, similarity: float) -> DataFrame:
    """Exact links within clusters; ``clusters`` is (set_id, cluster, blocks, ref) and ``texts`` (ref, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values, sizes in sliced_sets(batches, width):
            starts = np.cumsum(sizes) - sizes
            full = sizes > 0
            same = np.zeros(len(sizes), bool)
            same[full] = set_ids(values, starts[full]) == batch.column("set_id").to_numpy()[full]
            sets = [values[begin:begin + size].tobytes() for begin, size in zip(starts[same].tolist(), sizes[same].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x).filter(pa.array(same)) for x in ("cluster", "blocks", "set_id")), pa.array(sets, pa.binary())],
                ["cluster", "blocks", "set_id", "shingles"],
            )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id").sort_values("set_id")
        values = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        return pd.DataFrame(linked_sets(rows["set_id"].to_numpy(), values, similarity), columns=["src", "dst"])

    sets = texts.join(clusters, "ref").select("cluster", "blocks", "set_id", "text").mapInArrow(read, "cluster long, blocks long, set_id long, shingles binary")
    dealt = sets.withColumn("pair", F.explode(_block_pairs(F.col("blocks")))).select("cluster", "pair", "set_id", "shingles")
    return dealt.groupBy("cluster", "pair").applyInPandas(compare, "src long, dst long")


def near_copy_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8, recall: float = 0.999999) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every row.

    ``component_id`` is the smallest id that links of at least ``similarity``
    reach, and ``kept`` marks the document that has it. ``recall`` is the
    share of pairs right at the threshold that the trees bring together.
    """
    return _marked_rows(docs, width, similarity, recall).drop("ref")


def _marked_rows(docs: DataFrame, width: int, similarity: float, recall: float) -> DataFrame:
    """Groups of all rows, with ``ref``: the row's id, or a hash of its text if it has none."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("ref"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    depth = max(1, math.ceil(math.log(max(2, docs.count()), 32)))
    trees = math.ceil(math.log(1 - recall) / math.log(1 - survival(depth, similarity)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values, sizes in sliced_sets(batches, width):
            full = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[full]
            tokens = minwise_tokens(values, starts) if len(full) else np.zeros((TOKENS, 0), np.uint32)
            own, node = leaves(tokens, trees, depth)
            order = np.argsort(own, kind="stable")
            bounds = np.zeros(batch.num_rows + 1, np.int32)
            np.cumsum(np.bincount(full[own], minlength=batch.num_rows), out=bounds[1:])
            wide = np.zeros((3, batch.num_rows), np.int64)
            wide[:, full] = [set_ids(values, starts), *_sketches(tokens).reshape(-1, 2).T]
            columns = [pa.array(x) for x in (sizes, *wide)] + [pa.ListArray.from_arrays(pa.array(bounds), pa.array(node[order].view(np.int64)))]
            yield pa.RecordBatch.from_arrays([batch.column("ref"), batch.column("doc_id"), *columns], ["ref", "doc_id", "n_shingles", "set_id", "a", "b", "nodes"])

    rows = texts.mapInArrow(read, "ref long, doc_id long, n_shingles long, set_id long, a long, b long, nodes array<long>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    filled = rows.where("n_shingles > 0")
    sets = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("ref").alias("ref"), F.max("n_shingles").alias("size"), F.min(F.struct("ref", "row")).alias("first"))
    one = filled.join(sets.select("set_id", "ref"), ["set_id", "ref"]).select("set_id", "a", "b", F.explode("nodes").alias("node"))
    clusters = connected_components(_candidates(one, similarity)).withColumnsRenamed({"node": "set_id", "component": "cluster"})
    sized = clusters.join(sets, "set_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    links = _confirmed(texts.select("ref", "text"), sized.join(blocks, "cluster").select("set_id", "cluster", "blocks", "ref"), width, similarity)
    groups = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "group"})
    placed = sets.join(groups, "set_id", "left").select("set_id", "first_id", "first", F.coalesce("group", "set_id").alias("group"))
    names = placed.join(placed.groupBy("group").agg(F.min("first_id").alias("component_id"), F.min("first").alias("lead")), "group").select("set_id", "component_id", "lead")
    keyed = rows.select("ref", "row", "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    found = keyed.join(names, "set_id", "left").select("ref", "row", "lead", "doc_id", "n_shingles", component.alias("component_id"))
    unnamed = F.col("component_id").isNull() & F.col("lead").isNotNull()
    kept = F.when(unnamed, F.struct("ref", "row") == F.col("lead")).otherwise(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return found.select("ref", "doc_id", "n_shingles", "component_id", kept.alias("kept"))


def without_near_copies(docs: DataFrame, width: int = 5, similarity: float = 0.8, recall: float = 0.999999) -> DataFrame:
    """One document of every group of near-copies, unchanged."""
    rows, own = _marked_rows(docs, width, similarity, recall), docs["doc_id"].cast("long")
    gone = rows.groupBy("doc_id", "ref").agg(F.max("kept").alias("kept")).where("not kept")
    left = docs.join(gone, own.eqNullSafe(gone["doc_id"]) & (F.coalesce(own, F.xxhash64(docs["text"])) == gone["ref"]), "left_anti")
    # Equal texts without ids share a reference, so one of them is chosen here.
    unnamed = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return left.where(~unnamed).unionByName(left.where(unnamed).dropDuplicates(["text"]))
