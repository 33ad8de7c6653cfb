"""Exact top-k search by inner product, one term at a time.

Vectors of whole numbers are seen as sparse rows: a term is a component that is
not 0, and its postings are the rows that have it, with their weights. Every
block of rows is searched for every block of queries. A query's terms add their
weighted postings to a dense array of scores, the highest of each block are
selected by partition, and the blocks' selections are merged. No index is
approximated and no row passed over.

Null vectors, and those with null components, take no part. Shorter vectors end
in zeros. A row with the query's id is the query itself and no answer to it; of
several query rows with one id, the lowest vector is asked. Ties go to the lower id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BLOCK, QUERY_BLOCK = 8_192, 1_024
PART_ROWS = 4 * ROW_BLOCK


def _packed(table: pa.Table) -> list[pa.Array]:
    """Ids (ascending) and vectors of a table as one row of two binary values."""
    table = table.sort_by("vec_id")
    terms = pa.concat_arrays(table.column("terms").chunks)
    return [pa.array([x.tobytes()], pa.binary()) for x in (table.column("vec_id").to_numpy(), _matrix(terms))]


def _matrix(terms: pa.Array) -> np.ndarray:
    """Vectors as rows of equal length."""
    sizes = np.diff(terms.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = terms.flatten().to_numpy()
    return out


def term_scores(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Scores of all rows for every query, added up term by term."""
    width = min(rows.shape[1], queries.shape[1])
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width
    kind = np.int32 if most < 2 ** 31 else np.int64
    scores, added = np.zeros((len(queries), len(rows)), kind), np.empty((len(queries), len(rows)), kind)
    for term in range(width):
        weights, asked = rows[:, term].astype(kind), queries[:, term].astype(kind)
        postings = np.flatnonzero(weights)
        if 2 * len(postings) > len(rows):  # a long list is quicker as a whole column
            scores += np.multiply.outer(asked, weights, out=added)
        else:
            scores[:, postings] += np.multiply.outer(asked, weights[postings])
    return scores


def _best(ids: np.ndarray, scores: np.ndarray, query: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of a block whose ids ascend, without those that have the query's id."""
    most = k + int(np.searchsorted(ids, query, "right") - np.searchsorted(ids, query))  # the query's own rows may be among the best
    if len(scores) > most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    at = at[ids[at] != query]
    at = at[np.argsort(-scores[at].astype(np.int64), kind="stable")[:k]]
    return ids[at], scores[at]


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the ``k`` best rows for every query; both have ``vec_id`` and ``terms``."""
    good = "terms is not null and vec_id is not null and not exists(terms, x -> x is null)"
    rows, queries = (x.where(good).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("terms").cast("array<long>").alias("terms")) for x in (rows, queries))
    queries = queries.groupBy("vec_id").agg(F.min("terms").alias("terms"))
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    parts = -(-rows.count() // PART_ROWS) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for begin in range(0, batch.num_rows, ROW_BLOCK):
                held.append(batch.slice(begin, ROW_BLOCK))
                size += held[-1].num_rows
                if size >= ROW_BLOCK:
                    yield pa.RecordBatch.from_arrays(_packed(pa.Table.from_batches(held)), ["ids", "vectors"])
                    held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays(_packed(pa.Table.from_batches(held)), ["ids", "vectors"])

    def gather(asked: pa.Table) -> pa.Table:
        return pa.table([asked.column("block").slice(0, 1), *_packed(asked)], ["block", "asked_ids", "asked"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, asked_ids = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["asked_ids"], np.int64)
                vectors = np.frombuffer(pair["vectors"], np.int64).reshape(len(ids), -1)
                asked = np.frombuffer(pair["asked"], np.int64).reshape(len(asked_ids), -1)
                for begin in range(0, len(asked), 64):
                    scores = term_scores(vectors, asked[begin:begin + 64])
                    found = [(query, *_best(ids, own, query, k)) for query, own in zip(asked_ids[begin:begin + 64].tolist(), scores)]
                    query = np.repeat([x[0] for x in found], [len(x[1]) for x in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query, pa.int64()), *(pa.array(np.concatenate([x[n] for x in found]).astype(np.int64)) for n in (1, 2))], ["query_id", "vec_id", "score"]
                    )

    def numbers(end: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(end - 1).cast("long")))

    # Every block of rows meets every block of queries; the rows' parts spread that over as many tasks as the rows need.
    vectors = rows.mapInArrow(pack, "ids binary, vectors binary").withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block").applyInArrow(gather, "block long, asked_ids binary, asked binary")
    pairs = vectors.withColumn("block", numbers(blocks)).join(asked.withColumn("part", numbers(parts)), ["block", "part"])
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
