"""Ranks over a whole table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerscope.session import ensure_checkpoint_dir


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with each row's place, from 1, in the order of the whole table.

    The rows are dealt over ranges of the order and sorted there, so no task
    holds the table or all rows of one key. A row's rank is its place in its range
    plus the rows of the ranges before, which one row per range tells. The
    sorted rows are checkpointed, as a range drawn anew could end elsewhere.
    """
    ensure_checkpoint_dir(df.sparkSession)
    place = F.monotonically_increasing_id()
    dealt = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint()
    part, within = F.shiftright("_place", 33).alias("_part"), F.col("_place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(part).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = dealt.withColumn("_part", part).join(F.broadcast(offsets), "_part")  # as many rows as the shuffle has partitions
    return ranked.select(*df.columns, (F.col("_before") + within + 1).alias(name))


def first_of_each(ranked: DataFrame, keys: Sequence[str], rank: str = "rank") -> DataFrame:
    """``ranked`` with ``is_first``: whether the row is the first by rank that has its ``keys``."""
    firsts = ranked.groupBy(*keys).agg(F.min(rank).alias(rank)).select(rank, F.lit(True).alias("is_first"))
    return ranked.join(firsts, rank, "left").na.fill(False, ["is_first"])
