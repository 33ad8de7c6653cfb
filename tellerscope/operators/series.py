"""Ordered-series operators: split-safe forward fill and gap-free daily sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(
    df: DataFrame,
    value: str,
    partition: Sequence[str],
    order: str,
    out: str,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Carry the last non-null ``value`` down each ``partition`` in ``order``.

    A window over a whole file would put the file in one task, so the fill runs
    in two levels. Lines are cut into chunks of ``chunk_rows`` consecutive
    ``order`` values; each chunk fills itself in parallel, and a chunk's first
    nulls take the last non-null value of the nearest earlier chunk, found
    with a window over a table that has one row per chunk. The result does
    not depend on how the input was split into partitions.
    """
    keys = list(partition)
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_rows)))
    inner = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = chunked.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(inner))

    tails = (
        chunked.where(F.col(value).isNotNull())
        .groupBy(*keys, "_chunk")
        .agg(F.max_by(F.col(value), F.col(order)).alias("_tail"))
    )
    chunks = chunked.select(*keys, "_chunk").distinct().join(tails, on=[*keys, "_chunk"], how="left")
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.withColumn("_carry", F.last("_tail", ignorenulls=True).over(earlier)).select(
        *keys, "_chunk", "_carry"
    )
    return (
        filled.join(carry, on=[*keys, "_chunk"], how="left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_chunk", "_local", "_carry")
    )


def resample_daily(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    amount: str,
    out: str = "amount",
    zero: Column | None = None,
) -> DataFrame:
    """Sum ``amount`` per key and day, with a zero row for each missing day.

    Each key's series runs from its first to its last day; rows without a day
    are left out. The input is read once: every day with a sum also writes the
    zero rows up to the next one, found with a window over one row per key and
    day, whose size is bounded by the calendar, not by the data.
    """
    keys = list(keys)
    daily = df.where(F.col(day).isNotNull()).groupBy(*keys, F.col(day).alias("_from")).agg(F.sum(amount).alias("_sum"))
    following = F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    last = F.coalesce(F.date_sub(following, 1), F.col("_from"))
    fill = zero if zero is not None else F.lit(0)
    return (
        daily.withColumn("_to", last)
        .select(*keys, "_from", "_sum", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 DAY"))).alias(day))
        .select(*keys, day, F.coalesce(F.when(F.col(day) == F.col("_from"), F.col("_sum")), fill).alias(out))
    )
