"""Time to neighbouring rows and runs of close rows, per key.

A window partitioned by machine alone would sort the busiest machine's whole
history in one task. Both operators here partition by (key, day) instead and
repair the day boundaries with a small table holding one row per key and
day, so the work spreads over days while the answer stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US_PER_HOUR = 3_600_000_000.0


def _micros_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", a, b)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def neighbour_gaps(
    df: DataFrame,
    key: str | Sequence[str],
    ts: str,
    tiebreak: str,
    prev_out: str = "prev_gap_hours",
    next_out: str = "next_gap_hours",
) -> DataFrame:
    """Add hours to the previous and the next row of the same ``key``.

    Rows are ordered by ``ts`` then ``tiebreak``; the first and last rows of
    a key get null on their open side. Gaps are exact (microseconds / 3.6e9).
    """
    keys = _keys(key)
    bucketed = df.withColumn("_bucket", F.to_date(F.col(ts)))
    order = [F.col(ts), F.col(tiebreak)]
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = bucketed.withColumn("_prev_ts", F.lag(ts).over(w)).withColumn("_next_ts", F.lead(ts).over(w))

    edges = bucketed.groupBy(*keys, "_bucket").agg(
        F.min(ts).alias("_first_ts"), F.max(ts).alias("_last_ts")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    edges = edges.select(
        *keys,
        "_bucket",
        F.lag("_last_ts").over(across).alias("_before"),
        F.lead("_first_ts").over(across).alias("_after"),
    )
    joined = local.join(edges, on=[*keys, "_bucket"], how="left")
    prev_ts = F.coalesce(F.col("_prev_ts"), F.col("_before"))
    next_ts = F.coalesce(F.col("_next_ts"), F.col("_after"))
    return joined.select(
        *[c for c in df.columns],
        (_micros_between(prev_ts, F.col(ts)) / F.lit(_US_PER_HOUR)).alias(prev_out),
        (_micros_between(F.col(ts), next_ts) / F.lit(_US_PER_HOUR)).alias(next_out),
    )


def burst_ids(
    df: DataFrame,
    key: str | Sequence[str],
    ts: str,
    tiebreak: str,
    max_gap_hours: float = 1.0,
    out: str = "burst_no",
) -> DataFrame:
    """Number the runs in which each row follows the previous one by less than ``max_gap_hours``.

    A row starts a new run when it has no previous row in its key or the gap
    is ``max_gap_hours`` or more. ``out`` is the run's number within the key,
    counted across day boundaries: each (key, day) counts its own starts and
    takes the number of starts of all earlier days from a running sum over
    the one-row-per-day table.
    """
    gaps = neighbour_gaps(df, key, ts, tiebreak, prev_out="_prev_h", next_out="_next_h")
    starts = gaps.withColumn(
        "_start",
        (F.col("_prev_h").isNull() | (F.col("_prev_h") >= F.lit(max_gap_hours))).cast("long"),
    ).withColumn("_bucket", F.to_date(F.col(ts)))
    keys = _keys(key)
    w = Window.partitionBy(*keys, "_bucket").orderBy(F.col(ts), F.col(tiebreak)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = starts.withColumn("_local_no", F.sum("_start").over(w))
    per_day = starts.groupBy(*keys, "_bucket").agg(F.sum("_start").alias("_day_starts"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        *keys, "_bucket", F.coalesce(F.sum("_day_starts").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(per_day, on=[*keys, "_bucket"], how="left")
        .withColumn(out, F.col("_offset") + F.col("_local_no"))
        .drop("_prev_h", "_next_h", "_start", "_bucket", "_local_no", "_offset")
    )
