"""Basic table operators: de-duplication, per-key picks, group filters, totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def once_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows equal in the key are copies.

    Spark plans this as a partial aggregate before the shuffle, so re-sent
    copies within a task are dropped before they cross the network.
    """
    return df.dropDuplicates(list(keys))


def once_per_tx(transactions: DataFrame) -> DataFrame:
    """Transactions with re-sent copies (same ``tx_id``) counted once.

    Re-sent copies are identical rows, so a plain ``distinct`` over the
    selected columns keeps one of each. It runs as a hash aggregate with every
    column as a key and no aggregate buffer, combined map-side; a
    ``dropDuplicates(["tx_id"])`` would keep the other columns with
    ``first()``, which for text columns falls back to a sort-based aggregate
    over the whole fact table.
    """
    return transactions.distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (SQL ``LIMIT 1`` per key).

    ``row_number() == 1`` lets Spark insert a per-partition group limit before
    the shuffle, so only candidate rows move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_large_groups(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """All rows of the groups that have at least ``min_rows`` rows.

    Counted with a map-side-combined aggregate and applied with a semi join,
    instead of a window, so a hot key never has to sit in one sorted task.
    """
    big = df.groupBy(*keys).count().where(F.col("count") >= min_rows).drop("count")
    return df.join(big, on=list(keys), how="left_semi")


def summary_with_total(
    df: DataFrame, key: str, aggs: Sequence[Column], total_flag: str = "is_total"
) -> DataFrame:
    """Aggregates per ``key`` plus one total row over all base rows.

    The total row has ``key`` null and ``total_flag`` true. It is computed
    from the base rows, never by adding group rows, and it is present even
    when there are no rows at all (a global aggregate always yields one row).
    """
    per_key = df.groupBy(key).agg(*aggs).withColumn(total_flag, F.lit(False))
    total = df.agg(*aggs).select(F.lit(None).cast(df.schema[key].dataType).alias(key), "*").withColumn(
        total_flag, F.lit(True)
    )
    return per_key.unionByName(total)
