"""Approximate activity reports, cheap enough to run daily over all history.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``). Both are
mergeable partial aggregates, so each task sketches its rows and only small
sketches are shuffled, whatever the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.operators import once_per_tx
from tellerscope.sources import Tables

# Relative standard error of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
TOP_WALLETS = 100


def approx_distinct_wallets_per_machine(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct destination wallets per machine (0 when none).

    Re-sent copies do not change a distinct count, so no de-duplication pass
    is needed.
    """
    return transactions.groupBy("machine_id").agg(
        F.approx_count_distinct("wallet", rsd).cast("double").alias("wallets_estimate")
    )


def approx_daily_active_accounts(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct accounts transacting per day of the stored time."""
    return transactions.groupBy(F.to_date("server_time").alias("day")).agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_estimate")
    )


def approx_cash_quantiles_by_machine(
    transactions: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed buy amounts per machine."""
    buys = once_per_tx(
        transactions.where((F.col("tx_type") == 0) & (F.col("status") == 1) & F.col("cash").isNotNull()).select(
            "tx_id", "machine_id", "cash"
        )
    )
    q = F.percentile_approx("cash", list(QUANTILES), accuracy)
    return (
        buys.groupBy("machine_id")
        .agg(F.count("*").alias("count"), q.alias("_q"))
        .select(
            "machine_id",
            "count",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def approx_top_wallets(transactions: DataFrame, k: int = TOP_WALLETS) -> DataFrame:
    """The ``k`` destination wallets with the most transactions.

    Counts are exact map-side-combined sums, so the top list is exact; the
    final ``k`` rows are picked with a bounded per-task top-k before one
    small merge.
    """
    counts = (
        once_per_tx(transactions.where(F.col("wallet").isNotNull()).select("tx_id", "wallet"))
        .groupBy("wallet")
        .agg(F.count("*").alias("count_estimate"))
    )
    return counts.orderBy(F.col("count_estimate").desc(), F.col("wallet")).limit(k)


# ---------------------------------------------------------------- jobs


def approx_distinct_wallets_per_machine_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_wallets_per_machine(Tables(spark, root).transactions)


def approx_daily_active_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_accounts(Tables(spark, root).transactions)


def approx_cash_quantiles_by_machine_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_cash_quantiles_by_machine(Tables(spark, root).transactions)


def approx_top_wallets_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_wallets(Tables(spark, root).transactions)
