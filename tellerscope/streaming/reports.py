"""Streaming reports kept current as transactions and accounts arrive.

Each runner reads its input with ``readStream`` and handles every micro-batch
with ``foreachBatch``: new rows go into a curated store (``KeyedStore``), then
the runner's reports are recomputed from the store for the partitions the
batch touched. The final tables equal the batch reports over the whole input,
whatever the batch boundaries, arrival order or restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerscope.plans.reconciliation import machine_daily_cash
from tellerscope.plans.screening import shared_wallets_by_month, stacking_bursts
from tellerscope.functions import utc_day
from tellerscope.schemas import TRANSACTIONS
from tellerscope.streaming.store import KeyedStore, month_of, overwrite_partitions, read_if_exists, read_or_empty

SERIES = "decimal(30,8)"
MACHINE_BUCKETS = 64

Report = Callable[[SparkSession, KeyedStore, DataFrame, int], None]


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], once: bool) -> None:
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: None if batch.isEmpty() else handle(batch, batch_id)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()


def run_transaction_reports(
    transactions: DataFrame, work_dir: str, reports: Sequence[Report], once: bool = True
) -> KeyedStore:
    """Feed a transaction stream into the curated store and the given reports.

    ``work_dir`` holds the curated store (``curated``), the stream checkpoint
    and the reports' tables. With ``once`` the run processes what is
    available and returns; otherwise the query keeps running.
    """
    store = KeyedStore(os.path.join(work_dir, "curated"), "tx_id", "month")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("month", month_of("server_time")).persist()
        store.add(batch)
        touched = batch.select("month").distinct()
        for report in reports:
            report(batch.sparkSession, store, touched, batch_id)
        batch.unpersist()

    _run(transactions, os.path.join(work_dir, "checkpoint"), handle, once)
    return store


def curated_transactions(spark: SparkSession, store: KeyedStore) -> DataFrame:
    """The curated table without its partition column."""
    return read_or_empty(spark, store.path, T.StructType([*TRANSACTIONS, T.StructField("month", T.DateType())])).drop("month")


# ---------------------------------------------------------------- daily volume


def daily_volume_report(out: str, coin: str = "BTC", source_tz: str = "UTC") -> Report:
    """Per (local month, UTC day) partial sums of completed buys and withdrawals of ``coin``.

    A UTC day can draw on two local months, so the table keeps one partial
    row per month and ``read_daily_volume`` adds them up.
    """

    def report(spark: SparkSession, store: KeyedStore, touched: DataFrame, batch_id: int) -> None:
        rows = store.rows_in(spark, touched).where(
            F.col("tx_type").isin(0, 2) & (F.col("status") == 1) & (F.col("coin") == coin)
        )
        partial = rows.groupBy("month", utc_day("server_time", source_tz).alias("day")).agg(
            F.sum("crypto").alias("amount"), F.count("*").alias("transactions")
        )
        overwrite_partitions(partial, out, "month")

    return report


def read_daily_volume(spark: SparkSession, out: str) -> DataFrame:
    return (
        read_or_empty(spark, out, f"day date, amount {SERIES}, transactions long, month date")
        .groupBy("day")
        .agg(F.sum("amount").cast(SERIES).alias("amount"), F.sum("transactions").cast("bigint").alias("transactions"))
    )


# ---------------------------------------------------------------- shared wallets


def shared_wallet_report(out: str, alerts: str, accounts_source: Callable[[SparkSession], DataFrame]) -> Report:
    """Shared wallets per month, plus an alert the first time a wallet reaches two customers in a month."""

    def report(spark: SparkSession, store: KeyedStore, touched: DataFrame, batch_id: int) -> None:
        rows = store.rows_in(spark, touched).drop("month")
        shared = shared_wallets_by_month(rows, accounts_source(spark)).persist()
        overwrite_partitions(shared, out, "month")
        raised = read_if_exists(spark, alerts)
        fresh = shared.select("month", "wallet", "customers")
        if raised is not None:
            fresh = fresh.join(raised.select("month", "wallet"), ["month", "wallet"], "left_anti")
        fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(alerts)
        shared.unpersist()

    return report


def read_shared_wallets(spark: SparkSession, out: str) -> DataFrame:
    schema = "wallet string, customers long, transactions long, cash decimal(28,2), month date"
    return read_or_empty(spark, out, schema).select("month", "wallet", "customers", "transactions", "cash")


# ---------------------------------------------------------------- machine cash


def machine_cash_report(out: str, machines_source: Callable[[SparkSession], DataFrame]) -> Report:
    """Cash in and out per machine and day, recomputed for the touched months."""

    def report(spark: SparkSession, store: KeyedStore, touched: DataFrame, batch_id: int) -> None:
        rows = store.rows_in(spark, touched).drop("month")
        daily = machine_daily_cash(rows, machines_source(spark)).withColumn("month", F.trunc("day", "month"))
        overwrite_partitions(daily, out, "month")

    return report


def read_machine_cash(spark: SparkSession, out: str) -> DataFrame:
    cash = ", ".join(f"{x} decimal(28,2)" for x in ("cash_in", "cash_out", "other_cash"))
    return read_or_empty(spark, out, f"machine_id long, machine_number string, day date, transactions long, {cash}, month date").select(
        "machine_id", "day", "machine_number", "transactions", "cash_in", "cash_out", "other_cash"
    )


# ---------------------------------------------------------------- stacking alerts


def _machine_bucket(col: str) -> F.Column:
    return F.pmod(F.hash(F.col(col)), F.lit(MACHINE_BUCKETS))


def run_stacking_alerts(
    accounts: DataFrame,
    machines_source: Callable[[SparkSession], DataFrame],
    work_dir: str,
    min_accounts: int = 3,
    once: bool = True,
) -> str:
    """Keep the bursts of account creation current as accounts are registered.

    Accounts are stored by machine bucket; each batch recomputes the bursts
    of the buckets it touched (a burst never spans two machines) and raises
    an alert for each burst not alerted before. Returns the bursts folder.
    """
    store = KeyedStore(os.path.join(work_dir, "accounts"), "account_id", "bucket")
    out = os.path.join(work_dir, "bursts")
    alerts = os.path.join(work_dir, "alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("bucket", _machine_bucket("created_at_machine_id")).persist()
        store.add(batch)
        touched = batch.select("bucket").distinct()
        rows = store.rows_in(spark, touched).drop("bucket")
        bursts = (
            stacking_bursts(rows, machines_source(spark), min_accounts)
            .withColumn("bucket", _machine_bucket("created_at_machine_id"))
            .persist()
        )
        overwrite_partitions(bursts, out, "bucket")
        raised = read_if_exists(spark, alerts)
        fresh = bursts.select("created_at_machine_id", "burst_start", "accounts")
        if raised is not None:
            fresh = fresh.join(
                raised.select("created_at_machine_id", "burst_start"), ["created_at_machine_id", "burst_start"],
                "left_anti",
            )
        fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(alerts)
        bursts.unpersist()
        batch.unpersist()

    _run(accounts, os.path.join(work_dir, "checkpoint"), handle, once)
    return out


def read_bursts(spark: SparkSession, out: str) -> DataFrame:
    schema = (
        "created_at_machine_id long, machine_number string, burst_start timestamp_ntz, burst_end timestamp_ntz, "
        "accounts long, unenhanced long, public_ids array<string>, bucket int"
    )
    return read_or_empty(spark, out, schema).select(
        "created_at_machine_id", "machine_number", "burst_start", "burst_end", "accounts", "unenhanced", "public_ids"
    )
