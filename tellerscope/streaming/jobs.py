"""Runnable streaming jobs over the raw tables under a folder.

Each job streams its table from ``root`` in arrival order into its own work
folder under the session's checkpoint folder, processes everything that has
arrived and returns the final report table. The folder is the same at every
call, so a job that was stopped, or is called again, goes on where it left off.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tellerscope.session import output_folder
from tellerscope.sources import read_table
from tellerscope.streaming.reports import (
    curated_transactions,
    daily_volume_report,
    machine_cash_report,
    read_bursts,
    read_daily_volume,
    read_machine_cash,
    run_stacking_alerts,
    read_shared_wallets,
    run_transaction_reports,
    shared_wallet_report,
)
from tellerscope.streaming.store import stream_table


def incremental_transaction_load_job(spark: SparkSession, root: str) -> DataFrame:
    work = output_folder(spark, "curated-transactions", root)
    store = run_transaction_reports(stream_table(spark, root, "atm_transactions"), work, [])
    return curated_transactions(spark, store)


def daily_volume_stream_job(spark: SparkSession, root: str) -> DataFrame:
    work = output_folder(spark, "daily-volume", root)
    out = os.path.join(work, "daily")
    run_transaction_reports(stream_table(spark, root, "atm_transactions"), work, [daily_volume_report(out)])
    return read_daily_volume(spark, out)


def shared_wallet_stream_job(spark: SparkSession, root: str) -> DataFrame:
    work = output_folder(spark, "shared-wallets", root)
    out, alerts = os.path.join(work, "shared"), os.path.join(work, "alerts")
    report = shared_wallet_report(out, alerts, lambda s: read_table(s, root, "accounts"))
    run_transaction_reports(stream_table(spark, root, "atm_transactions"), work, [report])
    return read_shared_wallets(spark, out)


def machine_cash_stream_job(spark: SparkSession, root: str) -> DataFrame:
    work = output_folder(spark, "machine-cash", root)
    out = os.path.join(work, "daily")
    report = machine_cash_report(out, lambda s: read_table(s, root, "machines"))
    run_transaction_reports(stream_table(spark, root, "atm_transactions"), work, [report])
    return read_machine_cash(spark, out)


def stacking_alert_stream_job(spark: SparkSession, root: str) -> DataFrame:
    work = output_folder(spark, "stacking-alerts", root)
    out = run_stacking_alerts(stream_table(spark, root, "accounts"), lambda s: read_table(s, root, "machines"), work)
    return read_bursts(spark, out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

INCREMENTAL_TRANSACTION_LOAD_SQL = "SELECT DISTINCT * FROM atm_transactions"

DAILY_VOLUME_STREAM_SQL = """
SELECT CAST(server_time AS DATE) AS day, CAST(sum(crypto) AS DECIMAL(30,8)) AS amount, count(*) AS transactions
FROM (SELECT DISTINCT * FROM atm_transactions)
WHERE tx_type IN (0, 2) AND status = 1 AND coin = 'BTC'
GROUP BY 1
"""
