"""Streams and the risk model on tables without rows, and on rows that no report counts."""

import os

import pytest
from pyspark.sql import functions as F

from tellerscope.plans.models import rejection_risk_model_job
from tellerscope.streaming import jobs

TABLES = ("atm_transactions", "accounts", "account_details", "machines", "review_log")
REPORTS = [jobs.daily_volume_stream_job, jobs.shared_wallet_stream_job, jobs.machine_cash_stream_job, jobs.stacking_alert_stream_job]


def copy_tables(spark, source, folder, rows: int) -> str:
    """The first rows of each table; transactions are of no kind and no machine that a report knows."""
    for name in TABLES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet")).limit(rows)
        if name == "atm_transactions":
            df = df.withColumns({"tx_type": F.lit(9), "wallet": F.lit(None).cast("string")})
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("rows", [0, 1])
def test_streams_without_reported_rows(spark, root_small, tmp_path, rows):
    folder = copy_tables(spark, root_small, tmp_path, rows)
    assert jobs.incremental_transaction_load_job(spark, folder).count() == rows
    for job in REPORTS:
        if job is not jobs.machine_cash_stream_job or not rows:
            assert job(spark, folder).collect() == []


def test_risk_model_without_reviews(spark, root_small, tmp_path):
    assert rejection_risk_model_job(spark, copy_tables(spark, root_small, tmp_path, 0)).collect() == []
