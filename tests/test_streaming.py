import os

import pyarrow.parquet as pq
import pytest

from tellerscope.plans import reconciliation, screening
from tellerscope.session import output_folder
from tellerscope.streaming import jobs
from tellerscope.streaming.reports import (
    curated_transactions,
    daily_volume_report,
    read_daily_volume,
    run_transaction_reports,
)
from tellerscope.streaming.store import KeyedStore, stream_table
from tests.compare import assert_same

CASES = [
    (jobs.incremental_transaction_load_job, jobs.INCREMENTAL_TRANSACTION_LOAD_SQL),
    (jobs.daily_volume_stream_job, jobs.DAILY_VOLUME_STREAM_SQL),
    (jobs.shared_wallet_stream_job, screening.SHARED_WALLETS_BY_MONTH_SQL),
    (jobs.machine_cash_stream_job, reconciliation.MACHINE_DAILY_CASH_SQL),
    (jobs.stacking_alert_stream_job, screening.STACKING_BURSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_a_job_called_again_goes_on_with_its_store(spark, root_small):
    """The second call finds nothing new: no second store, and no second alert."""
    jobs.shared_wallet_stream_job(spark, root_small)
    work = output_folder(spark, "shared-wallets", root_small)
    stored = sorted(x for _, _, names in os.walk(work) for x in names if x.endswith(".parquet"))
    alerts = spark.read.parquet(os.path.join(work, "alerts")).count()
    first = jobs.shared_wallet_stream_job(spark, root_small).count()
    assert sorted(x for _, _, names in os.walk(work) for x in names if x.endswith(".parquet")) == stored
    assert spark.read.parquet(os.path.join(work, "alerts")).count() == alerts > 0
    assert first > 0


def _write_arrivals(source_root, target_root, parts, first, last):
    """Write pieces ``first``..``last - 1`` of the transaction table, cut into ``parts`` in arrival order."""
    table = pq.read_table(os.path.join(source_root, "atm_transactions.parquet"))
    folder = os.path.join(target_root, "atm_transactions.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_batches_and_restart_do_not_change_the_result(spark, root, duck, tmp_path):
    source = str(tmp_path / "source")
    work = str(tmp_path / "work")
    out = os.path.join(work, "daily")

    def run():
        stream = stream_table(spark, source, "atm_transactions", max_files_per_trigger=1)
        return run_transaction_reports(stream, work, [daily_volume_report(out)])

    _write_arrivals(root, source, 6, 0, 3)
    run()
    _write_arrivals(root, source, 6, 3, 6)
    store = run()
    assert_same(read_daily_volume(spark, out), duck, jobs.DAILY_VOLUME_STREAM_SQL)
    assert_same(curated_transactions(spark, store), duck, jobs.INCREMENTAL_TRANSACTION_LOAD_SQL)
    run()
    assert_same(read_daily_volume(spark, out), duck, jobs.DAILY_VOLUME_STREAM_SQL)


def test_only_touched_months_are_read(spark, tmp_path):
    store = KeyedStore(str(tmp_path / "store"), "id", "month")
    rows = spark.sql("SELECT id, add_months(DATE'2021-01-01', CAST(id AS INT)) AS month FROM range(4)")
    store.add(rows)
    found = store.rows_in(spark, rows.where("id = 2").select("month"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "2021-03-01" in plan.split("PartitionFilters:")[1].split("]")[0] or "18687" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert [r["id"] for r in found.collect()] == [2]
