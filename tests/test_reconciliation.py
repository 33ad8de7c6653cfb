import pytest

from tellerscope.plans import reconciliation as rec
from tests.compare import assert_same

CASES = [
    (rec.recent_group_collections_job, rec.RECENT_GROUP_COLLECTIONS_SQL),
    (rec.clean_bank_deposits_job, rec.CLEAN_BANK_DEPOSITS_SQL),
    (rec.dropped_bank_deposits_job, rec.DROPPED_BANK_DEPOSITS_SQL),
    (rec.reconcile_deposits_job, rec.RECONCILE_DEPOSITS_SQL),
    (rec.deposit_match_counts_job, rec.DEPOSIT_MATCH_COUNTS_SQL),
    (rec.unmatched_collections_job, rec.UNMATCHED_COLLECTIONS_SQL),
    (rec.machine_cash_reconciliation_job, rec.MACHINE_CASH_RECONCILIATION_SQL),
    (rec.collection_intervals_job, rec.COLLECTION_INTERVALS_SQL),
    (rec.machine_daily_cash_job, rec.MACHINE_DAILY_CASH_SQL),
    (rec.machine_best_address_job, rec.MACHINE_BEST_ADDRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)
