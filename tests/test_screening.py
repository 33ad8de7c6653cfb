import pytest

from tellerscope.plans import screening
from tests.compare import assert_same

CASES = [
    (screening.lifetime_cash_by_account_job, screening.LIFETIME_CASH_BY_ACCOUNT_SQL),
    (screening.high_volume_customers_job, screening.HIGH_VOLUME_CUSTOMERS_SQL),
    (screening.high_volume_band_counts_job, screening.HIGH_VOLUME_BAND_COUNTS_SQL),
    (screening.shared_wallets_job, screening.SHARED_WALLETS_SQL),
    (screening.shared_wallets_by_month_job, screening.SHARED_WALLETS_BY_MONTH_SQL),
    (screening.stacked_accounts_job, screening.STACKED_ACCOUNTS_SQL),
    (screening.stacked_accounts_by_month_job, screening.STACKED_ACCOUNTS_BY_MONTH_SQL),
    (screening.signup_neighbour_gaps_job, screening.SIGNUP_NEIGHBOUR_GAPS_SQL),
    (screening.stacking_bursts_job, screening.STACKING_BURSTS_SQL),
    (screening.machine_signup_counts_job, screening.MACHINE_SIGNUP_COUNTS_SQL),
    (screening.screening_report_blanking_job, screening.SCREENING_REPORT_BLANKING_SQL),
    (screening.monthly_screening_job, screening.MONTHLY_SCREENING_SQL),
    (screening.multi_screen_accounts_job, screening.MULTI_SCREEN_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


@pytest.mark.parametrize("zone", ["America/Chicago", "Asia/Tokyo"])
def test_monthly_screens_do_not_depend_on_the_session_time_zone(spark, root, duck, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(screening.high_volume_customers_job(spark, root), duck, screening.HIGH_VOLUME_CUSTOMERS_SQL)
        assert_same(screening.shared_wallets_job(spark, root), duck, screening.SHARED_WALLETS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
