import datetime as dt
import os

from tellerscope.plans.filings import SAR_FILING_LOG_SQL, sar_filing_log, sar_filing_log_job
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


def test_matches_reference_sql(spark, root, duck):
    assert_same(sar_filing_log_job(spark, root), duck, SAR_FILING_LOG_SQL)


def test_matches_reference_sql_on_odd_rows(spark):
    odd = data_root("odd")
    assert os.path.isdir(odd)
    assert_same(sar_filing_log_job(spark, odd), duck_for(odd), SAR_FILING_LOG_SQL)


def test_a_later_submission_counts(spark):
    """Filings made up for the test: one sent back and filed again, one without a request."""
    day = dt.datetime(2021, 3, 1, 12)
    filings = [(1, 7, day, " Rejected"), (2, 7, day + dt.timedelta(3), None), (2, 7, day + dt.timedelta(3), None), (3, 8, day, "Accepted ")]
    log = sar_filing_log(
        spark.createDataFrame(filings, "filing_id long, case_id long, filed_time timestamp_ntz, outcome string"),
        spark.createDataFrame([(7, day - dt.timedelta(2)), (9, day)], "case_id long, requested_time timestamp_ntz"),
    )
    rows = {r["case_id"]: (r["filing_date"], r["outcome"], r["submissions"], r["days_to_file"]) for r in log.collect()}
    assert rows == {7: (dt.date(2021, 3, 4), None, 2, 5), 8: (dt.date(2021, 3, 1), "accepted", 1, None)}
