import os

import pytest

from tellerscope.plans import review
from tellerscope.sources import Tables
from tests.compare import assert_same

CASES = [
    (review.clean_review_sheet_job, review.CLEAN_REVIEW_SHEET_SQL),
    (review.rejection_summary_job, review.REJECTION_SUMMARY_SQL),
    (review.rejection_kpis_job, review.REJECTION_KPIS_SQL),
    (review.rejection_share_job, review.REJECTION_SHARE_SQL),
    (review.monthly_kpi_report_job, review.MONTHLY_KPI_REPORT_SQL),
    (review.rejection_kpis_by_sheet_job, review.REJECTION_KPIS_BY_SHEET_SQL),
    (review.rejections_by_department_reason_job, review.REJECTIONS_BY_DEPARTMENT_REASON_SQL),
    (review.rejected_accounts_activity_job, review.REJECTED_ACCOUNTS_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_monthly_kpi_report_writes_named_tables_and_replaces_them(spark, root, tmp_path):
    log = Tables(spark, root).review_log
    out = str(tmp_path / "kpi")
    review.write_monthly_kpi_report(log, review.DEFAULT_SHEET, out)
    written = review.write_monthly_kpi_report(log, review.DEFAULT_SHEET, out)
    assert sorted(os.listdir(out)) == ["kpis", "shares", "summary"]
    built = review.monthly_kpi_tables(log, review.DEFAULT_SHEET)
    for name, df in built.items():
        assert sorted(map(repr, written[name].collect())) == sorted(map(repr, df.collect()))
