"""Tracking case files from request to filing with the regulator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.sources import Tables


def sar_filing_log(sar_filings: DataFrame, case_requests: DataFrame) -> DataFrame:
    """One row per filed case with its latest submission, its outcome and the days since the request.

    A case that was sent back is submitted again, and the later submission
    counts. The outcome is null until an answer arrives; the request's time and
    the days are null for a case nobody requested.
    """
    latest = F.max(F.struct("filed_time", "filing_id", "outcome"))
    filed = sar_filings.groupBy("case_id").agg(latest.alias("latest"), F.count_distinct("filing_id").alias("submissions"))
    requested = case_requests.groupBy("case_id").agg(F.min("requested_time").alias("requested_time"))
    filing_date = F.to_date("latest.filed_time")
    return filed.join(requested, "case_id", "left").select(
        "case_id", "requested_time", filing_date.alias("filing_date"),
        F.lower(F.regexp_replace("latest.outcome", r"^\s+|\s+$", "")).alias("outcome"), "submissions",
        F.date_diff(filing_date, F.to_date("requested_time")).alias("days_to_file"),
    )


def sar_filing_log_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sar_filing_log(t.sar_filings, t.case_requests)


SAR_FILING_LOG_SQL = r"""
WITH latest AS (
    SELECT * FROM sar_filings
    QUALIFY row_number() OVER (
        PARTITION BY case_id ORDER BY filed_time DESC NULLS LAST, filing_id DESC NULLS LAST, outcome DESC NULLS LAST
    ) = 1
)
SELECT l.case_id, r.requested_time, CAST(l.filed_time AS DATE) AS filing_date,
       lower(regexp_replace(l.outcome, '^\s+|\s+$', '', 'g')) AS outcome, f.submissions,
       CAST(date_diff('day', CAST(r.requested_time AS DATE), CAST(l.filed_time AS DATE)) AS INTEGER) AS days_to_file
FROM latest l
JOIN (SELECT case_id, count(DISTINCT filing_id) AS submissions FROM sar_filings GROUP BY 1) f
  ON f.case_id IS NOT DISTINCT FROM l.case_id
LEFT JOIN (SELECT case_id, min(requested_time) AS requested_time FROM case_requests GROUP BY 1) r ON r.case_id = l.case_id
"""
