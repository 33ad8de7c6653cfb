"""Reviews of reported customers who carry on after their case was filed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.plans.case_file import load_case_requests
from tellerscope.plans.filings import SAR_FILING_LOG_SQL, sar_filing_log
from tellerscope.plans.screening import DEFAULT_AS_OF
from tellerscope.sources import Tables

MONEY = "decimal(28,2)"
PERIOD_DAYS = 90
DUE_DAYS = 30


def continuing_activity_reviews(
    sar_filings: DataFrame, case_requests: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: dt.date
) -> DataFrame:
    """Each filed case's completed transactions in every 90 days after filing that ended by ``as_of``.

    Periods without activity have no row. A follow-up report is due 30 days
    after a period ends. A wallet is new in the period that holds the first
    completed transaction to it by any account of the case.
    """
    filed = sar_filing_log(sar_filings, case_requests).select("case_id", "filing_date")
    requested = load_case_requests(case_requests, accounts).where("found").select("case_id", "account_id").distinct()
    done = transactions.where("status = 1").select("tx_id", "account_id", "server_time", "cash", "wallet")
    rows = done.join(requested.join(filed, "case_id"), "account_id").distinct()
    period = F.ceil(F.date_diff(F.to_date("server_time"), "filing_date") / PERIOD_DAYS).cast("int")
    first = F.min("period").over(Window.partitionBy("case_id", "wallet"))
    end = F.date_add("filing_date", F.col("period") * PERIOD_DAYS)
    known = rows.withColumn("period", period).withColumn("first_period", first).withColumn("period_end", end)
    return (
        known.where((F.col("period") >= 1) & (F.col("period_end") <= F.lit(as_of)))
        .groupBy("case_id", "period", "period_end")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("account_id").alias("accounts"),
            F.coalesce(F.sum("cash"), F.lit(0)).cast(MONEY).alias("cash"),
            F.count_distinct(F.when(F.col("first_period") == F.col("period"), F.col("wallet"))).alias("new_wallets"),
        )
        .select("case_id", "period", "period_end", F.date_add("period_end", DUE_DAYS).alias("due_date"), "transactions", "accounts", "cash", "new_wallets")
    )


def continuing_activity_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return continuing_activity_reviews(t.sar_filings, t.case_requests, t.accounts, t.transactions, DEFAULT_AS_OF)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CONTINUING_ACTIVITY_REVIEWS_SQL = rf"""
WITH filed AS (SELECT case_id, filing_date FROM ({SAR_FILING_LOG_SQL})),
members AS (
    SELECT DISTINCT r.case_id, a.account_id
    FROM case_requests r JOIN accounts a ON a.public_id = upper(regexp_replace(r.public_id, '^\s+|\s+$', '', 'g'))
),
tx AS (
    SELECT m.case_id, f.filing_date, t.*, CAST(t.server_time AS DATE) AS day
    FROM (SELECT DISTINCT * FROM atm_transactions WHERE status = 1) t JOIN members m USING (account_id) JOIN filed f USING (case_id)
),
periods AS (
    SELECT case_id, filing_date, CAST(n AS INTEGER) AS period, filing_date + CAST({PERIOD_DAYS} * n AS INTEGER) AS period_end
    FROM filed, range(1, 200) r(n) WHERE filing_date + CAST({PERIOD_DAYS} * n AS INTEGER) <= DATE '{DEFAULT_AS_OF}'
)
SELECT p.case_id, p.period, p.period_end, p.period_end + {DUE_DAYS} AS due_date, count(*) AS transactions,
       count(DISTINCT t.account_id) AS accounts, CAST(coalesce(sum(t.cash), 0) AS DECIMAL(28,2)) AS cash,
       count(DISTINCT t.wallet) FILTER (NOT EXISTS (
           SELECT 1 FROM tx e WHERE e.case_id = t.case_id AND e.wallet = t.wallet AND e.day <= p.period_end - {PERIOD_DAYS}
       )) AS new_wallets
FROM periods p JOIN tx t ON t.case_id = p.case_id AND t.day > p.period_end - {PERIOD_DAYS} AND t.day <= p.period_end
GROUP BY 1, 2, 3
"""
