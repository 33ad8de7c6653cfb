"""Monthly review sheet: rejection KPIs for the board.

Compliance and customer service review customers on a shared sheet with one
tab per month. Amounts are sheet text (``$1,234.50``, ``-$ 12.00``, ``$ -``,
blank). The KPIs are aggregates over the rejected rows of one tab, by primary
reason and by department. They are computed in one pass with grouping sets
and returned as one long table, instead of one filter-and-aggregate per series.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.functions import count_nonzero, mean_of, parse_signed_amount, parse_slash_date, total_of
from tellerscope.operators import once_per_tx, summary_with_total
from tellerscope.session import output_folder
from tellerscope.sources import Tables, write_report

DEFAULT_SHEET = "January '21"
REJECTED = "Yes"
MONEY = "decimal(28,2)"

# The ten KPI series: metrics by primary reason, then by department.
REASON_METRICS = ("rows", "month_sum", "month_mean", "month_max", "life_sum", "life_mean", "life_max")
DEPARTMENT_METRICS = ("rows", "month_sum", "life_sum")


def clean_review_sheet(review_log: DataFrame) -> DataFrame:
    """Typed review rows: amounts parsed, rejection flag and review date read."""
    month = parse_signed_amount("month_amount")
    life = parse_signed_amount("life_amount")
    bad = ((F.col("month_amount") != "") & month.isNull()) | ((F.col("life_amount") != "") & life.isNull())
    return review_log.select(
        "sheet",
        parse_slash_date("review_date").alias("review_date"),
        F.upper(F.trim("public_id")).alias("public_id_clean"),
        (F.col("rejected") == REJECTED).alias("rejected"),
        "reason",
        "department",
        month.alias("month_amount"),
        life.alias("life_amount"),
        (~bad).alias("amount_ok"),
    )


def unparsed_amounts(review_log: DataFrame) -> DataFrame:
    """Rows whose amount text is not empty yet does not parse, for correction."""
    return clean_review_sheet(review_log).where(~F.col("amount_ok"))


def _rejected(review_log: DataFrame, sheet: str | None) -> DataFrame:
    rows = clean_review_sheet(review_log).where(F.col("rejected"))
    return rows if sheet is None else rows.where(F.col("sheet") == sheet)


def rejection_summary(review_log: DataFrame, sheet: str) -> DataFrame:
    """Per non-empty reason: non-zero count, sum, mean and max of the month amount, plus a total row.

    The total row is computed from all rejected rows, the empty reason
    included; only the empty reason's own row is hidden.
    """
    amount = F.col("month_amount")
    summary = summary_with_total(
        _rejected(review_log, sheet),
        "reason",
        [
            count_nonzero(amount).alias("nonzero"),
            total_of(amount, MONEY).alias("total"),
            mean_of("month_amount").alias("mean"),
            F.max(amount).alias("max"),
        ],
    )
    return summary.where(F.col("is_total") | (F.col("reason") != "")).select(
        "reason", "is_total", "nonzero", "total", "mean", "max"
    )


def _kpi_long(rejected: DataFrame, extra_keys: list[str]) -> DataFrame:
    """The ten series over ``rejected`` rows, per ``extra_keys`` (e.g. sheet), as a long table."""
    sets = [[*extra_keys, "reason"], [*extra_keys, "department"]]
    wide = rejected.groupingSets(sets, *extra_keys, "reason", "department").agg(
        F.count("*").cast("double").alias("rows"),
        total_of("month_amount", "double").alias("month_sum"),
        mean_of("month_amount").alias("month_mean"),
        F.max("month_amount").cast("double").alias("month_max"),
        total_of("life_amount", "double").alias("life_sum"),
        mean_of("life_amount").alias("life_mean"),
        F.max("life_amount").cast("double").alias("life_max"),
        F.grouping("reason").alias("_by_department"),
    )
    keyed = wide.select(
        *extra_keys,
        F.when(F.col("_by_department") == 1, F.lit("department")).otherwise(F.lit("reason")).alias("dimension"),
        F.when(F.col("_by_department") == 1, F.col("department")).otherwise(F.col("reason")).alias("key"),
        *REASON_METRICS,
    )
    long = keyed.unpivot([*extra_keys, "dimension", "key"], list(REASON_METRICS), "metric", "value")
    keep = (F.col("dimension") == "reason") | F.col("metric").isin(list(DEPARTMENT_METRICS))
    return long.where(keep).select(*extra_keys, "dimension", "key", "metric", "value")


def rejection_kpis(review_log: DataFrame, sheet: str) -> DataFrame:
    """The ten KPI series of one tab as (dimension, key, metric, value)."""
    return _kpi_long(_rejected(review_log, sheet), [])


def rejection_kpis_by_sheet(review_log: DataFrame) -> DataFrame:
    """The ten KPI series for every tab at once."""
    return _kpi_long(_rejected(review_log, None), ["sheet"])


def rejection_share(review_log: DataFrame, sheet: str) -> DataFrame:
    """Each reason's share of the tab's rejected month amount (the pie chart as a table)."""
    per_reason = _rejected(review_log, sheet).groupBy("reason").agg(
        total_of("month_amount", MONEY).alias("amount")
    )
    total = per_reason.select(F.sum("amount")).scalar()
    return per_reason.select(
        "reason",
        "amount",
        F.when(total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("amount").cast("double") / total.cast("double"))
        .alias("share"),
    )


def rejections_by_department_reason(review_log: DataFrame) -> DataFrame:
    """Rejected reviews of all tabs by (department, reason)."""
    return _rejected(review_log, None).groupBy("department", "reason").agg(
        F.count("*").alias("rows"),
        total_of("month_amount", MONEY).alias("month_sum"),
        total_of("life_amount", MONEY).alias("life_sum"),
    )


def rejected_accounts_activity(review_log: DataFrame, accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rejected reviews linked to accounts and their recorded transactions."""
    reviews = (
        _rejected(review_log, None)
        .groupBy(F.col("public_id_clean").alias("public_id"))
        .agg(F.count("*").alias("rejections"), F.max("review_date").alias("last_review"))
        .join(accounts.select("public_id", "account_id"), "public_id")
    )
    activity = (
        once_per_tx(
            transactions.join(reviews.select("account_id"), "account_id", "left_semi").select(
                "tx_id", "account_id", "cash", "server_time"
            )
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("cash").alias("_cash"),
            F.max("server_time").alias("last_transaction"),
        )
    )
    return reviews.join(activity, "account_id", "left").select(
        "public_id", "account_id", "rejections", "last_review",
        F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.col("_cash"), F.lit(0)).cast(MONEY).alias("lifetime_cash"),
        "last_transaction",
    )


def monthly_kpi_tables(review_log: DataFrame, sheet: str) -> dict[str, DataFrame]:
    """The month's report: summary, ten KPI series and reason shares."""
    return {
        "summary": rejection_summary(review_log, sheet),
        "kpis": rejection_kpis(review_log, sheet),
        "shares": rejection_share(review_log, sheet),
    }


def write_monthly_kpi_report(review_log: DataFrame, sheet: str, root: str) -> dict[str, DataFrame]:
    """Write the month's report as named tables under ``root``, replacing an earlier run."""
    return write_report(monthly_kpi_tables(review_log, sheet), root)


# ---------------------------------------------------------------- jobs


def clean_review_sheet_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_review_sheet(Tables(spark, root).review_log)


def rejection_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return rejection_summary(Tables(spark, root).review_log, DEFAULT_SHEET)


def rejection_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return rejection_kpis(Tables(spark, root).review_log, DEFAULT_SHEET)


def rejection_share_job(spark: SparkSession, root: str) -> DataFrame:
    return rejection_share(Tables(spark, root).review_log, DEFAULT_SHEET)


def monthly_kpi_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the month's summary, KPI series and shares, returning the KPI series as written."""
    sheet_folder = re.sub(r"[^0-9A-Za-z]+", "_", DEFAULT_SHEET).strip("_")
    out = os.path.join(output_folder(spark, "monthly_kpi_report", root), sheet_folder)
    return write_monthly_kpi_report(Tables(spark, root).review_log, DEFAULT_SHEET, out)["kpis"]


def rejection_kpis_by_sheet_job(spark: SparkSession, root: str) -> DataFrame:
    return rejection_kpis_by_sheet(Tables(spark, root).review_log)


def rejections_by_department_reason_job(spark: SparkSession, root: str) -> DataFrame:
    return rejections_by_department_reason(Tables(spark, root).review_log)


def rejected_accounts_activity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rejected_accounts_activity(t.review_log, t.accounts, t.transactions)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Sheet-specific queries are written for DEFAULT_SHEET = January '21.


def _amount_sql(col: str) -> str:
    text = f"trim(regexp_replace({col}, '[$,]', '', 'g'))"
    return f"CASE WHEN regexp_matches({text}, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({text} AS DECIMAL(18,2)) END"


_CLEAN = f"""
clean AS (
    SELECT sheet,
           CASE WHEN regexp_matches(review_date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
                THEN CAST(try_strptime(review_date, '%m/%d/%Y') AS DATE) END AS review_date,
           upper(trim(public_id)) AS public_id_clean,
           rejected = 'Yes' AS rejected, reason, department,
           {_amount_sql('month_amount')} AS month_amount,
           {_amount_sql('life_amount')} AS life_amount,
           month_amount AS month_text, life_amount AS life_text
    FROM review_log
),
rej AS (SELECT * FROM clean WHERE rejected),
sheet_rej AS (SELECT * FROM rej WHERE sheet = 'January ''21')"""

CLEAN_REVIEW_SHEET_SQL = f"""
WITH {_CLEAN}
SELECT sheet, review_date, public_id_clean, rejected, reason, department, month_amount, life_amount,
       NOT ((month_text <> '' AND month_amount IS NULL) OR (life_text <> '' AND life_amount IS NULL)) AS amount_ok
FROM clean
"""

REJECTION_SUMMARY_SQL = f"""
WITH {_CLEAN},
s AS (
    SELECT reason, false AS is_total, count(*) FILTER (WHERE month_amount <> 0) AS nonzero,
           CAST(coalesce(sum(month_amount), 0) AS DECIMAL(28,2)) AS total,
           CAST(sum(month_amount) AS DOUBLE) / nullif(count(month_amount), 0) AS mean,
           max(month_amount) AS max
    FROM sheet_rej WHERE reason <> '' GROUP BY reason
    UNION ALL
    SELECT NULL, true, count(*) FILTER (WHERE month_amount <> 0),
           CAST(coalesce(sum(month_amount), 0) AS DECIMAL(28,2)),
           CAST(sum(month_amount) AS DOUBLE) / nullif(count(month_amount), 0), max(month_amount)
    FROM sheet_rej
)
SELECT * FROM s
"""


def _kpi_sql(source: str, extra: str) -> str:
    keys = f"{extra}, " if extra else ""
    return f"""
r AS (
    SELECT {keys}reason AS key, CAST(count(*) AS DOUBLE) AS rows,
           CAST(coalesce(sum(month_amount), 0) AS DOUBLE) AS month_sum,
           CAST(sum(month_amount) AS DOUBLE) / nullif(count(month_amount), 0) AS month_mean,
           CAST(max(month_amount) AS DOUBLE) AS month_max,
           CAST(coalesce(sum(life_amount), 0) AS DOUBLE) AS life_sum,
           CAST(sum(life_amount) AS DOUBLE) / nullif(count(life_amount), 0) AS life_mean,
           CAST(max(life_amount) AS DOUBLE) AS life_max
    FROM {source} GROUP BY ALL
),
d AS (
    SELECT {keys}department AS key, CAST(count(*) AS DOUBLE) AS rows,
           CAST(coalesce(sum(month_amount), 0) AS DOUBLE) AS month_sum,
           CAST(coalesce(sum(life_amount), 0) AS DOUBLE) AS life_sum
    FROM {source} GROUP BY ALL
)
SELECT {keys}'reason' AS dimension, key, 'rows' AS metric, rows AS value FROM r
UNION ALL SELECT {keys}'reason', key, 'month_sum', month_sum FROM r
UNION ALL SELECT {keys}'reason', key, 'month_mean', month_mean FROM r
UNION ALL SELECT {keys}'reason', key, 'month_max', month_max FROM r
UNION ALL SELECT {keys}'reason', key, 'life_sum', life_sum FROM r
UNION ALL SELECT {keys}'reason', key, 'life_mean', life_mean FROM r
UNION ALL SELECT {keys}'reason', key, 'life_max', life_max FROM r
UNION ALL SELECT {keys}'department', key, 'rows', rows FROM d
UNION ALL SELECT {keys}'department', key, 'month_sum', month_sum FROM d
UNION ALL SELECT {keys}'department', key, 'life_sum', life_sum FROM d
"""


REJECTION_KPIS_SQL = f"WITH {_CLEAN}, {_kpi_sql('sheet_rej', '')}"

MONTHLY_KPI_REPORT_SQL = REJECTION_KPIS_SQL

REJECTION_KPIS_BY_SHEET_SQL = f"WITH {_CLEAN}, {_kpi_sql('rej', 'sheet')}"

REJECTION_SHARE_SQL = f"""
WITH {_CLEAN},
p AS (SELECT reason, CAST(coalesce(sum(month_amount), 0) AS DECIMAL(28,2)) AS amount FROM sheet_rej GROUP BY 1)
SELECT reason, amount,
       CASE WHEN sum(amount) OVER () = 0 THEN NULL
            ELSE CAST(amount AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) END AS share
FROM p
"""

REJECTIONS_BY_DEPARTMENT_REASON_SQL = f"""
WITH {_CLEAN}
SELECT department, reason, count(*) AS rows,
       CAST(coalesce(sum(month_amount), 0) AS DECIMAL(28,2)) AS month_sum,
       CAST(coalesce(sum(life_amount), 0) AS DECIMAL(28,2)) AS life_sum
FROM rej GROUP BY 1, 2
"""

REJECTED_ACCOUNTS_ACTIVITY_SQL = f"""
WITH {_CLEAN},
v AS (
    SELECT a.public_id, a.account_id, count(*) AS rejections, max(r.review_date) AS last_review
    FROM rej r JOIN accounts a ON a.public_id = r.public_id_clean GROUP BY 1, 2
),
t AS (
    SELECT account_id, count(*) AS transactions, sum(cash) AS cash, max(server_time) AS last_transaction
    FROM (SELECT DISTINCT * FROM atm_transactions) GROUP BY 1
)
SELECT v.public_id, v.account_id, v.rejections, v.last_review, coalesce(t.transactions, 0) AS transactions,
       CAST(coalesce(t.cash, 0) AS DECIMAL(28,2)) AS lifetime_cash, t.last_transaction
FROM v LEFT JOIN t USING (account_id)
"""
