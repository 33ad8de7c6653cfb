"""What the monthly screens achieve: customers flagged, and later reviewed, rejected and reported.

All months are screened at once, from one pass over the transactions per
screen. A customer's outcomes reduce to three dates (last review, last rejection,
last filing), so the flagged customers of every month meet one row each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.functions import exclude_values, parse_slash_date
from tellerscope.operators import keep_large_groups, once_per_tx
from tellerscope.plans.case_file import load_case_requests
from tellerscope.plans.persons import reviewed_id
from tellerscope.plans.review import REJECTED
from tellerscope.plans.screening import BAND, BANDS, STACKED_ACCOUNTS_BY_MONTH_SQL, stacked_accounts_by_month
from tellerscope.sources import Tables


def high_volume_by_month(transactions: DataFrame, accounts: DataFrame, band: int = BAND, bands: int = BANDS) -> DataFrame:
    """``(month, public_id)`` of the high-volume screen run on the first day after each month.

    Lifetime totals run over one row per account and month. That first day
    counts as well, so its cash is also carried to the month before.
    """
    rows = once_per_tx(transactions.select("tx_id", "account_id", "cash", "server_time"))
    month, first = F.trunc(F.to_date("server_time"), "month"), F.dayofmonth("server_time") == 1
    monthly = rows.groupBy("account_id", month.alias("month")).agg(
        F.sum("cash").alias("cash"), F.sum(F.when(first, F.col("cash"))).alias("next_cash"), F.max(first).alias("on_first")
    )
    screened = monthly.select("account_id", "month", "cash", F.lit(None).cast("decimal(28,2)").alias("next_cash")).unionByName(
        monthly.where("on_first").select("account_id", F.add_months("month", -1).alias("month"), F.lit(None).cast("decimal(28,2)").alias("cash"), "next_cash")
    ).groupBy("account_id", "month").agg(F.sum("cash").alias("cash"), F.sum("next_cash").alias("next_cash"))
    so_far = F.sum("cash").over(Window.partitionBy("account_id").orderBy("month"))
    total = F.coalesce(so_far, F.lit(0)) + F.coalesce("next_cash", F.lit(0))
    found = screened.withColumn("total", total).where((F.col("total") >= band) & (F.col("total") < band * (bands + 1)))
    return found.join(accounts.select("account_id", "public_id"), "account_id").select("month", "public_id")


def flagged_by_month(t: Tables, excluded_wallets: Sequence[str] = ()) -> DataFrame:
    """``(month, screen, public_id)`` of all three screens, for every month with a transaction."""
    month = F.trunc(F.to_date("server_time"), "month").alias("month")
    pairs = t.transactions.where(exclude_values("wallet", excluded_wallets)).select(month, "wallet", "account_id").distinct()
    shared = keep_large_groups(pairs.join(t.accounts.select("account_id", "public_id"), "account_id"), ["month", "wallet"], 2)
    screens = {
        "stacking": stacked_accounts_by_month(t.accounts, t.transactions, t.machines),
        "shared_wallet": shared,
        "high_volume": high_volume_by_month(t.transactions, t.accounts),
    }
    flagged = None
    for name, rows in screens.items():
        part = rows.select("month", F.lit(name).alias("screen"), "public_id")
        flagged = part if flagged is None else flagged.unionByName(part)
    return flagged.distinct().join(t.transactions.select(month).distinct(), "month", "left_semi")


def screening_outcomes(t: Tables, excluded_wallets: Sequence[str] = ()) -> DataFrame:
    """Per month and screen: customers flagged, and of these reviewed, rejected and filed from that month on."""
    rejected = F.when(F.col("rejected") == REJECTED, F.col("day"))
    reviews = (
        t.review_log.select(reviewed_id("public_id").alias("public_id"), parse_slash_date("review_date").alias("day"), "rejected")
        .groupBy("public_id").agg(F.max("day").alias("reviewed_on"), F.max(rejected).alias("rejected_on"))
    )
    requested = load_case_requests(t.case_requests, t.accounts).where("found").select("case_id", "public_id").distinct()
    filings = requested.join(t.sar_filings.select("case_id", "filed_time"), "case_id").groupBy("public_id").agg(F.max("filed_time").alias("filed_on"))
    known = flagged_by_month(t, excluded_wallets).join(reviews, "public_id", "left").join(filings, "public_id", "left")
    counts = known.groupBy("month", "screen").agg(
        F.count("*").alias("flagged"), *[F.count_if(F.to_date(f"{x}_on") >= F.col("month")).alias(x) for x in ("reviewed", "rejected", "filed")]
    )
    return counts.withColumn("precision", F.when(F.col("reviewed") > 0, F.col("rejected") / F.col("reviewed")))


def screening_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return screening_outcomes(Tables(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCREENING_OUTCOMES_SQL = rf"""
WITH tx AS (SELECT DISTINCT * FROM atm_transactions),
months AS (SELECT DISTINCT CAST(date_trunc('month', server_time) AS DATE) AS month FROM tx),
flagged AS (
    SELECT month, 'stacking' AS screen, public_id FROM ({STACKED_ACCOUNTS_BY_MONTH_SQL})
    UNION SELECT month, 'shared_wallet', public_id FROM (
        SELECT CAST(date_trunc('month', server_time) AS DATE) AS month, a.public_id,
               count(DISTINCT account_id) OVER (PARTITION BY date_trunc('month', server_time), wallet) AS customers
        FROM tx JOIN accounts a USING (account_id) WHERE wallet IS NOT NULL
    ) WHERE customers >= 2
    UNION SELECT m.month, 'high_volume', a.public_id
    FROM months m JOIN tx ON tx.server_time < m.month + INTERVAL 1 MONTH + INTERVAL 1 DAY JOIN accounts a USING (account_id)
    GROUP BY m.month, a.public_id
    HAVING max(tx.server_time) >= m.month AND sum(tx.cash) >= {BAND} AND sum(tx.cash) < {BAND * (BANDS + 1)}
),
reviews AS (
    SELECT upper(regexp_replace(public_id, '^\s+|\s+$', '', 'g')) AS public_id, rejected, try_strptime(review_date, '%m/%d/%Y') AS day
    FROM review_log WHERE regexp_full_match(review_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
),
filings AS (
    SELECT upper(regexp_replace(r.public_id, '^\s+|\s+$', '', 'g')) AS public_id, s.filed_time FROM case_requests r JOIN sar_filings s USING (case_id)
),
outcomes AS (
    SELECT f.*, EXISTS (SELECT 1 FROM reviews r WHERE r.public_id = f.public_id AND r.day >= f.month) AS was_reviewed,
           EXISTS (SELECT 1 FROM reviews r WHERE r.public_id = f.public_id AND r.day >= f.month AND r.rejected = 'Yes') AS was_rejected,
           EXISTS (SELECT 1 FROM filings s WHERE s.public_id = f.public_id AND s.filed_time >= f.month) AS was_filed
    FROM flagged f WHERE f.month IN (SELECT month FROM months)
)
SELECT month, screen, count(*) AS flagged, count(*) FILTER (was_reviewed) AS reviewed, count(*) FILTER (was_rejected) AS rejected,
       count(*) FILTER (was_filed) AS filed, count(*) FILTER (was_rejected) / nullif(count(*) FILTER (was_reviewed), 0) AS precision
FROM outcomes GROUP BY 1, 2
"""
