"""Per-account transaction activity beyond the monthly screens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.functions import count_distinct_with_null, exclude_values, total_of
from tellerscope.operators import once_per_tx
from tellerscope.operators.components import connected_components
from tellerscope.session import ensure_checkpoint_dir
from tellerscope.sources import Tables

MONEY = "decimal(28,2)"
TRAILING_DAYS = 31
# Cash amount from which a money business files a currency transaction report.
REPORTING_THRESHOLD = 10_000
# A week is unusual when it exceeds the mean of at least this many earlier
# active weeks of the account by more than this many standard deviations.
MIN_HISTORY_WEEKS = 4
UNUSUAL_DEVIATIONS = 3.0
# An account is dormant after this many days without a completed buy (or,
# before its first buy, since signup); its return is reported when that day's
# completed buys reach this much cash.
DORMANT_DAYS = 90
REACTIVATION_CASH = 3_000
# A new account's first week: its signup day and the six days after it, and
# the completed-buy cash in that week from which the account is reported.
NEW_ACCOUNT_DAYS = 7
NEW_ACCOUNT_CASH = 5_000


def distinct_wallets_per_account(transactions: DataFrame) -> DataFrame:
    """Distinct destination wallets per account; a missing wallet counts as one value."""
    return (
        once_per_tx(transactions.select("tx_id", "account_id", "wallet"))
        .groupBy("account_id")
        .agg(
            count_distinct_with_null("wallet").alias("wallets"),
            F.count_distinct("wallet").alias("non_null_wallets"),
            F.count("*").alias("transactions"),
        )
    )


def trailing_cash_by_account(accounts: DataFrame, transactions: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Non-sell cash of each updated account from ``days`` before its last update onward.

    Transactions are first summed per (account, day), so the join with the
    accounts table works on one row per active day instead of per transaction.
    """
    per_day = (
        once_per_tx(
            transactions.where(~F.col("tx_type").eqNullSafe(F.lit(1))).select(
                "tx_id", "account_id", "server_time", "cash"
            )
        )
        .groupBy("account_id", F.to_date("server_time").alias("day"))
        .agg(F.sum("cash").alias("_cash"), F.count("*").alias("_n"))
    )
    updated = accounts.where(F.col("updated_time").isNotNull()).select("account_id", "updated_time")
    start = F.col("updated_time") - F.expr(f"INTERVAL {int(days)} DAYS")
    inside = per_day.join(updated.select("account_id", "updated_time"), "account_id").where(
        F.col("day").cast("timestamp_ntz") >= start
    )
    sums = inside.groupBy("account_id").agg(F.sum("_cash").alias("_cash"), F.sum("_n").alias("_n"))
    return updated.join(sums, "account_id", "left").select(
        "account_id",
        "updated_time",
        F.coalesce(F.col("_cash"), F.lit(0)).cast(MONEY).alias("trailing_cash"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("transactions"),
    )


def _completed_buys(transactions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Completed cash buys, each counted once, with the given columns."""
    done = transactions.where((F.col("tx_type") == 0) & (F.col("status") == 1))
    return once_per_tx(done.select("tx_id", *columns))


def structuring_alerts(
    transactions: DataFrame, accounts: DataFrame, threshold: int = REPORTING_THRESHOLD, min_buys: int = 2
) -> DataFrame:
    """Account-days whose completed cash buys reach ``threshold`` only together.

    A day is flagged when the account made at least ``min_buys`` completed
    buys that each stay under ``threshold`` but add up to ``threshold`` or
    more: cash split to avoid a currency transaction report. Days are calendar
    days of the operator's clock; ``machines`` shows whether the buys were
    spread over several machines. Buys are summed per (account, day) with
    map-side partial aggregation, so even an account with a large share of all
    rows is reduced in every task before the shuffle, and only flagged days
    meet the accounts table. Alerts of accounts missing from ``accounts`` are
    kept with a null ``public_id``.
    """
    buys = _completed_buys(
        transactions.where(F.col("cash").isNotNull()), ["account_id", "machine_id", "server_time", "cash"]
    )
    days = (
        buys.groupBy("account_id", F.to_date("server_time").alias("day"))
        .agg(
            F.count("*").alias("buys"),
            F.count_distinct("machine_id").alias("machines"),
            F.sum("cash").cast(MONEY).alias("total_cash"),
            F.max("cash").alias("largest_buy"),
            F.min("server_time").alias("first_time"),
            F.max("server_time").alias("last_time"),
        )
        .where(
            (F.col("buys") >= min_buys) & (F.col("largest_buy") < threshold) & (F.col("total_cash") >= threshold)
        )
    )
    return days.join(accounts.select("account_id", "public_id"), "account_id", "left").select(
        "account_id", "public_id", "day", "buys", "machines", "total_cash", "largest_buy", "first_time", "last_time"
    )


def weekly_velocity(
    transactions: DataFrame,
    accounts: DataFrame,
    min_history: int = MIN_HISTORY_WEEKS,
    deviations: float = UNUSUAL_DEVIATIONS,
) -> DataFrame:
    """Per account and active week: completed buys, cash, machines and wallets, flagged when unusual.

    Weeks start on Monday. ``prior_weeks``, ``prior_mean`` and ``prior_std``
    describe the account's earlier active weeks (weeks without buys are not
    counted). A week is ``unusual`` when there are at least ``min_history``
    earlier weeks and its cash exceeds their mean by more than ``deviations``
    sample standard deviations. The window runs over one row per account and
    week, so its partitions stay small however active an account is.
    """
    buys = _completed_buys(transactions, ["account_id", "machine_id", "wallet", "server_time", "cash"])
    weeks = buys.groupBy("account_id", F.date_trunc("week", "server_time").cast("date").alias("week")).agg(
        F.count("*").alias("buys"),
        total_of("cash", MONEY).alias("cash"),
        F.count_distinct("machine_id").alias("machines"),
        F.count_distinct("wallet").alias("wallets"),
    )
    earlier = Window.partitionBy("account_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    amount = F.col("cash").cast("double")
    history = weeks.select(
        "*",
        F.count(F.lit(1)).over(earlier).alias("prior_weeks"),
        F.sum("cash").over(earlier).alias("_sum"),
        F.avg(amount).over(earlier).alias("_mean"),
        F.stddev_samp(amount).over(earlier).alias("_std"),
    )
    unusual = (F.col("prior_weeks") >= min_history) & (amount > F.col("_mean") + F.lit(deviations) * F.col("_std"))
    return history.join(accounts.select("account_id", "public_id"), "account_id", "left").select(
        "account_id", "public_id", "week", "buys", "cash", "machines", "wallets", "prior_weeks",
        F.try_divide(F.col("_sum"), F.col("prior_weeks")).cast(MONEY).alias("prior_mean"),
        F.col("_std").cast(MONEY).alias("prior_std"),
        F.coalesce(unusual, F.lit(False)).alias("unusual"),
    )


def dormant_reactivations(
    transactions: DataFrame,
    accounts: DataFrame,
    dormant_days: int = DORMANT_DAYS,
    min_cash: int = REACTIVATION_CASH,
) -> DataFrame:
    """Days an account returns with a large cash buy after a long quiet spell.

    The quiet spell runs from the account's previous day with a completed buy
    (``since`` = 'last_buy') or, for its first such day, from its signup
    (``since`` = 'signup'). A day is reported when the spell lasted at least
    ``dormant_days`` days and the day's completed buys add up to ``min_cash``
    or more: dormant and sleeper accounts suddenly used to move cash. Buys are
    summed per (account, day) with map-side partial aggregation before the
    window, which then runs over one row per active day of an account, so an
    account with a large share of all transactions never sorts its raw rows in
    one task. Days of accounts missing from ``accounts`` are compared with the
    previous buy only.
    """
    buys = _completed_buys(transactions, ["account_id", "machine_id", "server_time", "cash"])
    days = buys.groupBy("account_id", F.to_date("server_time").alias("day")).agg(
        F.count("*").alias("buys"),
        total_of("cash", MONEY).alias("cash"),
        F.count_distinct("machine_id").alias("machines"),
    )
    by_day = Window.partitionBy("account_id").orderBy("day")
    people = accounts.select("account_id", "public_id", F.to_date("created_time").alias("_signup"))
    spells = days.join(people, "account_id", "left").withColumn("_last", F.lag("day").over(by_day))
    previous = F.coalesce(F.col("_last"), F.col("_signup"))
    idle = F.date_diff(F.col("day"), previous)
    return spells.where((idle >= dormant_days) & (F.col("cash") >= min_cash)).select(
        "account_id", "public_id", "day",
        previous.alias("previous_day"),
        idle.alias("idle_days"),
        F.when(F.col("_last").isNotNull(), F.lit("last_buy")).otherwise(F.lit("signup")).alias("since"),
        "buys", "cash", "machines",
    )


def new_account_cash(
    transactions: DataFrame,
    accounts: DataFrame,
    days: int = NEW_ACCOUNT_DAYS,
    min_cash: int = NEW_ACCOUNT_CASH,
) -> DataFrame:
    """New accounts that move ``min_cash`` or more in completed buys within their first ``days`` days.

    The first days are calendar days from the signup day on, signup day
    included. Buys are summed per (account, day) with map-side partial
    aggregation first, so only one row per active day of an account meets
    the accounts table, and a hot account never reaches the join as raw rows.
    Accounts missing from ``accounts`` have no signup and are not reported.
    """
    buys = _completed_buys(transactions, ["account_id", "server_time", "cash"])
    per_day = buys.groupBy("account_id", F.to_date("server_time").alias("day")).agg(
        F.count("*").alias("_buys"), F.sum("cash").alias("_cash"), F.min("server_time").alias("_first")
    )
    signups = accounts.select("account_id", "public_id", "created_time", F.to_date("created_time").alias("_signup"))
    early = per_day.join(signups, "account_id").where(
        (F.col("day") >= F.col("_signup")) & (F.col("day") < F.date_add(F.col("_signup"), days))
    )
    return (
        early.groupBy("account_id", "public_id", "created_time")
        .agg(
            F.min("_first").alias("first_buy_time"),
            F.count("*").alias("active_days"),
            F.sum("_buys").alias("buys"),
            total_of("_cash", MONEY).alias("cash"),
        )
        .where(F.col("cash") >= min_cash)
        .select("account_id", "public_id", "created_time", "first_buy_time", "active_days", "buys", "cash")
    )


def wallet_linked_account_groups(transactions: DataFrame, excluded_wallets: Sequence[str] = ()) -> DataFrame:
    """Accounts linked through any chain of shared destination wallets.

    Only wallets used by two or more accounts can link anything, so the graph
    is built from those. Each wallet links its accounts as a star around the
    wallet's smallest account (never all pairs), and the groups are the
    connected components of that graph, labelled by their smallest account.
    """
    uses = transactions.where(exclude_values("wallet", excluded_wallets))
    pairs = uses.select("account_id", "wallet").distinct()
    linking = pairs.groupBy("wallet").agg(F.min("account_id").alias("hub"), F.count("*").alias("_n")).where(
        F.col("_n") >= 2
    )
    ensure_checkpoint_dir(transactions.sparkSession)
    linked = pairs.join(linking.select("wallet", "hub"), "wallet").checkpoint()  # read again once the groups are known
    edges = linked.where(F.col("account_id") != F.col("hub")).select(
        F.col("hub").alias("src"), F.col("account_id").alias("dst")
    )
    labels = connected_components(edges).withColumnRenamed("node", "account_id")
    sizes = labels.groupBy("component").agg(F.count("*").alias("group_size"))
    wallets = linked.groupBy("account_id").agg(F.count("*").alias("wallets"))
    return (
        labels.join(sizes, "component")
        .join(wallets, "account_id")
        .select("account_id", F.col("component").alias("group_id"), "group_size", "wallets")
    )


# ---------------------------------------------------------------- jobs


def distinct_wallets_per_account_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_wallets_per_account(Tables(spark, root).transactions)


def trailing_cash_by_account_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trailing_cash_by_account(t.accounts, t.transactions)


def wallet_linked_account_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return wallet_linked_account_groups(Tables(spark, root).transactions)


def structuring_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return structuring_alerts(t.transactions, t.accounts)


def weekly_velocity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return weekly_velocity(t.transactions, t.accounts)


def dormant_reactivations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dormant_reactivations(t.transactions, t.accounts)


def new_account_cash_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return new_account_cash(t.transactions, t.accounts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DISTINCT_WALLETS_PER_ACCOUNT_SQL = """
SELECT account_id,
       count(DISTINCT wallet) + max(CASE WHEN wallet IS NULL THEN 1 ELSE 0 END) AS wallets,
       count(DISTINCT wallet) AS non_null_wallets, count(*) AS transactions
FROM (SELECT DISTINCT * FROM atm_transactions) GROUP BY account_id
"""

TRAILING_CASH_BY_ACCOUNT_SQL = """
WITH t AS (SELECT DISTINCT * FROM atm_transactions WHERE tx_type IS DISTINCT FROM 1),
s AS (
    SELECT a.account_id, sum(t.cash) AS cash, count(*) AS n
    FROM accounts a JOIN t ON t.account_id = a.account_id
    WHERE a.updated_time IS NOT NULL
      AND CAST(CAST(t.server_time AS DATE) AS TIMESTAMP) >= a.updated_time - INTERVAL 31 DAY
    GROUP BY 1
)
SELECT a.account_id, a.updated_time, CAST(coalesce(s.cash, 0) AS DECIMAL(28,2)) AS trailing_cash,
       coalesce(s.n, 0) AS transactions
FROM accounts a LEFT JOIN s USING (account_id)
WHERE a.updated_time IS NOT NULL
"""

STRUCTURING_ALERTS_SQL = """
WITH b AS (
    SELECT DISTINCT tx_id, account_id, machine_id, server_time, cash FROM atm_transactions
    WHERE tx_type = 0 AND status = 1 AND cash IS NOT NULL
),
d AS (
    SELECT account_id, CAST(server_time AS DATE) AS day, count(*) AS buys, count(DISTINCT machine_id) AS machines,
           CAST(sum(cash) AS DECIMAL(28,2)) AS total_cash, max(cash) AS largest_buy,
           min(server_time) AS first_time, max(server_time) AS last_time
    FROM b GROUP BY 1, 2
    HAVING count(*) >= 2 AND max(cash) < 10000 AND sum(cash) >= 10000
)
SELECT d.account_id, a.public_id, d.day, d.buys, d.machines, d.total_cash, d.largest_buy, d.first_time, d.last_time
FROM d LEFT JOIN accounts a USING (account_id)
"""

WEEKLY_VELOCITY_SQL = """
WITH b AS (
    SELECT DISTINCT tx_id, account_id, machine_id, wallet, server_time, cash FROM atm_transactions
    WHERE tx_type = 0 AND status = 1
),
w AS (
    SELECT account_id, CAST(date_trunc('week', server_time) AS DATE) AS week, count(*) AS buys,
           CAST(coalesce(sum(cash), 0) AS DECIMAL(28,2)) AS cash,
           count(DISTINCT machine_id) AS machines, count(DISTINCT wallet) AS wallets
    FROM b GROUP BY 1, 2
),
h AS (
    SELECT *, count(*) OVER prior AS prior_weeks,
           avg(CAST(cash AS DOUBLE)) OVER prior AS m, stddev_samp(CAST(cash AS DOUBLE)) OVER prior AS s,
           round(CAST(sum(cash) OVER prior * 100 AS DOUBLE) / count(*) OVER prior) / 100 AS mean_cents
    FROM w
    WINDOW prior AS (PARTITION BY account_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT h.account_id, a.public_id, h.week, h.buys, h.cash, h.machines, h.wallets, h.prior_weeks,
       CAST(h.mean_cents AS DECIMAL(28,2)) AS prior_mean, CAST(h.s AS DECIMAL(28,2)) AS prior_std,
       coalesce(h.prior_weeks >= 4 AND CAST(h.cash AS DOUBLE) > h.m + 3.0 * h.s, false) AS unusual
FROM h LEFT JOIN accounts a USING (account_id)
"""

DORMANT_REACTIVATIONS_SQL = """
WITH b AS (
    SELECT DISTINCT tx_id, account_id, machine_id, server_time, cash FROM atm_transactions
    WHERE tx_type = 0 AND status = 1
),
d AS (
    SELECT account_id, CAST(server_time AS DATE) AS day, count(*) AS buys,
           CAST(coalesce(sum(cash), 0) AS DECIMAL(28,2)) AS cash, count(DISTINCT machine_id) AS machines
    FROM b GROUP BY 1, 2
),
g AS (
    SELECT d.*, a.public_id, CAST(a.created_time AS DATE) AS signup_day,
           lag(d.day) OVER (PARTITION BY d.account_id ORDER BY d.day) AS last_day
    FROM d LEFT JOIN accounts a USING (account_id)
)
SELECT account_id, public_id, day, coalesce(last_day, signup_day) AS previous_day,
       CAST(day - coalesce(last_day, signup_day) AS INTEGER) AS idle_days,
       CASE WHEN last_day IS NOT NULL THEN 'last_buy' ELSE 'signup' END AS since,
       buys, cash, machines
FROM g
WHERE day - coalesce(last_day, signup_day) >= 90 AND cash >= 3000
"""

NEW_ACCOUNT_CASH_SQL = """
WITH b AS (
    SELECT DISTINCT tx_id, account_id, server_time, cash FROM atm_transactions WHERE tx_type = 0 AND status = 1
)
SELECT a.account_id, a.public_id, a.created_time, min(b.server_time) AS first_buy_time,
       count(DISTINCT CAST(b.server_time AS DATE)) AS active_days, count(*) AS buys,
       CAST(coalesce(sum(b.cash), 0) AS DECIMAL(28,2)) AS cash
FROM b JOIN accounts a USING (account_id)
WHERE CAST(b.server_time AS DATE) >= CAST(a.created_time AS DATE)
  AND CAST(b.server_time AS DATE) < CAST(a.created_time AS DATE) + 7
GROUP BY a.account_id, a.public_id, a.created_time
HAVING coalesce(sum(b.cash), 0) >= 5000
"""
