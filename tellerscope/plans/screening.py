"""Monthly screens: high-volume customers, shared wallets and stacked accounts.

Three independent screens run for one ``as_of`` date:

* **High volume**: recently active customers whose lifetime cash lies in one
  of ten $100,000 bands. Being a high-volume customer is not suspicious in
  itself, but such customers are monitored.
* **Shared wallets**: destination wallets that two or more customers sent to
  in the previous calendar month, a sign of people pooling funds.
* **Stacking**: unverified accounts created last month at one machine within
  an hour of each other, a way to stay under identification limits.

Every screen aggregates before it joins: transactions are reduced to one row
per account, per (wallet, account) or per (account, machine) with map-side
partial aggregation, and only those small results meet the accounts table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.functions import (
    exclude_values,
    in_previous_month,
    ntz_literal,
    previous_month_start,
    total_of,
    total_where,
)
from tellerscope.operators import burst_ids, keep_large_groups, neighbour_gaps, once_per_tx
from tellerscope.plans.identity import chosen_details
from tellerscope.session import ensure_checkpoint_dir, output_folder
from tellerscope.sources import Tables, publish

# The month whose screens the registered jobs produce: the data ends in March
# 2021, so these are the screens of February 2021.
DEFAULT_AS_OF = dt.date(2021, 3, 31)

BAND = 100_000
BANDS = 10
MONEY = "decimal(28,2)"


def _day_after(as_of: dt.date) -> dt.datetime:
    return dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())


def _ts(value: dt.datetime | dt.date):
    return ntz_literal(value)


# ---------------------------------------------------------------- high volume


def lifetime_cash_by_account(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per known account: transaction count, cash by type, first and last time."""
    cash = F.col("cash")
    kind = F.col("tx_type")

    def cash_of(code: int):
        return total_where(kind == code, cash, MONEY)

    per_account = (
        once_per_tx(transactions.select("tx_id", "account_id", "tx_type", "cash", "server_time"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("transactions"),
            total_of(cash, MONEY).alias("total_cash"),
            cash_of(0).alias("bought"),
            cash_of(1).alias("sold"),
            cash_of(2).alias("withdrawn"),
            F.min("server_time").alias("first_time"),
            F.max("server_time").alias("last_time"),
        )
    )
    return per_account.join(accounts.select("account_id", "public_id"), "account_id").select(
        "account_id", "public_id", "transactions", "total_cash", "bought", "sold", "withdrawn",
        "first_time", "last_time",
    )


def _active_totals(transactions: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Lifetime cash and last time per public ID up to ``as_of``, for recently active customers."""
    per_account = (
        once_per_tx(
            transactions.where(F.col("server_time") < _ts(_day_after(as_of))).select(
                "tx_id", "account_id", "cash", "server_time"
            )
        )
        .groupBy("account_id")
        .agg(F.sum("cash").alias("total_cash"), F.max("server_time").alias("last_time"))
        .where(F.col("last_time") >= _ts(previous_month_start(as_of)))
    )
    return per_account.join(accounts.select("account_id", "public_id"), "account_id")


def _band_floor(total: str, band: int):
    return (F.floor(F.col(total) / F.lit(band)) * F.lit(band)).cast("bigint")


def high_volume_customers(
    transactions: DataFrame,
    accounts: DataFrame,
    as_of: dt.date,
    band: int = BAND,
    bands: int | None = BANDS,
) -> DataFrame:
    """Recently active customers in ``bands`` cash bands of width ``band``, from ``band`` up.

    A customer is recently active when their last transaction is on or after
    the first day of the month before ``as_of``'s month. Bands are half-open,
    ``[floor, floor + band)``; ``bands=None`` lifts the ceiling.
    """
    totals = _active_totals(transactions, accounts, as_of)
    keep = F.col("total_cash") >= F.lit(band)
    if bands is not None:
        keep = keep & (F.col("total_cash") < F.lit(band * (bands + 1)))
    return totals.where(keep).select(
        _band_floor("total_cash", band).alias("band_floor"),
        "public_id",
        F.col("total_cash").cast(MONEY).alias("total_cash"),
        "last_time",
    )


def high_volume_band_counts(
    transactions: DataFrame, accounts: DataFrame, as_of: dt.date, band: int = BAND
) -> DataFrame:
    """Recently active customers per cash band, with no upper ceiling."""
    totals = _active_totals(transactions, accounts, as_of).where(F.col("total_cash") >= F.lit(band))
    return (
        totals.groupBy(_band_floor("total_cash", band).alias("band_floor"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_cash").cast("decimal(38,2)").alias("total_cash"),
            F.max("total_cash").cast(MONEY).alias("max_cash"),
        )
    )


# ---------------------------------------------------------------- shared wallets


def shared_wallets(
    transactions: DataFrame,
    accounts: DataFrame,
    account_details: DataFrame,
    sites: DataFrame,
    as_of: dt.date,
    excluded_wallets: Sequence[str] = (),
    min_accounts: int = 2,
) -> DataFrame:
    """Wallets that ``min_accounts`` or more customers sent to in the previous month.

    One row per (wallet, customer) with the customer's city and state and the
    cash they sent there from machines at known sites. Wallets compare exactly;
    operator-owned wallets go in ``excluded_wallets``.
    """
    month = (
        transactions.where(
            in_previous_month("server_time", as_of) & exclude_values("wallet", excluded_wallets)
        )
        .select("tx_id", "account_id", "wallet", "cash", "site_id")
    )
    known_sites = sites.select("site_id", F.lit(True).alias("_known"))
    pairs = (
        once_per_tx(month)
        .join(known_sites, "site_id", "left")
        .groupBy("wallet", "account_id")
        .agg(F.sum(F.when(F.col("_known"), F.col("cash"))).cast(MONEY).alias("cash_sent"))
        .join(accounts.select("account_id", "public_id"), "account_id")
    )
    shared = keep_large_groups(pairs, ["wallet"], min_accounts)
    places = chosen_details(account_details).select("account_id", "city", "state")
    return shared.join(places, "account_id", "left").select("wallet", "public_id", "city", "state", "cash_sent")


def shared_wallets_by_month(
    transactions: DataFrame,
    accounts: DataFrame,
    excluded_wallets: Sequence[str] = (),
    min_accounts: int = 2,
) -> DataFrame:
    """The shared-wallet screen for every calendar month at once."""
    per_pair = (
        once_per_tx(
            transactions.where(exclude_values("wallet", excluded_wallets)).select(
                "tx_id", "account_id", "wallet", "cash", "server_time"
            )
        )
        .withColumn("month", F.trunc(F.to_date("server_time"), "month"))
        .groupBy("month", "wallet", "account_id")
        .agg(F.count("*").alias("_rows"), F.sum("cash").alias("_cash"))
        .join(accounts.select("account_id"), "account_id", "left_semi")
    )
    return (
        per_pair.groupBy("month", "wallet")
        .agg(
            F.count("*").alias("customers"),
            F.sum("_rows").alias("transactions"),
            F.sum("_cash").cast(MONEY).alias("cash"),
        )
        .where(F.col("customers") >= min_accounts)
    )


# ---------------------------------------------------------------- stacking


def _stacking_rows(
    accounts: DataFrame, transactions: DataFrame, machines: DataFrame, candidates: DataFrame, extra: Sequence[str]
) -> DataFrame:
    """Distinct (machine, candidate) rows for every machine a candidate ever used."""
    used = (
        transactions.select("account_id", "machine_id")
        .join(candidates.select("account_id"), "account_id", "left_semi")
        .distinct()
    )
    return (
        used.join(machines.select("machine_id", "machine_number"), "machine_id")
        .join(candidates, "account_id")
        .select(*extra, "machine_number", "public_id", "created_time")
        .distinct()
    )


def _close_neighbours(rows: DataFrame, keys: list[str], min_accounts: int, max_gap_hours: float) -> DataFrame:
    big = keep_large_groups(rows, keys, min_accounts)
    gaps = neighbour_gaps(big, keys, "created_time", "public_id", prev_out="_prev", next_out="_next")
    limit = F.lit(max_gap_hours)
    return gaps.where((F.col("_prev") < limit) | (F.col("_next") < limit)).drop("_prev", "_next")


def stacked_accounts(
    accounts: DataFrame,
    transactions: DataFrame,
    machines: DataFrame,
    as_of: dt.date,
    min_accounts: int = 3,
    max_gap_hours: float = 1.0,
) -> DataFrame:
    """Unverified accounts created last month and within an hour of another at a shared machine.

    Candidates are paired with every machine where they have a transaction.
    Machines with fewer than ``min_accounts`` candidate rows are skipped; on
    the rest a row is kept when its previous or next neighbour, ordered by
    creation time, is less than ``max_gap_hours`` away. Gaps never span two
    machines.
    """
    candidates = accounts.where(
        F.col("enhanced").isNull() & in_previous_month("created_time", as_of)
    ).select("account_id", "public_id", "created_time")
    rows = _stacking_rows(accounts, transactions, machines, candidates, [])
    return _close_neighbours(rows, ["machine_number"], min_accounts, max_gap_hours).select(
        "machine_number", "public_id", "created_time"
    )


def stacked_accounts_by_month(
    accounts: DataFrame,
    transactions: DataFrame,
    machines: DataFrame,
    min_accounts: int = 3,
    max_gap_hours: float = 1.0,
) -> DataFrame:
    """The stacking screen for every creation month at once, each month on its own."""
    candidates = accounts.where(F.col("enhanced").isNull()).select(
        "account_id",
        "public_id",
        "created_time",
        F.trunc(F.to_date("created_time"), "month").alias("month"),
    )
    rows = _stacking_rows(accounts, transactions, machines, candidates, ["month"])
    return _close_neighbours(rows, ["month", "machine_number"], min_accounts, max_gap_hours).select(
        "month", "machine_number", "public_id", "created_time"
    )


def signup_neighbour_gaps(accounts: DataFrame) -> DataFrame:
    """Hours to the previous and next account created at the same machine."""
    created = accounts.where(F.col("created_at_machine_id").isNotNull()).select(
        "account_id", "created_at_machine_id", "created_time"
    )
    return neighbour_gaps(created, "created_at_machine_id", "created_time", "account_id")


def stacking_bursts(accounts: DataFrame, machines: DataFrame, min_accounts: int = 3, max_gap_hours: float = 1.0) -> DataFrame:
    """Runs of accounts created at one machine, each within ``max_gap_hours`` of the previous."""
    created = accounts.where(F.col("created_at_machine_id").isNotNull()).select(
        "account_id", "public_id", "created_at_machine_id", "created_time", "enhanced"
    )
    numbered = burst_ids(created, "created_at_machine_id", "created_time", "account_id", max_gap_hours)
    bursts = (
        numbered.groupBy("created_at_machine_id", "burst_no")
        .agg(
            F.min("created_time").alias("burst_start"),
            F.max("created_time").alias("burst_end"),
            F.count("*").alias("accounts"),
            F.count_if(F.col("enhanced").isNull()).alias("unenhanced"),
            F.array_sort(F.collect_list("public_id")).alias("public_ids"),
        )
        .where(F.col("accounts") >= min_accounts)
    )
    names = machines.select(F.col("machine_id").alias("created_at_machine_id"), "machine_number")
    return bursts.join(names, "created_at_machine_id", "left").select(
        "created_at_machine_id", "machine_number", "burst_start", "burst_end", "accounts", "unenhanced", "public_ids"
    )


def machine_signup_counts(accounts: DataFrame, machines: DataFrame) -> DataFrame:
    """Accounts created per machine and month, split by verification level."""
    counts = (
        accounts.where(F.col("created_at_machine_id").isNotNull())
        .groupBy("created_at_machine_id", F.trunc(F.to_date("created_time"), "month").alias("month"))
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("enhanced").isNull()).alias("unenhanced"),
            F.count("enhanced").alias("enhanced"),
        )
    )
    names = machines.select(F.col("machine_id").alias("created_at_machine_id"), "machine_number")
    return counts.join(names, "created_at_machine_id", "left").select(
        "created_at_machine_id", "month", "machine_number", "accounts", "unenhanced", "enhanced"
    )


def screening_report_blanking(stacked: DataFrame) -> DataFrame:
    """Display form of the stacking report, machine number shown on its first row only.

    Rows run by machine number descending, then creation time descending, then
    public ID. The global rank is the row's position within its machine plus
    the row count of all machines before it, taken from a table with one row
    per machine, so no single task has to order the whole report.
    """
    within = Window.partitionBy("machine_number").orderBy(F.col("created_time").desc(), F.col("public_id").asc())
    numbered = stacked.withColumn("_pos", F.row_number().over(within))
    sizes = stacked.groupBy("machine_number").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy(F.col("machine_number").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("machine_number", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, "machine_number").select(
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("rank"),
        F.when(F.col("_pos") == 1, F.col("machine_number")).alias("shown_machine_number"),
        "public_id",
        "created_time",
    )


# ---------------------------------------------------------------- the monthly run


def monthly_screens(t: Tables, as_of: dt.date, excluded_wallets: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The three screens for one month, as independent plans over shared inputs."""
    return {
        "stacking": stacked_accounts(t.accounts, t.transactions, t.machines, as_of),
        "shared_wallet": shared_wallets(
            t.transactions, t.accounts, t.account_details, t.sites, as_of, excluded_wallets
        ),
        "high_volume": high_volume_customers(t.transactions, t.accounts, as_of),
    }


def tag_screens(screens: dict[str, DataFrame]) -> DataFrame:
    """All screens as one table of (screen, subject, public_id)."""
    subjects = {
        "stacking": F.col("machine_number"),
        "shared_wallet": F.col("wallet"),
        "high_volume": F.col("band_floor").cast("string"),
    }
    parts = [
        screens[name].select(F.lit(name).alias("screen"), subjects[name].alias("subject"), "public_id")
        for name in ("stacking", "shared_wallet", "high_volume")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_monthly_reports(screens: dict[str, DataFrame], root: str, as_of: dt.date) -> dict[str, DataFrame]:
    """Write the month's three reports in one job, replacing an earlier run of that month.

    They are one table by ``as_of`` with a ``screen`` column, so there is never a
    mix of old and new reports. Returns each screen's rows of that month as read
    back.
    """
    wide = None
    for name, df in screens.items():
        part = df.withColumn("screen", F.lit(name))
        wide = part if wide is None else wide.unionByName(part, allowMissingColumns=True)
    wide = wide.withColumn("as_of", F.lit(as_of))
    back = publish(wide, root, keys=["as_of"], values=[as_of]).where(F.col("as_of") == F.lit(as_of))
    return {name: back.where(F.col("screen") == name).select(*df.columns) for name, df in screens.items()}


def write_screen_report(report: DataFrame, root: str, as_of: dt.date, by: Sequence[str] = ()) -> DataFrame:
    """Write one screen's report for the month to ``root/as_of=<date>``, replacing an earlier run.

    With ``by``, the month's folder holds one output folder per value (the
    high-volume screen writes one per band) and a value without rows writes
    nothing. The report is computed in full, to a checkpoint, before the month's
    folder is replaced as a whole, so a run that fails on its data leaves the
    earlier report, and an output that a rerun no longer produces does not
    linger. Returns the month's report as read back.
    """
    ensure_checkpoint_dir(report.sparkSession)
    path = os.path.join(root, f"as_of={as_of.isoformat()}")
    writer = report.checkpoint().write.mode("overwrite")
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path).select(*report.columns)


def multi_screen_accounts(t: Tables, as_of: dt.date, excluded_wallets: Sequence[str] = ()) -> DataFrame:
    """Customers flagged by at least two of the three screens of the same month."""
    flagged = tag_screens(monthly_screens(t, as_of, excluded_wallets)).select("public_id", "screen").distinct()
    return (
        flagged.groupBy("public_id")
        .agg(
            F.count("*").cast("int").alias("screens"),
            F.max(F.col("screen") == "stacking").alias("stacking"),
            F.max(F.col("screen") == "shared_wallet").alias("shared_wallet"),
            F.max(F.col("screen") == "high_volume").alias("high_volume"),
        )
        .where(F.col("screens") >= 2)
    )


# ---------------------------------------------------------------- jobs


def lifetime_cash_by_account_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lifetime_cash_by_account(t.transactions, t.accounts)


def high_volume_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Screen the month and write one output per band, returning the report as written."""
    t = Tables(spark, root)
    report = high_volume_customers(t.transactions, t.accounts, DEFAULT_AS_OF)
    return write_screen_report(report, output_folder(spark, "high_volume", root), DEFAULT_AS_OF, by=["band_floor"])


def high_volume_band_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return high_volume_band_counts(t.transactions, t.accounts, DEFAULT_AS_OF)


def shared_wallets_job(spark: SparkSession, root: str) -> DataFrame:
    """Screen the month, write its report and return it as written."""
    t = Tables(spark, root)
    report = shared_wallets(t.transactions, t.accounts, t.account_details, t.sites, DEFAULT_AS_OF)
    return write_screen_report(report, output_folder(spark, "shared_wallets", root), DEFAULT_AS_OF)


def shared_wallets_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shared_wallets_by_month(t.transactions, t.accounts)


def stacked_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Screen the month, write its report and return it as written."""
    t = Tables(spark, root)
    report = stacked_accounts(t.accounts, t.transactions, t.machines, DEFAULT_AS_OF)
    return write_screen_report(report, output_folder(spark, "stacked_accounts", root), DEFAULT_AS_OF)


def stacked_accounts_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stacked_accounts_by_month(t.accounts, t.transactions, t.machines)


def signup_neighbour_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return signup_neighbour_gaps(Tables(spark, root).accounts)


def stacking_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stacking_bursts(t.accounts, t.machines)


def machine_signup_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return machine_signup_counts(t.accounts, t.machines)


def screening_report_blanking_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return screening_report_blanking(stacked_accounts(t.accounts, t.transactions, t.machines, DEFAULT_AS_OF))


def monthly_screening_job(spark: SparkSession, root: str) -> DataFrame:
    """Run and write the month's three screens, returning them tagged as written."""
    out = output_folder(spark, "monthly_screens", root)
    return tag_screens(write_monthly_reports(monthly_screens(Tables(spark, root), DEFAULT_AS_OF), out, DEFAULT_AS_OF))


def multi_screen_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return multi_screen_accounts(Tables(spark, root), DEFAULT_AS_OF)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Written for DEFAULT_AS_OF = 2021-03-31: the previous month is February 2021.

_TX_ONCE = "tx AS (SELECT DISTINCT * FROM atm_transactions)"

LIFETIME_CASH_BY_ACCOUNT_SQL = f"""
WITH {_TX_ONCE}
SELECT a.account_id, a.public_id, count(*) AS transactions,
       CAST(coalesce(sum(t.cash), 0) AS DECIMAL(28,2)) AS total_cash,
       CAST(coalesce(sum(t.cash) FILTER (WHERE t.tx_type = 0), 0) AS DECIMAL(28,2)) AS bought,
       CAST(coalesce(sum(t.cash) FILTER (WHERE t.tx_type = 1), 0) AS DECIMAL(28,2)) AS sold,
       CAST(coalesce(sum(t.cash) FILTER (WHERE t.tx_type = 2), 0) AS DECIMAL(28,2)) AS withdrawn,
       min(t.server_time) AS first_time, max(t.server_time) AS last_time
FROM tx t JOIN accounts a USING (account_id)
GROUP BY a.account_id, a.public_id
"""

_ACTIVE_TOTALS = f"""
{_TX_ONCE},
totals AS (
    SELECT a.public_id, sum(t.cash) AS total_cash, max(t.server_time) AS last_time
    FROM tx t JOIN accounts a USING (account_id)
    WHERE t.server_time < TIMESTAMP '2021-04-01 00:00:00'
    GROUP BY a.public_id
    HAVING max(t.server_time) >= TIMESTAMP '2021-02-01 00:00:00'
)"""

HIGH_VOLUME_CUSTOMERS_SQL = f"""
WITH {_ACTIVE_TOTALS}
SELECT CAST(floor(total_cash / 100000) * 100000 AS BIGINT) AS band_floor, public_id,
       CAST(total_cash AS DECIMAL(28,2)) AS total_cash, last_time
FROM totals
WHERE total_cash >= 100000 AND total_cash < 1100000
"""

HIGH_VOLUME_BAND_COUNTS_SQL = f"""
WITH {_ACTIVE_TOTALS}
SELECT CAST(floor(total_cash / 100000) * 100000 AS BIGINT) AS band_floor, count(*) AS customers,
       CAST(sum(total_cash) AS DECIMAL(38,2)) AS total_cash, CAST(max(total_cash) AS DECIMAL(28,2)) AS max_cash
FROM totals
WHERE total_cash >= 100000
GROUP BY 1
"""

SHARED_WALLETS_SQL = f"""
WITH {_TX_ONCE},
month_tx AS (
    SELECT t.*, a.public_id FROM tx t JOIN accounts a USING (account_id)
    WHERE t.server_time >= TIMESTAMP '2021-02-01 00:00:00' AND t.server_time < TIMESTAMP '2021-03-01 00:00:00'
      AND t.wallet IS NOT NULL
),
pairs AS (
    SELECT m.wallet, m.account_id, m.public_id,
           CAST(sum(CASE WHEN s.site_id IS NOT NULL THEN m.cash END) AS DECIMAL(28,2)) AS cash_sent
    FROM month_tx m LEFT JOIN sites s ON s.site_id = m.site_id
    GROUP BY 1, 2, 3
),
shared AS (SELECT wallet FROM pairs GROUP BY wallet HAVING count(DISTINCT public_id) >= 2),
chosen AS (
    SELECT * FROM account_details
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY detail_id) = 1
)
SELECT p.wallet, p.public_id, c.city, c.state, p.cash_sent
FROM pairs p JOIN shared USING (wallet) LEFT JOIN chosen c ON c.account_id = p.account_id
"""

SHARED_WALLETS_BY_MONTH_SQL = f"""
WITH {_TX_ONCE}
SELECT CAST(date_trunc('month', t.server_time) AS DATE) AS month, t.wallet,
       count(DISTINCT a.public_id) AS customers, count(*) AS transactions,
       CAST(sum(t.cash) AS DECIMAL(28,2)) AS cash
FROM tx t JOIN accounts a USING (account_id)
WHERE t.wallet IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT a.public_id) >= 2
"""

_STACK_GAPS = """
gaps AS (
    SELECT *,
      (epoch_us(created_time) - epoch_us(lag(created_time) OVER w)) / 3.6e9 AS prev_h,
      (epoch_us(lead(created_time) OVER w) - epoch_us(created_time)) / 3.6e9 AS next_h
    FROM big
    WINDOW w AS (PARTITION BY {keys} ORDER BY created_time, public_id)
)"""

STACKED_ACCOUNTS_SQL = f"""
WITH cands AS (
    SELECT account_id, public_id, created_time FROM accounts
    WHERE enhanced IS NULL AND created_time >= TIMESTAMP '2021-02-01 00:00:00'
      AND created_time < TIMESTAMP '2021-03-01 00:00:00'
),
rows AS (
    SELECT DISTINCT m.machine_number, c.public_id, c.created_time
    FROM atm_transactions t JOIN cands c USING (account_id) JOIN machines m USING (machine_id)
),
big AS (
    SELECT * FROM rows WHERE machine_number IN (
        SELECT machine_number FROM rows GROUP BY 1 HAVING count(*) >= 3)
),
{_STACK_GAPS.format(keys="machine_number")}
SELECT machine_number, public_id, created_time FROM gaps WHERE prev_h < 1 OR next_h < 1
"""

STACKED_ACCOUNTS_BY_MONTH_SQL = f"""
WITH cands AS (
    SELECT account_id, public_id, created_time, CAST(date_trunc('month', created_time) AS DATE) AS month
    FROM accounts WHERE enhanced IS NULL
),
rows AS (
    SELECT DISTINCT c.month, m.machine_number, c.public_id, c.created_time
    FROM atm_transactions t JOIN cands c USING (account_id) JOIN machines m USING (machine_id)
),
big AS (
    SELECT r.* FROM rows r JOIN (
        SELECT month, machine_number FROM rows GROUP BY 1, 2 HAVING count(*) >= 3) g
    USING (month, machine_number)
),
{_STACK_GAPS.format(keys="month, machine_number")}
SELECT month, machine_number, public_id, created_time FROM gaps WHERE prev_h < 1 OR next_h < 1
"""

SIGNUP_NEIGHBOUR_GAPS_SQL = """
SELECT account_id, created_at_machine_id, created_time,
  (epoch_us(created_time) - epoch_us(lag(created_time) OVER w)) / 3.6e9 AS prev_gap_hours,
  (epoch_us(lead(created_time) OVER w) - epoch_us(created_time)) / 3.6e9 AS next_gap_hours
FROM accounts
WHERE created_at_machine_id IS NOT NULL
WINDOW w AS (PARTITION BY created_at_machine_id ORDER BY created_time, account_id)
"""

STACKING_BURSTS_SQL = """
WITH a AS (
    SELECT *, CASE WHEN lag(created_time) OVER w IS NULL
                     OR epoch_us(created_time) - epoch_us(lag(created_time) OVER w) >= 3600000000
                   THEN 1 ELSE 0 END AS start
    FROM accounts WHERE created_at_machine_id IS NOT NULL
    WINDOW w AS (PARTITION BY created_at_machine_id ORDER BY created_time, account_id)
),
n AS (
    SELECT *, sum(start) OVER (PARTITION BY created_at_machine_id ORDER BY created_time, account_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst_no
    FROM a
),
b AS (
    SELECT created_at_machine_id, burst_no, min(created_time) AS burst_start, max(created_time) AS burst_end,
           count(*) AS accounts, count(*) FILTER (WHERE enhanced IS NULL) AS unenhanced,
           list_sort(list(public_id)) AS public_ids
    FROM n GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT b.created_at_machine_id, m.machine_number, b.burst_start, b.burst_end, b.accounts, b.unenhanced, b.public_ids
FROM b LEFT JOIN machines m ON m.machine_id = b.created_at_machine_id
"""

MACHINE_SIGNUP_COUNTS_SQL = """
WITH c AS (
    SELECT created_at_machine_id, CAST(date_trunc('month', created_time) AS DATE) AS month,
           count(*) AS accounts, count(*) FILTER (WHERE enhanced IS NULL) AS unenhanced,
           count(enhanced) AS enhanced
    FROM accounts WHERE created_at_machine_id IS NOT NULL GROUP BY 1, 2
)
SELECT c.created_at_machine_id, c.month, m.machine_number, c.accounts, c.unenhanced, c.enhanced
FROM c LEFT JOIN machines m ON m.machine_id = c.created_at_machine_id
"""

SCREENING_REPORT_BLANKING_SQL = f"""
WITH stacked AS ({STACKED_ACCOUNTS_SQL}),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY machine_number DESC, created_time DESC, public_id ASC) AS rank,
           row_number() OVER (PARTITION BY machine_number ORDER BY created_time DESC, public_id ASC) AS pos
    FROM stacked
)
SELECT rank, CASE WHEN pos = 1 THEN machine_number END AS shown_machine_number, public_id, created_time
FROM ranked
"""

MONTHLY_SCREENING_SQL = f"""
SELECT 'stacking' AS screen, machine_number AS subject, public_id FROM ({STACKED_ACCOUNTS_SQL})
UNION ALL
SELECT 'shared_wallet', wallet, public_id FROM ({SHARED_WALLETS_SQL})
UNION ALL
SELECT 'high_volume', CAST(band_floor AS VARCHAR), public_id FROM ({HIGH_VOLUME_CUSTOMERS_SQL})
"""

MULTI_SCREEN_ACCOUNTS_SQL = f"""
WITH f AS (SELECT DISTINCT public_id, screen FROM ({MONTHLY_SCREENING_SQL}))
SELECT public_id, CAST(count(*) AS INTEGER) AS screens,
       bool_or(screen = 'stacking') AS stacking,
       bool_or(screen = 'shared_wallet') AS shared_wallet,
       bool_or(screen = 'high_volume') AS high_volume
FROM f GROUP BY public_id HAVING count(*) >= 2
"""
