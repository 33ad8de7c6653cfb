"""Case files for suspicious activity reports.

An analyst requests a case: a list of public IDs as typed. The case file has
five tables: identities, the address of each account's signup machine, the
transactions with the case's totals, the address of every machine used, and
cash per destination wallet. Every table carries ``case_id``, so any number
of cases is built by one job, and the requests are joined once instead of
looked up one account at a time. Cases never affect one another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.functions import count_distinct_with_null, decode_tx_type, format_cash, total_of, total_where
from tellerscope.operators import once_per_tx, resolve_location
from tellerscope.operators.locations import machine_site_usage
from tellerscope.plans.identity import enriched_accounts
from tellerscope.session import output_folder
from tellerscope.sources import Tables, publish

MONEY = "decimal(28,2)"
TRAILING_DAYS = 31
LOCATION_COLUMNS = ("case_id", "machine_number", "street", "city", "state", "zip")


def load_case_requests(case_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests with the typed IDs normalised and resolved to accounts.

    Surrounding white space is removed and letters are upper-cased, so case
    and padding do not matter. ``found`` is false for IDs that match no account.
    """
    requests = case_requests.select(
        "case_id",
        "position",
        F.col("public_id").alias("requested"),
        F.upper(F.regexp_replace("public_id", r"^\s+|\s+$", "")).alias("public_id"),
        "requested_time",
    )
    ids = accounts.select("public_id", "account_id")
    return requests.join(ids, "public_id", "left").select(
        "case_id", "position", "requested", "public_id", "account_id",
        F.col("account_id").isNotNull().alias("found"), "requested_time",
    )


def unmatched_requests(requests: DataFrame) -> DataFrame:
    """Requests whose typed ID matches no account, for the analyst to correct."""
    return requests.where(~F.col("found"))


def _found(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("found"))


def case_identities(
    requests: DataFrame, accounts: DataFrame, account_details: DataFrame, account_phones: DataFrame
) -> DataFrame:
    """Identity sheet: one row per found request."""
    wanted = _found(requests).select("account_id").distinct()

    def only_wanted(df: DataFrame) -> DataFrame:
        return df.join(wanted, "account_id", "left_semi")

    people = enriched_accounts(
        only_wanted(accounts), only_wanted(account_details), only_wanted(account_phones)
    ).drop("public_id", "detail_rows", "phone_rows")
    return _found(requests).join(people, "account_id").select(
        "case_id", "position", "public_id", "first_name", "middle_name", "last_name", "phone", "id_type",
        "id_number", "birth_date", "ssn", "street", "city", "state", "zip",
    )


def case_signup_locations(
    requests: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    machines: DataFrame,
    sites: DataFrame,
    machine_sites: DataFrame | None = None,
) -> DataFrame:
    """Best known address of the machine each found account was created at."""
    created = (
        _found(requests)
        .select("case_id", "account_id")
        .join(accounts.select("account_id", F.col("created_at_machine_id").alias("machine_id")), "account_id")
        .join(machines.select("machine_id", "machine_number"), "machine_id")
    )
    return resolve_location(created, transactions, sites, machine_sites).select(*LOCATION_COLUMNS).distinct()


def _case_accounts(requests: DataFrame) -> DataFrame:
    """One row per (case, found account) with the account's first position in the case."""
    return _found(requests).groupBy("case_id", "account_id").agg(F.min("position").alias("position"))


def case_rows(requests: DataFrame, accounts: DataFrame, transactions: DataFrame, machines: DataFrame) -> DataFrame:
    """Each case's transactions (each ``tx_id`` once) at known machines, typed."""
    members = _case_accounts(requests).join(
        accounts.select("account_id", "public_id", "updated_time"), "account_id"
    )
    tx = once_per_tx(
        transactions.join(members.select("account_id").distinct(), "account_id", "left_semi").select(
            "tx_id", "account_id", "machine_id", "server_time", "tx_type", "cash", "currency", "wallet", "coin"
        )
    )
    return tx.join(machines.select("machine_id", "machine_number"), "machine_id").join(members, "account_id")


def _not_sell():
    return ~F.col("tx_type").eqNullSafe(F.lit(1))


def case_totals_of(rows: DataFrame) -> DataFrame:
    """The case totals over all of a case's rows.

    The anchor of the trailing total is the last update of the case's first
    account (lowest position) that has any row. The trailing total covers
    non-sell rows whose date, at midnight, is on or after the anchor less
    ``TRAILING_DAYS`` days, with no upper bound.
    """
    first_position = rows.groupBy("case_id").agg(F.min("position").alias("position"))
    anchors = (
        rows.select("case_id", "position", F.col("updated_time").alias("anchor"))
        .join(first_position, ["case_id", "position"], "left_semi")
        .dropDuplicates(["case_id"])
    )
    start = F.col("anchor") - F.expr(f"INTERVAL {TRAILING_DAYS} DAYS")
    day_start = F.to_date("server_time").cast("timestamp_ntz")

    def total(cond):
        return total_where(cond, "cash", MONEY)

    return (
        rows.join(anchors, "case_id")
        .groupBy("case_id")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("account_id").alias("accounts"),
            F.first("anchor").alias("anchor"),
            total(F.col("tx_type") == 0).alias("total_bought"),
            total(F.col("tx_type") == 2).alias("total_withdrawn"),
            total(_not_sell()).alias("grand_total"),
            F.when(F.first("anchor").isNotNull(), total(_not_sell() & (day_start >= start))).alias("trailing_total"),
            count_distinct_with_null("wallet").alias("wallet_count"),
        )
    )


def case_transactions(requests: DataFrame, accounts: DataFrame, transactions: DataFrame, machines: DataFrame) -> DataFrame:
    """Transaction sheet: readable rows with the case totals repeated on each."""
    return transaction_sheet_of(case_rows(requests, accounts, transactions, machines))


def transaction_sheet_of(rows: DataFrame) -> DataFrame:
    """The transaction sheet from the cases' rows (``case_rows``)."""
    totals = case_totals_of(rows).select(
        "case_id", "total_bought", "total_withdrawn", "grand_total", "trailing_total", "wallet_count"
    )
    return rows.join(totals, "case_id").select(
        "case_id", "tx_id", "machine_number", "server_time",
        decode_tx_type("tx_type").alias("tx_type"),
        format_cash("cash", "currency").alias("cash_text"),
        "wallet", "public_id", "coin",
        "total_bought", "total_withdrawn", "grand_total", "trailing_total", "wallet_count",
    )


def case_totals(requests: DataFrame, accounts: DataFrame, transactions: DataFrame, machines: DataFrame) -> DataFrame:
    """One summary row per case that has transactions."""
    return case_totals_of(case_rows(requests, accounts, transactions, machines)).select(
        "case_id", "transactions", "accounts", "anchor", "total_bought", "total_withdrawn", "grand_total",
        "trailing_total", "wallet_count",
    )


def case_wallet_totals(requests: DataFrame, accounts: DataFrame, transactions: DataFrame, machines: DataFrame) -> DataFrame:
    """Wallet sheet: cash per destination wallet of each case, sells included, plus a total row."""
    return wallet_sheet_of(case_rows(requests, accounts, transactions, machines))


def wallet_sheet_of(rows: DataFrame) -> DataFrame:
    """The wallet sheet from the cases' rows (``case_rows``)."""
    return (
        rows.where(F.col("wallet").isNotNull())
        .rollup("case_id", "wallet")
        .agg(
            total_of("cash", MONEY).alias("cash"),
            F.grouping("case_id").alias("_all"),
            (F.grouping("wallet") == 1).alias("is_total"),
        )
        .where(F.col("_all") == 0)
        .select("case_id", "wallet", "is_total", "cash")
    )


def case_transaction_locations(
    requests: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    machines: DataFrame,
    sites: DataFrame,
    machine_sites: DataFrame | None = None,
) -> DataFrame:
    """Best known address of every machine the case's accounts transacted at."""
    rows = case_rows(requests, accounts, transactions, machines)
    return transaction_locations_of(rows, transactions, sites, machine_sites)


def transaction_locations_of(
    rows: DataFrame, transactions: DataFrame, sites: DataFrame, machine_sites: DataFrame | None = None
) -> DataFrame:
    """The machine addresses from the cases' rows (``case_rows``)."""
    pairs = rows.select("case_id", "account_id", "machine_id", "machine_number").distinct()
    return resolve_location(pairs, transactions, sites, machine_sites).select(*LOCATION_COLUMNS).distinct()


def case_file_tables(t: Tables, case_requests: DataFrame | None = None) -> dict[str, DataFrame]:
    """All five case-file tables, plus the resolved requests, for every requested case.

    The requests are those of the analysts' table unless others are given.

    The transaction table is scanned twice in all: once for the requested
    accounts' rows and once for the distinct (machine, site) usage. Both, the
    resolved requests and the cases' typed rows (which three of the tables
    read) are materialised with reliable checkpoints and shared. All but the
    machine usage hold only the requested accounts' rows, so they stay small
    however large the transaction table grows.
    """
    requests = load_case_requests(t.case_requests if case_requests is None else case_requests, t.accounts).checkpoint()
    wanted = requests.where(F.col("found")).select("account_id").distinct()
    case_tx = t.transactions.join(wanted, "account_id", "left_semi").checkpoint()
    machine_sites = machine_site_usage(t.transactions).checkpoint()
    rows = case_rows(requests, t.accounts, case_tx, t.machines).checkpoint()
    return {
        "requests": requests,
        "identities": case_identities(requests, t.accounts, t.account_details, t.account_phones),
        "signup_locations": case_signup_locations(requests, t.accounts, case_tx, t.machines, t.sites, machine_sites),
        "transactions": transaction_sheet_of(rows),
        "transaction_locations": transaction_locations_of(rows, case_tx, t.sites, machine_sites),
        "wallets": wallet_sheet_of(rows),
    }


def case_file_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows each case gets in each case-file table, zero where it has none."""
    requests = tables["requests"]
    counts = requests.groupBy("case_id").agg(
        F.count("*").alias("requested"), F.count_if(F.col("found")).alias("found")
    )
    for name in ("identities", "signup_locations", "transactions", "transaction_locations", "wallets"):
        df = tables[name]
        if name == "wallets":
            df = df.where(~F.col("is_total"))
        per_case = df.groupBy("case_id").agg(F.count("*").alias(name))
        counts = counts.join(per_case, "case_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return counts.select(
        "case_id", "requested", "found", "identities", "signup_locations", "transactions",
        "transaction_locations", "wallets",
    )


def write_case_files(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the case-file tables, keyed by ``case_id``, plus the unmatched requests.

    Each table is one Parquet folder with a ``case_id`` column, its rows
    sorted by case within each file so a reader of one case skips the other
    cases' row groups. A folder per case would write a small file per case
    and table, which costs more than the case rows themselves. Each table is
    replaced as a whole, so a rerun replaces the written case files; a case
    without transactions still gets its identity and signup location rows.
    Returns the written tables as read back (with their declared schemas, so
    a table without rows reads back empty), next to the resolved requests.
    """
    outputs = {name: df for name, df in tables.items() if name != "requests"}
    outputs["unmatched_requests"] = unmatched_requests(tables["requests"])
    written = {"requests": tables["requests"]}
    for name, df in outputs.items():
        written[name] = publish(df.sortWithinPartitions("case_id"), os.path.join(root, name))
    return written


# ---------------------------------------------------------------- jobs


def _requests(t: Tables) -> DataFrame:
    return load_case_requests(t.case_requests, t.accounts)


def load_case_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return _requests(Tables(spark, root))


def case_identities_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the case file's identity table and return it as written."""
    t = Tables(spark, root)
    identities = case_identities(_requests(t), t.accounts, t.account_details, t.account_phones)
    return publish(identities, os.path.join(output_folder(spark, "case_files", root), "identities"))


def case_signup_locations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return case_signup_locations(_requests(t), t.accounts, t.transactions, t.machines, t.sites)


def case_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return case_transactions(_requests(t), t.accounts, t.transactions, t.machines)


def case_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return case_totals(_requests(t), t.accounts, t.transactions, t.machines)


def case_wallet_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return case_wallet_totals(_requests(t), t.accounts, t.transactions, t.machines)


def case_transaction_locations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return case_transaction_locations(_requests(t), t.accounts, t.transactions, t.machines, t.sites)


def case_file_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and write every case's file, then count each case's rows in the written tables."""
    out = output_folder(spark, "case_files", root)
    return case_file_counts(write_case_files(case_file_tables(Tables(spark, root)), out))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LOOKUP = r"""
lookup AS (
    SELECT r.case_id, r.position, r.public_id AS requested, x.public_id, a.account_id,
           a.account_id IS NOT NULL AS found, r.requested_time
    FROM case_requests r
    CROSS JOIN LATERAL (SELECT upper(regexp_replace(r.public_id, '^\s+|\s+$', '', 'g')) AS public_id) x
    LEFT JOIN accounts a ON a.public_id = x.public_id
)"""

LOAD_CASE_REQUESTS_SQL = f"WITH {_LOOKUP} SELECT * FROM lookup"

CASE_IDENTITIES_SQL = f"""
WITH {_LOOKUP},
chosen_details AS (
    SELECT * FROM account_details QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY detail_id) = 1
),
chosen_phones AS (
    SELECT * FROM account_phones QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY phone_id) = 1
)
SELECT l.case_id, l.position, l.public_id, d.first_name, d.middle_name, d.last_name,
       right(regexp_replace(p.phone, '[^0-9]', '', 'g'), 10) AS phone,
       CASE WHEN d.id_type IN (1, 3) THEN 'Driver''s license/State ID' WHEN d.id_type = 2 THEN 'Passport'
            ELSE CAST(d.id_type AS VARCHAR) END AS id_type,
       d.id_number, d.birth_date, d.ssn, d.street, d.city, d.state, d.zip
FROM lookup l
LEFT JOIN chosen_details d ON d.account_id = l.account_id
LEFT JOIN chosen_phones p ON p.account_id = l.account_id
WHERE l.found
"""

# Location priorities for (case_id, account_id, machine_id) rows in ``pairs``.
_RESOLVE = """
valid AS (
    SELECT site_id FROM sites
    WHERE contact_address IS NOT NULL AND contact_address NOT IN ('', 'N/A', '123 Main St.')
),
own AS (
    SELECT t.account_id, t.machine_id,
           min(t.site_id) FILTER (WHERE t.site_id IN (SELECT site_id FROM valid)) AS own_valid,
           min(t.site_id) FILTER (WHERE t.site_id IN (SELECT site_id FROM sites)) AS own_present
    FROM atm_transactions t
    WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.account_id = t.account_id AND p.machine_id = t.machine_id)
    GROUP BY 1, 2
),
anyone AS (
    SELECT machine_id, min(site_id) AS any_valid FROM atm_transactions
    WHERE site_id IN (SELECT site_id FROM valid) GROUP BY 1
),
chosen AS (
    SELECT p.*,
           CASE WHEN o.own_valid IS NOT NULL THEN o.own_valid
                WHEN y.any_valid IS NOT NULL THEN y.any_valid
                ELSE o.own_present END AS site_id,
           CASE WHEN o.own_valid IS NOT NULL THEN 1 WHEN y.any_valid IS NOT NULL THEN 2
                WHEN o.account_id IS NOT NULL THEN 3 END AS priority
    FROM pairs p
    LEFT JOIN own o ON o.account_id = p.account_id AND o.machine_id = p.machine_id
    LEFT JOIN anyone y ON y.machine_id = p.machine_id
)
SELECT DISTINCT c.case_id, m.machine_number, s.street, s.city, s.state, s.zip
FROM chosen c JOIN machines m ON m.machine_id = c.machine_id LEFT JOIN sites s ON s.site_id = c.site_id
WHERE c.priority IS NOT NULL
"""

CASE_SIGNUP_LOCATIONS_SQL = f"""
WITH {_LOOKUP},
pairs AS (
    SELECT DISTINCT l.case_id, l.account_id, a.created_at_machine_id AS machine_id
    FROM lookup l JOIN accounts a ON a.account_id = l.account_id
    WHERE l.found AND a.created_at_machine_id IN (SELECT machine_id FROM machines)
),
{_RESOLVE}
"""

_ROWS = f"""
{_LOOKUP},
members AS (
    SELECT case_id, account_id, min(position) AS position FROM lookup WHERE found GROUP BY 1, 2
),
tx AS (SELECT DISTINCT * FROM atm_transactions),
rows AS (
    SELECT mb.case_id, mb.position, t.*, m.machine_number, a.public_id, a.updated_time
    FROM members mb JOIN tx t ON t.account_id = mb.account_id
    JOIN machines m ON m.machine_id = t.machine_id
    JOIN accounts a ON a.account_id = mb.account_id
),
anchors AS (
    SELECT DISTINCT case_id,
           first_value(updated_time) OVER (PARTITION BY case_id ORDER BY position, server_time DESC, tx_id DESC) AS anchor
    FROM rows
),
totals AS (
    SELECT r.case_id, count(*) AS transactions, count(DISTINCT r.account_id) AS accounts, any_value(n.anchor) AS anchor,
           CAST(coalesce(sum(r.cash) FILTER (WHERE r.tx_type = 0), 0) AS DECIMAL(28,2)) AS total_bought,
           CAST(coalesce(sum(r.cash) FILTER (WHERE r.tx_type = 2), 0) AS DECIMAL(28,2)) AS total_withdrawn,
           CAST(coalesce(sum(r.cash) FILTER (WHERE r.tx_type IS DISTINCT FROM 1), 0) AS DECIMAL(28,2)) AS grand_total,
           CASE WHEN any_value(n.anchor) IS NOT NULL THEN CAST(coalesce(sum(r.cash) FILTER (
               WHERE r.tx_type IS DISTINCT FROM 1
                 AND CAST(CAST(r.server_time AS DATE) AS TIMESTAMP) >= n.anchor - INTERVAL 31 DAY), 0)
               AS DECIMAL(28,2)) END AS trailing_total,
           count(DISTINCT r.wallet) + max(CASE WHEN r.wallet IS NULL THEN 1 ELSE 0 END) AS wallet_count
    FROM rows r JOIN anchors n USING (case_id)
    GROUP BY r.case_id
)"""

CASE_TRANSACTIONS_SQL = f"""
WITH {_ROWS}
SELECT r.case_id, r.tx_id, r.machine_number, r.server_time,
       CASE WHEN r.tx_type = 0 THEN 'Buy' WHEN r.tx_type = 1 THEN 'Sell' WHEN r.tx_type = 2 THEN 'Withdraw'
            ELSE CAST(r.tx_type AS VARCHAR) END AS tx_type,
       CAST(r.cash AS VARCHAR) || ' ' || r.currency AS cash_text,
       r.wallet, r.public_id, r.coin,
       t.total_bought, t.total_withdrawn, t.grand_total, t.trailing_total, CAST(t.wallet_count AS BIGINT) AS wallet_count
FROM rows r JOIN totals t USING (case_id)
"""

CASE_TOTALS_SQL = f"""
WITH {_ROWS}
SELECT case_id, transactions, accounts, anchor, total_bought, total_withdrawn, grand_total, trailing_total,
       CAST(wallet_count AS BIGINT) AS wallet_count
FROM totals
"""

CASE_WALLET_TOTALS_SQL = f"""
WITH {_ROWS}
SELECT case_id, wallet, false AS is_total, CAST(coalesce(sum(cash), 0) AS DECIMAL(28,2)) AS cash
FROM rows WHERE wallet IS NOT NULL GROUP BY case_id, wallet
UNION ALL
SELECT case_id, NULL, true, CAST(coalesce(sum(cash), 0) AS DECIMAL(28,2))
FROM rows WHERE wallet IS NOT NULL GROUP BY case_id
"""

CASE_TRANSACTION_LOCATIONS_SQL = f"""
WITH {_ROWS},
pairs AS (SELECT DISTINCT case_id, account_id, machine_id FROM rows),
{_RESOLVE}
"""

CASE_FILE_REPORT_SQL = f"""
WITH {_ROWS},
req AS (SELECT case_id, count(*) AS requested, count(*) FILTER (WHERE found) AS found FROM lookup GROUP BY 1),
ident AS (SELECT case_id, count(*) AS n FROM ({CASE_IDENTITIES_SQL}) GROUP BY 1),
signup AS (SELECT case_id, count(*) AS n FROM ({CASE_SIGNUP_LOCATIONS_SQL}) GROUP BY 1),
txn AS (SELECT case_id, count(*) AS n FROM rows GROUP BY 1),
txloc AS (SELECT case_id, count(*) AS n FROM ({CASE_TRANSACTION_LOCATIONS_SQL}) GROUP BY 1),
wal AS (SELECT case_id, count(DISTINCT wallet) AS n FROM rows WHERE wallet IS NOT NULL GROUP BY 1)
SELECT req.case_id, req.requested, req.found,
       coalesce(ident.n, 0) AS identities, coalesce(signup.n, 0) AS signup_locations,
       coalesce(txn.n, 0) AS transactions, coalesce(txloc.n, 0) AS transaction_locations,
       coalesce(wal.n, 0) AS wallets
FROM req
LEFT JOIN ident USING (case_id) LEFT JOIN signup USING (case_id) LEFT JOIN txn USING (case_id)
LEFT JOIN txloc USING (case_id) LEFT JOIN wal USING (case_id)
"""
