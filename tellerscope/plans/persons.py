"""Persons behind accounts: cash reports owed by law, and rejected customers who came back.

A person may hold several accounts. The same social security number makes
accounts one person for the currency transaction reports. Rejected customers are
recognised by any mark they leave on a new account: that number, an ID document,
a phone or a wallet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.functions import exclude_values, parse_slash_date
from tellerscope.operators import first_per_key, once_per_tx
from tellerscope.plans.identity import CHOSEN_DETAILS, ENRICHED_ACCOUNTS_SQL, IDENTITY_FIELDS, chosen_details, enriched_accounts, normalized_phones
from tellerscope.plans.review import REJECTED
from tellerscope.sources import Tables

REPORT_THRESHOLD = 10_000
MONEY = "decimal(28,2)"


def _social_number(ssn: str) -> Column:
    """The nine digits of a social security number, or null."""
    digits = F.regexp_replace(ssn, "[^0-9]", "")
    return F.when(F.length(digits) == 9, digits)


def reviewed_id(public_id: str) -> Column:
    """A public ID as typed on the review sheet, in the form that accounts have it."""
    return F.upper(F.regexp_replace(public_id, r"^\s+|\s+$", ""))


# ---------------------------------------------------------------- currency transaction reports


def account_persons(accounts: DataFrame, account_details: DataFrame) -> DataFrame:
    """``(account_id, person_id)``: a person is named for the smallest of the accounts with one social security number."""
    details = chosen_details(account_details).select("account_id", _social_number("ssn").alias("_ssn"))
    known = accounts.select("account_id").join(details, "account_id", "left")
    persons = known.where("_ssn is not null").groupBy("_ssn").agg(F.min("account_id").alias("_person"))
    return known.join(persons, "_ssn", "left").select("account_id", F.coalesce("_person", "account_id").alias("person_id"))


def currency_transaction_reports(
    transactions: DataFrame, accounts: DataFrame, account_details: DataFrame, account_phones: DataFrame, threshold: int = REPORT_THRESHOLD
) -> DataFrame:
    """Persons whose completed cash in or out of one day, over all accounts and machines, is above ``threshold``.

    Transactions are summed per account, machine and day before they meet the
    persons, and only reported rows get an identity.
    """
    direction = F.when(F.col("tx_type") == 0, "in").when(F.col("tx_type").isin(1, 2), "out")
    daily = (
        once_per_tx(transactions.where((F.col("status") == 1) & F.col("tx_type").isin(0, 1, 2)).select("tx_id", "account_id", "machine_id", "server_time", "tx_type", "cash"))
        .groupBy("account_id", "machine_id", F.to_date("server_time").alias("day"), direction.alias("direction"))
        .agg(F.sum("cash").alias("cash"), F.count("*").alias("transactions"))
    )
    reports = (
        daily.join(account_persons(accounts, account_details), "account_id")
        .groupBy("person_id", "day", "direction")
        .agg(
            F.sum("cash").cast(MONEY).alias("cash"),
            F.sum("transactions").alias("transactions"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct("machine_id").alias("machines"),
        )
        .where(F.col("cash") > threshold)
    )
    identity = enriched_accounts(accounts, account_details, account_phones).withColumnRenamed("account_id", "person_id")
    return reports.join(identity.select("person_id", "public_id", *IDENTITY_FIELDS), "person_id").select(*reports.columns, "public_id", *IDENTITY_FIELDS)


# ---------------------------------------------------------------- returning customers


def account_marks(
    accounts: DataFrame, account_details: DataFrame, account_phones: DataFrame, transactions: DataFrame, excluded_wallets: Sequence[str] = ()
) -> DataFrame:
    """``(account_id, kind, mark)``: what can tie an account to another one, each mark once."""
    ten = F.when(F.length("phone10") == 10, F.col("phone10"))
    details = account_details.select("account_id", F.lit("ssn").alias("kind"), _social_number("ssn").alias("mark"))
    documents = account_details.select("account_id", F.lit("document").alias("kind"), F.when(F.col("id_number") != "", F.col("id_number")).alias("mark"))
    phones = normalized_phones(account_phones).select("account_id", F.lit("phone").alias("kind"), ten.alias("mark"))
    wallets = transactions.where(exclude_values("wallet", excluded_wallets)).select("account_id", F.lit("wallet").alias("kind"), F.col("wallet").alias("mark"))
    marks = details.unionByName(documents).unionByName(phones).unionByName(wallets).where("mark is not null").distinct()
    return marks.join(accounts.select("account_id"), "account_id", "left_semi")


def rejected_accounts(accounts: DataFrame, review_log: DataFrame) -> DataFrame:
    """``(account_id, rejected_on)``: accounts with a dated rejection on the review sheet, and the first such date."""
    dated = review_log.where(F.col("rejected") == REJECTED).select(reviewed_id("public_id").alias("public_id"), parse_slash_date("review_date").alias("day"))
    first = dated.where("day is not null").groupBy("public_id").agg(F.min("day").alias("rejected_on"))
    return accounts.select("account_id", "public_id").join(first, "public_id").select("account_id", "rejected_on")


def returning_rejected_customers(
    accounts: DataFrame,
    account_details: DataFrame,
    account_phones: DataFrame,
    transactions: DataFrame,
    review_log: DataFrame,
    excluded_wallets: Sequence[str] = (),
) -> DataFrame:
    """Accounts opened after another account with one of their marks was rejected.

    A mark keeps its two earliest rejected accounts: one of them is not the
    account itself, and no later one could be a reason the earlier is not. So
    every account meets one row per mark, never all accounts that share it.
    """
    marks = account_marks(accounts, account_details, account_phones, transactions, excluded_wallets)
    rejected = marks.join(rejected_accounts(accounts, review_log), "account_id")
    earliest = first_per_key(rejected, ["kind", "mark"], [F.col("rejected_on"), F.col("account_id")])
    others = rejected.join(earliest.select("kind", "mark", F.col("account_id").alias("_first")), ["kind", "mark"]).where("account_id != _first")
    second = others.groupBy("kind", "mark").agg(F.min("rejected_on").alias("second_on"))
    known = earliest.withColumnsRenamed({"account_id": "first_id", "rejected_on": "first_on"}).join(second, ["kind", "mark"], "left")
    opened = accounts.select("account_id", "public_id", "created_time")
    rejected_on = F.when(F.col("account_id") == F.col("first_id"), F.col("second_on")).otherwise(F.col("first_on"))
    return (
        marks.join(known, ["kind", "mark"])
        .select("account_id", "kind", rejected_on.alias("rejected_on"))
        .join(opened, "account_id")
        .where(F.col("rejected_on") < F.to_date("created_time"))
        .groupBy("account_id", "public_id", "created_time")
        .agg(F.array_sort(F.collect_set("kind")).alias("links"), F.min("rejected_on").alias("first_rejected_on"))
    )


# ---------------------------------------------------------------- jobs


def currency_transaction_reports_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return currency_transaction_reports(t.transactions, t.accounts, t.account_details, t.account_phones)


def returning_rejected_customers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return returning_rejected_customers(t.accounts, t.account_details, t.account_phones, t.transactions, t.review_log)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CURRENCY_TRANSACTION_REPORTS_SQL = f"""
WITH {CHOSEN_DETAILS},
tx AS (SELECT DISTINCT * FROM atm_transactions WHERE status = 1 AND tx_type IN (0, 1, 2)),
known AS (
    SELECT a.account_id, nullif(regexp_replace(d.ssn, '[^0-9]', '', 'g'), '') AS digits
    FROM accounts a LEFT JOIN chosen_details d USING (account_id)
),
persons AS (
    SELECT account_id, CASE WHEN length(digits) = 9 THEN min(account_id) OVER (PARTITION BY digits) ELSE account_id END AS person_id
    FROM known
),
owed AS (
    SELECT p.person_id, CAST(t.server_time AS DATE) AS day, CASE WHEN t.tx_type = 0 THEN 'in' ELSE 'out' END AS direction,
           CAST(sum(t.cash) AS DECIMAL(28,2)) AS cash, count(*) AS transactions,
           count(DISTINCT t.account_id) AS accounts, count(DISTINCT t.machine_id) AS machines
    FROM tx t JOIN persons p USING (account_id) GROUP BY 1, 2, 3 HAVING sum(t.cash) > 10000
)
SELECT o.*, e.public_id, {", ".join(f"e.{x}" for x in IDENTITY_FIELDS)}
FROM owed o JOIN ({ENRICHED_ACCOUNTS_SQL}) e ON e.account_id = o.person_id
"""

RETURNING_REJECTED_CUSTOMERS_SQL = r"""
WITH rejected AS (
    SELECT a.account_id, min(try_strptime(r.review_date, '%m/%d/%Y')::DATE) AS rejected_on
    FROM accounts a JOIN review_log r ON a.public_id = upper(regexp_replace(r.public_id, '^\s+|\s+$', '', 'g'))
    WHERE r.rejected = 'Yes' AND regexp_full_match(r.review_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(r.review_date, '%m/%d/%Y') IS NOT NULL
    GROUP BY 1
),
marks AS (
    SELECT account_id, 'ssn' AS kind, regexp_replace(ssn, '[^0-9]', '', 'g') AS mark FROM account_details
    WHERE length(regexp_replace(ssn, '[^0-9]', '', 'g')) = 9
    UNION SELECT account_id, 'document', id_number FROM account_details WHERE id_number <> ''
    UNION SELECT account_id, 'phone', right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM account_phones
    WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
    UNION SELECT account_id, 'wallet', wallet FROM atm_transactions WHERE wallet IS NOT NULL
)
SELECT a.account_id, a.public_id, a.created_time, list_sort(list(DISTINCT m.kind)) AS links, min(r.rejected_on) AS first_rejected_on
FROM accounts a JOIN marks m ON m.account_id = a.account_id
JOIN marks o ON o.kind = m.kind AND o.mark = m.mark AND o.account_id <> a.account_id
JOIN rejected r ON r.account_id = o.account_id
WHERE r.rejected_on < CAST(a.created_time AS DATE)
GROUP BY 1, 2, 3
"""
