"""Customer identity records: the chosen identity row, phones and shared identifiers.

An account has zero or more identity records and phones. Reports use one of
each: the identity record with the lowest ``detail_id`` and the phone with the
lowest ``phone_id``. Identifiers shared by several accounts (a phone, an ID
document) are a sign of one person behind several accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.functions import decode_id_type, phone_digits, phone_ten
from tellerscope.operators import first_per_key, once_per_key
from tellerscope.sources import Tables

IDENTITY_FIELDS = (
    "first_name", "middle_name", "last_name", "id_type", "id_number",
    "birth_date", "ssn", "street", "city", "state", "zip",
)


def chosen_details(account_details: DataFrame) -> DataFrame:
    """One identity record per account: the one with the lowest ``detail_id``."""
    return first_per_key(account_details, ["account_id"], [F.col("detail_id")])


def chosen_phones(account_phones: DataFrame) -> DataFrame:
    """One phone per account: the one with the lowest ``phone_id``."""
    return first_per_key(account_phones, ["account_id"], [F.col("phone_id")])


def normalized_phones(account_phones: DataFrame) -> DataFrame:
    """Digits-only and last-ten-digit forms of every stored phone."""
    return account_phones.select(
        "phone_id",
        "account_id",
        phone_digits("phone").alias("digits"),
        phone_ten("phone").alias("phone10"),
    )


def enriched_accounts(
    accounts: DataFrame, account_details: DataFrame, account_phones: DataFrame
) -> DataFrame:
    """One identity row per account, accounts without details or phones included."""
    details = chosen_details(account_details).select("account_id", *IDENTITY_FIELDS)
    phones = chosen_phones(account_phones).select("account_id", phone_ten("phone").alias("phone"))
    detail_rows = once_per_key(account_details.select("account_id", "detail_id"), ["detail_id"]).groupBy(
        "account_id"
    ).agg(F.count("*").alias("detail_rows"))
    phone_rows = account_phones.groupBy("account_id").agg(F.count_distinct("phone_id").alias("phone_rows"))
    return (
        accounts.select("account_id", "public_id")
        .join(details, "account_id", "left")
        .join(phones, "account_id", "left")
        .join(detail_rows, "account_id", "left")
        .join(phone_rows, "account_id", "left")
        .select(
            "account_id", "public_id", "first_name", "middle_name", "last_name", "phone",
            decode_id_type("id_type").alias("id_type"),
            "id_number", "birth_date", "ssn", "street", "city", "state", "zip",
            F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
            F.coalesce("phone_rows", F.lit(0)).cast("bigint").alias("phone_rows"),
        )
    )


def shared_phone_numbers(account_phones: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ten-digit phones registered to two or more accounts, one row per (phone, account)."""
    pairs = (
        normalized_phones(account_phones)
        .where(F.length("phone10") == 10)
        .select("phone10", "account_id")
        .distinct()
    )
    counts = pairs.groupBy("phone10").agg(F.count("*").alias("accounts")).where(F.col("accounts") >= 2)
    return (
        pairs.join(counts, "phone10")
        .join(accounts.select("account_id", "public_id"), "account_id", "left")
        .select("phone10", "account_id", "public_id", "accounts")
    )


def shared_identity_documents(account_details: DataFrame) -> DataFrame:
    """ID document numbers on the identity records of two or more accounts."""
    per_account = (
        account_details.where(F.col("id_number").isNotNull() & (F.col("id_number") != ""))
        .groupBy("id_number", "account_id")
        .agg(F.array_sort(F.collect_set("id_type")).alias("id_types"))
    )
    counts = (
        per_account.groupBy("id_number").agg(F.count("*").alias("accounts")).where(F.col("accounts") >= 2)
    )
    return per_account.join(counts, "id_number").select("id_number", "account_id", "accounts", "id_types")


def identity_gaps(
    accounts: DataFrame, account_details: DataFrame, account_phones: DataFrame
) -> DataFrame:
    """Accounts missing an identity record, a phone, or key identity fields."""
    details = chosen_details(account_details).select(
        "account_id", "id_number", "birth_date", "ssn", F.lit(True).alias("_has_details")
    )
    phones = chosen_phones(account_phones).select("account_id", "phone", F.lit(True).alias("_has_phone"))
    joined = accounts.select("account_id", "public_id").join(details, "account_id", "left").join(
        phones, "account_id", "left"
    )
    has_details = F.col("_has_details").isNotNull()
    checks = [
        ("no_birth_date", has_details & F.col("birth_date").isNull()),
        ("no_details", ~has_details),
        ("no_id_number", has_details & F.col("id_number").isNull()),
        ("no_phone", F.col("_has_phone").isNull() | F.col("phone").isNull()),
        ("no_ssn", has_details & F.col("ssn").isNull()),
    ]
    gaps = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return (
        joined.select("account_id", "public_id", F.array_sort(gaps).alias("gaps"))
        .where(F.size("gaps") > 0)
    )


# ---------------------------------------------------------------- jobs


def enriched_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enriched_accounts(t.accounts, t.account_details, t.account_phones)


def normalized_phones_job(spark: SparkSession, root: str) -> DataFrame:
    return normalized_phones(Tables(spark, root).account_phones)


def shared_phone_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shared_phone_numbers(t.account_phones, t.accounts)


def shared_identity_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_identity_documents(Tables(spark, root).account_details)


def identity_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return identity_gaps(t.accounts, t.account_details, t.account_phones)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHOSEN_DETAILS = """
chosen_details AS (
    SELECT * FROM account_details
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY detail_id) = 1
)"""

_CHOSEN_PHONES = """
chosen_phones AS (
    SELECT * FROM account_phones
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY phone_id) = 1
)"""

NORMALIZED_PHONES_SQL = """
SELECT phone_id, account_id,
       regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
       right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone10
FROM account_phones
"""

ENRICHED_ACCOUNTS_SQL = f"""
WITH {CHOSEN_DETAILS}, {_CHOSEN_PHONES},
detail_rows AS (SELECT account_id, count(DISTINCT detail_id) AS n FROM account_details GROUP BY 1),
phone_rows AS (SELECT account_id, count(DISTINCT phone_id) AS n FROM account_phones GROUP BY 1)
SELECT a.account_id, a.public_id, d.first_name, d.middle_name, d.last_name,
       right(regexp_replace(p.phone, '[^0-9]', '', 'g'), 10) AS phone,
       CASE WHEN d.id_type IN (1, 3) THEN 'Driver''s license/State ID'
            WHEN d.id_type = 2 THEN 'Passport'
            ELSE CAST(d.id_type AS VARCHAR) END AS id_type,
       d.id_number, d.birth_date, d.ssn, d.street, d.city, d.state, d.zip,
       CAST(coalesce(dr.n, 0) AS BIGINT) AS detail_rows,
       CAST(coalesce(pr.n, 0) AS BIGINT) AS phone_rows
FROM accounts a
LEFT JOIN chosen_details d USING (account_id)
LEFT JOIN chosen_phones p USING (account_id)
LEFT JOIN detail_rows dr USING (account_id)
LEFT JOIN phone_rows pr USING (account_id)
"""

SHARED_PHONE_NUMBERS_SQL = """
WITH pairs AS (
    SELECT DISTINCT right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone10, account_id
    FROM account_phones
    WHERE length(right(regexp_replace(phone, '[^0-9]', '', 'g'), 10)) = 10
),
counts AS (SELECT phone10, count(*) AS accounts FROM pairs GROUP BY 1 HAVING count(*) >= 2)
SELECT p.phone10, p.account_id, a.public_id, c.accounts
FROM pairs p JOIN counts c USING (phone10) LEFT JOIN accounts a USING (account_id)
"""

SHARED_IDENTITY_DOCUMENTS_SQL = """
WITH per_account AS (
    SELECT id_number, account_id,
           coalesce(list_sort(list_distinct(list(id_type) FILTER (WHERE id_type IS NOT NULL))), []) AS id_types
    FROM account_details
    WHERE id_number IS NOT NULL AND id_number <> ''
    GROUP BY 1, 2
),
counts AS (SELECT id_number, count(*) AS accounts FROM per_account GROUP BY 1 HAVING count(*) >= 2)
SELECT p.id_number, p.account_id, c.accounts, CAST(p.id_types AS INTEGER[]) AS id_types
FROM per_account p JOIN counts c USING (id_number)
"""

IDENTITY_GAPS_SQL = f"""
WITH {CHOSEN_DETAILS}, {_CHOSEN_PHONES},
j AS (
    SELECT a.account_id, a.public_id, d.detail_id IS NOT NULL AS has_d, d.id_number, d.birth_date, d.ssn,
           p.phone_id IS NOT NULL AS has_p, p.phone
    FROM accounts a LEFT JOIN chosen_details d USING (account_id) LEFT JOIN chosen_phones p USING (account_id)
),
g AS (
    SELECT account_id, public_id,
           list_filter([
               CASE WHEN has_d AND birth_date IS NULL THEN 'no_birth_date' END,
               CASE WHEN NOT has_d THEN 'no_details' END,
               CASE WHEN has_d AND id_number IS NULL THEN 'no_id_number' END,
               CASE WHEN NOT has_p OR phone IS NULL THEN 'no_phone' END,
               CASE WHEN has_d AND ssn IS NULL THEN 'no_ssn' END
           ], lambda x: x IS NOT NULL) AS gaps
    FROM j
)
SELECT account_id, public_id, gaps FROM g WHERE len(gaps) > 0
"""
