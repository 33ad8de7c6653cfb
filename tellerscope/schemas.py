"""Declared schemas of the raw inputs.

Tables are checked against these before any row is read, so a renamed or
re-typed column fails fast instead of producing silently wrong reports.
Times are zone-less (``timestamp_ntz``) on the operator's local clock, cash is
``decimal(18,2)`` and crypto amounts ``decimal(20,8)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

CASH = T.DecimalType(18, 2)
CRYPTO = T.DecimalType(20, 8)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _strings(*names: str) -> T.StructType:
    return _struct(*[(n, T.StringType()) for n in names])


TRANSACTIONS = _struct(
    ("tx_id", T.LongType()),
    ("account_id", T.LongType()),
    ("machine_id", T.LongType()),
    ("site_id", T.LongType()),
    ("server_time", TS),
    ("tx_type", T.IntegerType()),
    ("status", T.IntegerType()),
    ("cash", CASH),
    ("currency", T.StringType()),
    ("crypto", CRYPTO),
    ("coin", T.StringType()),
    ("wallet", T.StringType()),
)

ACCOUNTS = _struct(
    ("account_id", T.LongType()),
    ("public_id", T.StringType()),
    ("created_time", TS),
    ("enhanced", T.IntegerType()),
    ("created_at_machine_id", T.LongType()),
    ("updated_time", TS),
)

ACCOUNT_DETAILS = _struct(
    ("detail_id", T.LongType()),
    ("account_id", T.LongType()),
    ("first_name", T.StringType()),
    ("middle_name", T.StringType()),
    ("last_name", T.StringType()),
    ("id_type", T.IntegerType()),
    ("id_number", T.StringType()),
    ("birth_date", T.DateType()),
    ("ssn", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
)

ACCOUNT_PHONES = _struct(
    ("phone_id", T.LongType()),
    ("account_id", T.LongType()),
    ("phone", T.StringType()),
)

MACHINES = _struct(
    ("machine_id", T.LongType()),
    ("machine_number", T.StringType()),
    ("label", T.StringType()),
    ("state", T.StringType()),
    ("installed_date", T.DateType()),
)

SITES = _struct(
    ("site_id", T.LongType()),
    ("contact_address", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
)

MACHINE_GROUPS = _struct(
    ("machine_id", T.LongType()),
    ("group_id", T.IntegerType()),
)

CASH_COLLECTIONS = _struct(
    ("collection_id", T.LongType()),
    ("machine_id", T.LongType()),
    ("time", TS),
    ("total", CASH),
    ("summary", T.StringType()),
)

# The bank's sheet: the month tab, then sixteen columns named by position.
BANK_DEPOSIT_COLUMNS = (
    "terminal", "location", "settle_date", "revenue_date", "amount", "notes",
    "bills_100", "bills_50", "bills_20", "bills_10", "bills_5", "extra_notes",
    "bag", "blank_1", "blank_2", "provisional",
)
BANK_DEPOSITS = _strings("sheet", *BANK_DEPOSIT_COLUMNS)

# Competitor blockchain exports, one row per line after the preamble.
EXPORT_COLUMNS = (
    "date_time", "risk", "total_amount", "transaction_id", "received_from",
    "sent_to", "entity_type", "entity_name", "geo", "addr_amount",
)
COMPETITOR_EXPORTS = T.StructType(
    [
        T.StructField("source", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS]
)

REVIEW_LOG = _strings(
    "sheet", "review_date", "public_id", "rejected", "reason", "department",
    "month_amount", "life_amount", "notes",
)

CASE_REQUESTS = _struct(
    ("case_id", T.LongType()),
    ("position", T.IntegerType()),
    ("public_id", T.StringType()),
    ("requested_time", TS),
)

SAR_FILINGS = _struct(
    ("filing_id", T.LongType()),
    ("case_id", T.LongType()),
    ("filed_time", TS),
    ("outcome", T.StringType()),
)

# Table name on disk -> declared schema.
TABLES: dict[str, T.StructType] = {
    "atm_transactions": TRANSACTIONS,
    "accounts": ACCOUNTS,
    "account_details": ACCOUNT_DETAILS,
    "account_phones": ACCOUNT_PHONES,
    "machines": MACHINES,
    "sites": SITES,
    "machine_groups": MACHINE_GROUPS,
    "cash_collections": CASH_COLLECTIONS,
    "bank_deposits": BANK_DEPOSITS,
    "competitor_exports": COMPETITOR_EXPORTS,
    "review_log": REVIEW_LOG,
    "case_requests": CASE_REQUESTS,
    "sar_filings": SAR_FILINGS,
}


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def check_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with its type.

    Extra columns are allowed (they are pruned away by the scans); missing or
    re-typed ones are not.
    """
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
