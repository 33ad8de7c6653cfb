"""Ingesting the raw transaction extract.

The extract is read with its declared schema (checked before any row is
read), re-sent copies are removed, and each row is checked against the
reference tables and the code lists. Clean rows go to a curated table
partitioned by month; rows with issues go to a quarantine table with the
list of failed checks. No value is altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.operators import once_per_tx
from tellerscope.session import output_folder
from tellerscope.sources import Tables, publish

KNOWN_TYPES = (0, 1, 2)


def ingest_transactions(
    transactions: DataFrame, accounts: DataFrame, machines: DataFrame, sites: DataFrame
) -> DataFrame:
    """One row per distinct ``tx_id`` with ``issues``, the sorted list of failed checks."""
    tx = once_per_tx(transactions)
    known = [
        (accounts, "account_id", "_account"),
        (machines, "machine_id", "_machine"),
        (sites, "site_id", "_site"),
    ]
    for table, key, flag in known:
        tx = tx.join(table.select(key, F.lit(True).alias(flag)).dropDuplicates([key]), key, "left")
    kind = F.col("tx_type")
    checks = [
        ("no_cash", F.col("cash").isNull()),
        ("unknown_account", F.col("_account").isNull()),
        ("unknown_machine", F.col("_machine").isNull()),
        ("unknown_site", F.col("site_id").isNotNull() & F.col("_site").isNull()),
        ("unknown_type", kind.isNull() | ~kind.isin(*KNOWN_TYPES)),
    ]
    issues = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks])))
    return tx.select(*transactions.columns, issues.alias("issues"))


def write_ingested(checked: DataFrame, root: str) -> DataFrame:
    """Write clean and quarantined rows apart, both by month, in one pass over the extract.

    Returns the checked rows as read back.
    """
    placed = checked.withColumns({
        "quality": F.when(F.size("issues") == 0, F.lit("curated")).otherwise(F.lit("quarantine")),
        "month": F.trunc(F.to_date("server_time"), "month"),
    })
    return publish(placed, root, by=["quality", "month"]).select(*checked.columns)


def ingest_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Check the extract, write the curated and quarantine tables, and return the checked rows as written."""
    t = Tables(spark, root)
    checked = ingest_transactions(t.transactions, t.accounts, t.machines, t.sites)
    return write_ingested(checked, output_folder(spark, "ingest_transactions", root))


INGEST_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM atm_transactions)
SELECT t.*,
       list_filter([
           CASE WHEN t.cash IS NULL THEN 'no_cash' END,
           CASE WHEN t.account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account' END,
           CASE WHEN t.machine_id NOT IN (SELECT machine_id FROM machines) THEN 'unknown_machine' END,
           CASE WHEN t.site_id IS NOT NULL AND t.site_id NOT IN (SELECT site_id FROM sites) THEN 'unknown_site' END,
           CASE WHEN t.tx_type IS NULL OR t.tx_type NOT IN (0, 1, 2) THEN 'unknown_type' END
       ], lambda x: x IS NOT NULL) AS issues
FROM t
"""
