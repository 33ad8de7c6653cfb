"""Reports as analysts read and hand them on: in order, with repeated values shown once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.functions import format_report_date
from tellerscope.operators.ranking import first_of_each, with_rank
from tellerscope.plans.case_file import CASE_TRANSACTIONS_SQL, case_transactions, load_case_requests
from tellerscope.plans.screening import DEFAULT_AS_OF, SHARED_WALLETS_SQL, shared_wallets
from tellerscope.session import output_folder
from tellerscope.sources import Tables, publish

CASE_TOTALS = ("total_bought", "total_withdrawn", "grand_total", "trailing_total", "wallet_count")


def shared_wallet_sheet(shared: DataFrame) -> DataFrame:
    """The month's shared wallets by wallet and customer, each wallet named on its first row."""
    ranked = first_of_each(with_rank(shared, [F.col("wallet"), F.col("public_id")]), ["wallet"])
    return ranked.select("rank", F.when(F.col("is_first"), F.col("wallet")).alias("shown_wallet"), "public_id", "city", "state", "cash_sent")


def write_shared_wallet_sheet(sheet: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    """Write the month's sheet, replacing an earlier run of that month, and return it as written."""
    back = publish(sheet.withColumn("as_of", F.lit(as_of)), root, keys=["as_of"], values=[as_of])
    return back.where(F.col("as_of") == F.lit(as_of)).select(*sheet.columns)


def case_transaction_sheet(transactions: DataFrame) -> DataFrame:
    """The cases' transactions (``case_transactions``), newest first, with each coin and the case's totals shown once.

    All cases are put in one order, so a large case is sorted by many tasks.
    """
    ranked = with_rank(transactions, [F.col("case_id"), F.desc("server_time"), F.desc("tx_id")], "place")
    starts = ranked.groupBy("case_id").agg((F.min("place") - 1).alias("before"))
    ranked = first_of_each(ranked, ["case_id", "coin"], "place").join(starts, "case_id").withColumn("rank", F.col("place") - F.col("before"))
    return ranked.select(
        "case_id", "rank", "machine_number", format_report_date("server_time").alias("date_text"), "tx_type", "cash_text", "wallet", "public_id",
        F.when(F.col("is_first"), F.col("coin")).alias("shown_coin"), *[F.when(F.col("rank") == 1, F.col(x)).alias(x) for x in CASE_TOTALS],
    )


def write_case_sheets(sheet: DataFrame, root: str, case_ids: Sequence[int] | None = None) -> DataFrame:
    """Write the sheet of each case, replacing those of ``case_ids`` (if not given, all), and return it as written."""
    return publish(sheet, root) if case_ids is None else publish(sheet, root, keys=["case_id"], values=case_ids)


# ---------------------------------------------------------------- jobs


def shared_wallet_sheet_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    shared = shared_wallets(t.transactions, t.accounts, t.account_details, t.sites, DEFAULT_AS_OF)
    return write_shared_wallet_sheet(shared_wallet_sheet(shared), output_folder(spark, "shared_wallet_sheet", root), DEFAULT_AS_OF)


def case_transaction_sheet_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    rows = case_transactions(load_case_requests(t.case_requests, t.accounts), t.accounts, t.transactions, t.machines)
    return write_case_sheets(case_transaction_sheet(rows), output_folder(spark, "case_transaction_sheet", root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SHARED_WALLET_SHEET_SQL = f"""
WITH shared AS ({SHARED_WALLETS_SQL})
SELECT row_number() OVER (ORDER BY wallet, public_id) AS rank,
       CASE WHEN row_number() OVER (PARTITION BY wallet ORDER BY public_id) = 1 THEN wallet END AS shown_wallet,
       public_id, city, state, cash_sent
FROM shared
"""

CASE_TRANSACTION_SHEET_SQL = f"""
WITH sheet AS (
    SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY server_time DESC, tx_id DESC) AS rank,
           row_number() OVER (PARTITION BY case_id, coin ORDER BY server_time DESC, tx_id DESC) AS of_coin
    FROM ({CASE_TRANSACTIONS_SQL})
)
SELECT case_id, rank, machine_number, strftime(server_time, '%m/%d/%Y') AS date_text, tx_type, cash_text, wallet, public_id,
       CASE WHEN of_coin = 1 THEN coin END AS shown_coin, {", ".join(f"CASE WHEN rank = 1 THEN {x} END AS {x}" for x in CASE_TOTALS)}
FROM sheet
"""
