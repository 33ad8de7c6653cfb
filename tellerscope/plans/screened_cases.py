"""From the monthly screens to finished case files.

Customers that a month's screens flag often belong together: they share a
wallet, or signed up at one machine within the hour. All who hang together by
any chain of such links become one case, and the case's evidence is assembled
as for a case that an analyst requests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.operators import burst_ids
from tellerscope.operators.components import connected_components
from tellerscope.operators.ranking import with_rank
from tellerscope.plans.case_file import CASE_TOTALS_SQL, case_file_tables, write_case_files
from tellerscope.plans.screening import DEFAULT_AS_OF, MONTHLY_SCREENING_SQL, SHARED_WALLETS_SQL, STACKED_ACCOUNTS_SQL, monthly_screens, tag_screens
from tellerscope.session import ensure_checkpoint_dir, output_folder
from tellerscope.sources import Tables

MONEY = "decimal(28,2)"


def _links(shared: DataFrame, stacked: DataFrame, accounts: DataFrame, max_gap_hours: float) -> DataFrame:
    """``(src, dst)`` public IDs that belong together: every member of a group with the group's first, never all pairs."""
    wallets = shared.select(F.struct("wallet").alias("same"), "public_id")
    signups = accounts.where("created_at_machine_id is not null").join(stacked.select("public_id", "created_time").distinct(), ["public_id", "created_time"], "left_semi")
    bursts = burst_ids(signups.select("created_at_machine_id", "created_time", "account_id", "public_id"), "created_at_machine_id", "created_time", "account_id", max_gap_hours)
    groups = [wallets, bursts.select(F.struct("created_at_machine_id", "burst_no").alias("same"), "public_id")]
    first, second = (x.join(x.groupBy("same").agg(F.min("public_id").alias("first")), "same").select(F.col("first").alias("src"), F.col("public_id").alias("dst")) for x in groups)
    return first.unionByName(second)


def cases_of(screens: dict[str, DataFrame], accounts: DataFrame, max_gap_hours: float = 1.0) -> DataFrame:
    """``(case_id, lead, position, public_id, screens)`` of every flagged customer.

    ``lead`` is the first public ID of the case and ``position`` a member's place
    in it, from 0. One order over all members gives the places and numbers the
    cases, so a case of any size is not sorted in one task.
    """
    flagged = tag_screens(screens).groupBy("public_id").agg(F.array_sort(F.collect_set("screen")).alias("screens"))  # three screens at most
    found = connected_components(_links(screens["shared_wallet"], screens["stacking"], accounts, max_gap_hours))
    members = flagged.join(found.withColumnRenamed("node", "public_id"), "public_id", "left").withColumn("lead", F.coalesce("component", "public_id"))
    ranked = with_rank(members.select("lead", "public_id", "screens"), [F.col("lead"), F.col("public_id")])
    return ranked.join(ranked.groupBy("lead").agg(F.min("rank").alias("case_id")), "lead").select(
        "case_id", "lead", (F.col("rank") - F.col("case_id")).cast("int").alias("position"), "public_id", "screens"
    )


def screens_to_case_files(t: Tables, as_of: dt.date, root: str, excluded_wallets: Sequence[str] = ()) -> DataFrame:
    """Screen a month, write the case files of all flagged customers, and return one row per customer with the case's totals.

    The files lie under ``root/as_of=<date>``; a rerun for the month replaces them.
    """
    ensure_checkpoint_dir(t.spark)
    screens = {name: df.checkpoint() for name, df in monthly_screens(t, as_of, excluded_wallets).items()}
    cases = cases_of(screens, t.accounts).checkpoint()
    requests = cases.select("case_id", "position", "public_id", F.lit(as_of).cast("timestamp_ntz").alias("requested_time"))
    written = write_case_files(case_file_tables(t, requests), os.path.join(root, f"as_of={as_of.isoformat()}"))
    totals = written["transactions"].groupBy("case_id").agg(F.count("*").alias("transactions"), F.max("grand_total").alias("grand_total"))
    return cases.join(totals, "case_id", "left").select(
        "lead", "position", "public_id", "screens", F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("grand_total", F.lit(0)).cast(MONEY).alias("grand_total"),
    )


def screens_to_case_files_job(spark: SparkSession, root: str) -> DataFrame:
    return screens_to_case_files(Tables(spark, root), DEFAULT_AS_OF, output_folder(spark, "screened_cases", root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCREENS_TO_CASE_FILES_SQL = f"""
WITH RECURSIVE
shared AS ({SHARED_WALLETS_SQL}),
stacked AS (SELECT DISTINCT public_id FROM ({STACKED_ACCOUNTS_SQL})),
subjects AS (SELECT public_id, list_sort(list(DISTINCT screen)) AS screens FROM ({MONTHLY_SCREENING_SQL}) GROUP BY 1),
signups AS (SELECT public_id, created_at_machine_id AS machine_id, created_time FROM accounts JOIN stacked USING (public_id)),
links AS (
    SELECT a.public_id AS a, b.public_id AS b FROM shared a JOIN shared b USING (wallet)
    UNION
    SELECT a.public_id, b.public_id FROM signups a JOIN signups b USING (machine_id)
    WHERE abs(epoch_us(a.created_time) - epoch_us(b.created_time)) < 3600000000
),
reach AS (
    SELECT public_id AS a, public_id AS b FROM subjects
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
cases AS (
    SELECT s.public_id, s.screens, x.lead, row_number() OVER (PARTITION BY x.lead ORDER BY s.public_id) - 1 AS position,
           dense_rank() OVER (ORDER BY x.lead) AS case_id
    FROM subjects s JOIN (SELECT a, min(b) AS lead FROM reach GROUP BY 1) x ON x.a = s.public_id
),
case_requests AS (SELECT case_id, position, public_id, TIMESTAMP '2021-03-31 00:00:00' AS requested_time FROM cases)
SELECT c.lead, CAST(c.position AS INTEGER) AS position, c.public_id, c.screens, coalesce(t.transactions, 0) AS transactions,
       CAST(coalesce(t.grand_total, 0) AS DECIMAL(28,2)) AS grand_total
FROM cases c LEFT JOIN ({CASE_TOTALS_SQL}) t USING (case_id)
"""
