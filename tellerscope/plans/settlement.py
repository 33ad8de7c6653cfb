"""One-to-one settlement of the partner bank's deposits.

Each cash collection settles one deposit line of the same machine and amount.
What is left over on either side is accounting's worklist: a left-over deposit
is shown with the latest left-over collection of its terminal up to that day,
as the likely counterpart, and the difference between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.plans.reconciliation import DEPOSIT_RULES, GROUP_COLLECTIONS, PARTNER_GROUP, clean_bank_deposits, recent_group_collections
from tellerscope.sources import Tables


def _left_over(rows: DataFrame, others: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Rows that go without a partner when the n-th row of a key settles with the n-th of ``others``.

    Only rows whose key ``others`` have are put in order; all the rest is left over as it is.
    """
    partners = others.groupBy(*keys).agg(F.count("*").alias("_partners"))
    counted = rows.join(partners, keys, "left")
    alone = counted.where(F.col("_partners").isNull())
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    late = counted.where(F.col("_partners").isNotNull()).withColumn("_number", number).where(F.col("_number") > F.col("_partners"))
    return alone.unionByName(late.drop("_number")).drop("_partners")


def _latest_up_to(keys: DataFrame, collections: DataFrame) -> DataFrame:
    """For every (machine_number, day) of ``keys`` the latest collection there on or before that day.

    The collections are first reduced to the latest one of each day, so the
    window holds a row per day of a machine, however busy it is.
    """
    daily = collections.groupBy("machine_number", "day").agg(F.max(F.struct("time", "collection_id", "total")).alias("latest"))
    days = keys.select("machine_number", "day").distinct().join(daily, ["machine_number", "day"], "full")
    so_far = Window.partitionBy("machine_number").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("machine_number", "day", F.last("latest", ignorenulls=True).over(so_far).alias("latest"))


def deposit_discrepancies(
    bank_deposits: DataFrame, cash_collections: DataFrame, machines: DataFrame, machine_groups: DataFrame, group_id: int = PARTNER_GROUP
) -> DataFrame:
    """Deposit lines and collections that are left over, one row each; repeated lines stay repeated."""
    lines = clean_bank_deposits(bank_deposits).select(
        F.col("terminal").alias("machine_number"), F.col("settle_date").alias("day"), "amount", "notes", F.col("notes").alias("serial")
    )
    collections = recent_group_collections(cash_collections, machines, machine_groups, group_id).select(
        "machine_number", F.to_date("time").alias("day"), F.col("total").alias("amount"), F.col("machine_number").alias("serial"), "collection_id", "time", "total"
    )
    keys = ["serial", "amount"]
    deposits = _left_over(lines, collections, keys, ["day", F.asc_nulls_last("machine_number")])
    unsettled = _left_over(collections, lines, keys, ["time", "collection_id"])
    likely = _latest_up_to(deposits.where("machine_number is not null"), unsettled)
    deposits = deposits.join(likely, ["machine_number", "day"], "left").select(
        F.lit("deposit").alias("side"), "machine_number", "day", "amount", "notes", F.col("latest.collection_id").alias("collection_id"),
        (F.col("amount") - F.col("latest.total")).cast("decimal(19,2)").alias("difference"),
    )
    return deposits.unionByName(
        unsettled.select(
            F.lit("collection").alias("side"), "machine_number", "day", "amount", F.lit(None).cast("string").alias("notes"), "collection_id",
            F.lit(None).cast("decimal(19,2)").alias("difference"),
        )
    )


def deposit_discrepancies_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return deposit_discrepancies(t.bank_deposits, t.cash_collections, t.machines, t.machine_groups)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEPOSIT_DISCREPANCIES_SQL = f"""
WITH {DEPOSIT_RULES}, {GROUP_COLLECTIONS},
lines AS (
    SELECT nullif(terminal_raw, '') AS terminal, settle_date, amount, notes,
           row_number() OVER (PARTITION BY notes, amount ORDER BY settle_date, nullif(terminal_raw, '') NULLS LAST) AS n
    FROM clean
),
emptied AS (SELECT *, row_number() OVER (PARTITION BY machine_number, total ORDER BY time, collection_id) AS n FROM grp),
open_lines AS (
    SELECT * FROM lines l
    WHERE NOT EXISTS (SELECT 1 FROM emptied e WHERE e.machine_number = l.notes AND e.total = l.amount AND e.n = l.n)
),
open_collections AS (
    SELECT * FROM emptied e
    WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE e.machine_number = l.notes AND e.total = l.amount AND e.n = l.n)
)
SELECT 'deposit' AS side, l.terminal AS machine_number, l.settle_date AS day, l.amount, l.notes, c.collection_id,
       CAST(l.amount - c.total AS DECIMAL(19,2)) AS difference
FROM open_lines l LEFT JOIN LATERAL (
    SELECT o.collection_id, o.total FROM open_collections o
    WHERE o.machine_number = l.terminal AND CAST(o.time AS DATE) <= l.settle_date
    ORDER BY o.time DESC, o.collection_id DESC LIMIT 1
) c ON true
UNION ALL
SELECT 'collection', machine_number, CAST(time AS DATE), total, NULL, collection_id, NULL FROM open_collections
"""
