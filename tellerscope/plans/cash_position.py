"""Accounting's daily balance of cash on its way to the partner bank.

Cash that customers paid in lies in the machine until the next collection, and
is in transit until the bank settles the deposit made from it. Both balances
change on few days only, so each is a running sum over a row per machine and
day with an event; the days between are filled in last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerscope.operators import once_per_tx
from tellerscope.plans.reconciliation import DEPOSIT_RULES, GROUP_COLLECTIONS, PARTNER_GROUP, clean_bank_deposits, group_collections
from tellerscope.sources import Tables

MONEY = "decimal(28,2)"


def settled_collections(bank_deposits: DataFrame, collections: DataFrame) -> DataFrame:
    """``(collection_id, settle_date)`` of every collection that settles a deposit line.

    Per machine serial and amount, the n-th collection settles the n-th line.
    Only rows whose serial and amount occur on both sides are put in order.
    """
    keys = ["serial", "amount"]
    lines = clean_bank_deposits(bank_deposits).select(F.col("notes").alias("serial"), "amount", "settle_date", "terminal")
    emptied = collections.select(F.col("machine_number").alias("serial"), F.col("total").alias("amount"), "time", "collection_id")

    def numbered(rows: DataFrame, others: DataFrame, order: list[str | Column]) -> DataFrame:
        fitting = rows.join(others.select(*keys).distinct(), keys, "left_semi")
        return fitting.withColumn("number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))

    settled = numbered(lines, emptied, ["settle_date", F.asc_nulls_last("terminal")])
    return numbered(emptied, lines, ["time", "collection_id"]).join(settled, [*keys, "number"]).select("collection_id", "settle_date")


def daily_cash_position(
    transactions: DataFrame, cash_collections: DataFrame, bank_deposits: DataFrame, machines: DataFrame, machine_groups: DataFrame, group_id: int = PARTNER_GROUP
) -> DataFrame:
    """Cash in each machine of a group, and collected but not yet settled, at the end of every day.

    A machine's days run from its first completed buy or collection to the last
    day on which any machine of the group has one.
    """
    linked = machine_groups.where(F.col("group_id") == group_id).select("machine_id")
    names = machines.join(linked, "machine_id", "left_semi").select("machine_id", "machine_number")

    emptied = cash_collections.join(names, "machine_id", "left_semi").groupBy("machine_id", F.to_date("time").alias("day")).agg(F.max("time").alias("emptied"))
    buys = once_per_tx(
        transactions.where("tx_type = 0 and status = 1").join(names, "machine_id", "left_semi").select("tx_id", "machine_id", "server_time", "cash")
    ).withColumn("day", F.to_date("server_time"))
    # Of the day of a collection, only what came in after it stays in the machine.
    stays = F.col("emptied").isNull() | (F.col("server_time") > F.col("emptied"))
    paid_in = buys.join(emptied, ["machine_id", "day"], "left").groupBy("machine_id", "day").agg(F.sum(F.when(stays, F.col("cash"))).alias("paid_in"))

    positive = group_collections(cash_collections, machines, machine_groups, group_id)
    moves = positive.join(settled_collections(bank_deposits, positive), "collection_id", "left").select(
        "machine_id",
        F.explode(
            F.array(
                F.struct(F.to_date("time").alias("day"), F.col("total").cast(MONEY).alias("moved")),
                F.struct(F.when(F.col("settle_date").isNotNull(), F.greatest("settle_date", F.to_date("time"))).alias("day"), (-F.col("total")).cast(MONEY).alias("moved")),
            )
        ).alias("move"),
    )
    moved = moves.where("move.day is not null").groupBy("machine_id", F.col("move.day").alias("day")).agg(F.sum("move.moved").alias("moved"))

    active = paid_in.join(emptied, ["machine_id", "day"], "full")
    last_day = active.select(F.max("day")).scalar()
    so_far = Window.partitionBy("machine_id").orderBy("day")
    events = (
        active.join(moved, ["machine_id", "day"], "full")
        .where(F.col("day") <= last_day)
        .withColumn("collections", F.count("emptied").over(so_far))
        .withColumn("in_transit", F.coalesce(F.sum("moved").over(so_far), F.lit(0)).cast(MONEY))
        .withColumn("in_machine", F.coalesce(F.sum("paid_in").over(Window.partitionBy("machine_id", "collections").orderBy("day")), F.lit(0)).cast(MONEY))
        .withColumn("until", F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), last_day))
    )
    days = events.select("machine_id", F.explode(F.sequence("day", "until", F.expr("interval 1 day"))).alias("day"), "in_machine", "in_transit")
    return days.join(names, "machine_id").select("machine_id", "day", "machine_number", "in_machine", "in_transit")


def daily_cash_position_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_cash_position(t.transactions, t.cash_collections, t.bank_deposits, t.machines, t.machine_groups)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# A buy leaves its machine on the day of the next collection, a collection leaves transit on the day its deposit settles.
DAILY_CASH_POSITION_SQL = f"""
WITH {DEPOSIT_RULES}, {GROUP_COLLECTIONS},
members AS (SELECT machine_id, machine_number FROM machines WHERE machine_id IN (SELECT machine_id FROM machine_groups WHERE group_id = 15)),
buys AS (
    SELECT DISTINCT tx_id, machine_id, server_time, cash FROM atm_transactions
    WHERE tx_type = 0 AND status = 1 AND machine_id IN (SELECT machine_id FROM members)
),
emptied AS (SELECT machine_id, time FROM cash_collections WHERE machine_id IN (SELECT machine_id FROM members)),
stays AS (
    SELECT b.machine_id, b.cash, CAST(b.server_time AS DATE) AS day, CAST(e.time AS DATE) AS gone
    FROM buys b ASOF LEFT JOIN emptied e ON b.machine_id = e.machine_id AND b.server_time <= e.time
),
lines AS (SELECT *, row_number() OVER (PARTITION BY notes, amount ORDER BY settle_date, nullif(terminal_raw, '') NULLS LAST) AS n FROM clean),
collected AS (SELECT *, row_number() OVER (PARTITION BY machine_number, total ORDER BY time, collection_id) AS n FROM grp),
transit AS (
    SELECT c.machine_number, c.total, CAST(c.time AS DATE) AS day, l.settle_date AS gone
    FROM collected c LEFT JOIN lines l ON c.machine_number = l.notes AND c.total = l.amount AND c.n = l.n
),
seen AS (SELECT machine_id, day FROM stays UNION ALL SELECT machine_id, CAST(time AS DATE) FROM emptied),
days AS (
    SELECT machine_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM seen), INTERVAL 1 DAY)) AS DATE) AS day FROM seen GROUP BY machine_id
),
in_machines AS (
    SELECT d.machine_id, d.day, sum(s.cash) AS cash FROM days d JOIN stays s ON s.machine_id = d.machine_id AND s.day <= d.day AND (s.gone IS NULL OR s.gone > d.day)
    GROUP BY ALL
),
in_transits AS (
    SELECT d.machine_id, d.day, sum(t.total) AS cash FROM days d JOIN members m USING (machine_id)
    JOIN transit t ON t.machine_number = m.machine_number AND t.day <= d.day AND (t.gone IS NULL OR t.gone > d.day)
    GROUP BY ALL
)
SELECT d.machine_id, d.day, m.machine_number, CAST(coalesce(i.cash, 0) AS DECIMAL(28,2)) AS in_machine, CAST(coalesce(t.cash, 0) AS DECIMAL(28,2)) AS in_transit
FROM days d JOIN members m USING (machine_id) LEFT JOIN in_machines i USING (machine_id, day) LEFT JOIN in_transits t USING (machine_id, day)
"""
