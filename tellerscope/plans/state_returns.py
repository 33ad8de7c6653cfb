"""The quarterly return that state regulators ask of a licensed operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerscope.operators import once_per_tx
from tellerscope.sources import Tables

MONEY = "decimal(28,2)"


def _state(column: str) -> Column:
    """Upper-cased state without surrounding white space; null if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(column, r"^\s+|\s+$", "")), F.lit(""))


def state_volume_report(transactions: DataFrame, sites: DataFrame, machines: DataFrame) -> DataFrame:
    """Completed transactions, customers and cash per quarter and state, with a total per quarter.

    A transaction belongs to the state of its site or, without one, of its
    machine. A customer active in two states counts in both, but once in the
    total. Transactions are summed per customer and place before states are
    looked up, so the lookups and the distinct count see those sums only.
    """
    done = transactions.where("status = 1").select("tx_id", "account_id", "site_id", "machine_id", "server_time", "tx_type", "cash")
    quarter = F.trunc(F.to_date("server_time"), "quarter").alias("quarter")
    sums = once_per_tx(done).groupBy(quarter, "site_id", "machine_id", "account_id").agg(
        F.count("*").alias("transactions"),
        F.sum(F.when(F.col("tx_type") == 0, F.col("cash"))).alias("cash_in"),
        F.sum(F.when(F.col("tx_type").isin(1, 2), F.col("cash"))).alias("cash_out"),
    )
    placed = (
        sums.join(sites.select("site_id", _state("state").alias("site_state")), "site_id", "left")
        .join(machines.select("machine_id", _state("state").alias("machine_state")), "machine_id", "left")
        .withColumn("state", F.coalesce("site_state", "machine_state"))
    )
    return placed.groupingSets([["quarter", "state"], ["quarter"]], "quarter", "state").agg(
        (F.grouping("state") == 1).alias("is_total"),
        F.sum("transactions").alias("transactions"),
        F.count_distinct("account_id").alias("customers"),
        *[F.coalesce(F.sum(x), F.lit(0)).cast(MONEY).alias(x) for x in ("cash_in", "cash_out")],
    )


def state_volume_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return state_volume_report(t.transactions, t.sites, t.machines)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STATE_VOLUME_REPORT_SQL = r"""
WITH placed AS (
    SELECT t.*, CAST(date_trunc('quarter', t.server_time) AS DATE) AS quarter,
           coalesce(nullif(upper(regexp_replace(s.state, '^\s+|\s+$', '', 'g')), ''),
                    nullif(upper(regexp_replace(m.state, '^\s+|\s+$', '', 'g')), '')) AS state
    FROM (SELECT DISTINCT * FROM atm_transactions WHERE status = 1) t
    LEFT JOIN sites s ON s.site_id = t.site_id
    LEFT JOIN machines m ON m.machine_id = t.machine_id
)
SELECT quarter, state, grouping(state) = 1 AS is_total, count(*) AS transactions, count(DISTINCT account_id) AS customers,
       CAST(coalesce(sum(cash) FILTER (tx_type = 0), 0) AS DECIMAL(28,2)) AS cash_in,
       CAST(coalesce(sum(cash) FILTER (tx_type IN (1, 2)), 0) AS DECIMAL(28,2)) AS cash_out
FROM placed GROUP BY GROUPING SETS ((quarter, state), (quarter))
"""
