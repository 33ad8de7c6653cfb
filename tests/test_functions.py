"""Column rules and aggregate helpers against brute-force Python on small hand-built rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tellerscope.functions import (
    count_distinct_with_null,
    count_nonzero,
    exclude_keeping_nulls,
    exclude_values,
    format_report_date,
    in_previous_month,
    mean_of,
    total_of,
    total_where,
)

ROWS = [
    ("a", "w1", D("10.00"), 0),
    ("a", "w1", D("5.50"), 2),
    ("a", None, D("0.00"), 1),
    ("a", "w2", None, 0),
    ("b", None, D("7.25"), 1),
    ("c", "w3", D("-3.00"), None),
]


def _frame(spark):
    return spark.createDataFrame(ROWS, "key string, wallet string, cash decimal(18,2), kind int")


def test_aggregates_match_python(spark):
    got = {
        r["key"]: r
        for r in _frame(spark)
        .groupBy("key")
        .agg(
            count_distinct_with_null("wallet").alias("wallets"),
            total_where(F.col("kind") == 0, "cash").alias("bought"),
            total_of("cash").alias("total"),
            mean_of("cash").alias("mean"),
            count_nonzero("cash").alias("nonzero"),
        )
        .collect()
    }
    for key in {r[0] for r in ROWS}:
        rows = [r for r in ROWS if r[0] == key]
        wallets = {r[1] for r in rows}
        cash = [r[2] for r in rows if r[2] is not None]
        assert got[key]["wallets"] == len(wallets)
        assert got[key]["bought"] == sum((r[2] for r in rows if r[3] == 0 and r[2] is not None), D("0"))
        assert got[key]["total"] == sum(cash, D("0"))
        assert got[key]["mean"] == (float(sum(cash)) / len(cash) if cash else None)
        assert got[key]["nonzero"] == sum(1 for c in cash if c != 0)


def test_totals_of_nothing_are_zero_and_mean_is_null(spark):
    empty = _frame(spark).where(F.lit(False))
    row = empty.agg(total_of("cash").alias("t"), mean_of("cash").alias("m"), count_nonzero("cash").alias("n")).first()
    assert (row["t"], row["m"], row["n"]) == (D("0.00"), None, 0)


def test_exclusions_differ_only_on_nulls(spark):
    df = _frame(spark)
    dropped = {r["wallet"] for r in df.where(exclude_values("wallet", ["w1"])).collect()}
    kept = [r["wallet"] for r in df.where(exclude_keeping_nulls("wallet", ["w1"])).collect()]
    assert dropped == {"w2", "w3"}
    assert sorted(kept, key=str) == sorted([None, None, "w2", "w3"], key=str)
    assert df.where(exclude_values("wallet", [])).count() == 4
    assert df.where(exclude_keeping_nulls("wallet", [])).count() == len(ROWS)


def test_report_dates(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 5),)], "d date")
    row = df.select(format_report_date("d").alias("a"), format_report_date("d", "M/d/yyyy").alias("b")).first()
    assert (row["a"], row["b"]) == ("03/05/2021", "3/5/2021")


def test_time_bounds_do_not_depend_on_the_session_time_zone(spark):
    rows = [(dt.datetime(2021, 1, 31, 23, 59, 59),), (dt.datetime(2021, 2, 1),),
            (dt.datetime(2021, 2, 28, 23, 59, 59),), (dt.datetime(2021, 3, 1),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Chicago", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted(r["t"] for r in df.where(in_previous_month("t", dt.date(2021, 3, 15))).collect())
            assert got == [dt.datetime(2021, 2, 1), dt.datetime(2021, 2, 28, 23, 59, 59)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
