"""Customers who signed up again under slightly changed identity details.

Two identity records are held to be one person's when they agree on all but one
detail and that one differs only as typing or concealment makes it differ. The
letters of a last name may stand in another order throughout.

* The first name may be an initial.
* The birth date may be a day off.
* The address may be missing.

A detail that is left out never decides between several people: an initial or
a missing address joins a record to others only where those agree on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerscope.operators.components import connected_components


def _given(column: str) -> Column:
    """Text in capitals with single spaces; null where nothing is given."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(column, r"\s+", " "))), F.lit(""))


def _agreeing(records: DataFrame, same: list[str], detail: str) -> DataFrame:
    """``(src, dst)`` records that are equal in ``same`` and agree on ``detail``, where null agrees with the only value of a group.

    Every record is linked to the first of its group, so a group of any size gives one link a record.
    """
    given = records.where(" and ".join(f"{x} is not null" for x in same)).select("record_id", *same, F.col(detail).alias("detail"))
    groups = given.groupBy(*same).agg(F.min("detail").alias("least"), F.max("detail").alias("most"), F.count("*").alias("rows")).where("rows > 1")
    settled = given.join(groups, same).withColumn("detail", F.when(F.equal_null("least", "most"), F.col("least")).otherwise(F.col("detail")))
    settled = settled.select("record_id", F.struct(*same, "detail").alias("person"))
    firsts = settled.groupBy("person").agg(F.min("record_id").alias("first"))
    return settled.join(firsts, "person").select(F.col("first").alias("src"), F.col("record_id").alias("dst"))


def same_persons(records: DataFrame) -> DataFrame:
    """``(record_id, person)`` of every identity record; ``person`` is the lowest ``record_id`` held to be the same person.

    ``records`` has a distinct long ``record_id``, ``first_name``, ``last_name``,
    ``birth_date`` and ``street``. A record that lacks two of the details, or the
    last name, is a person of its own.
    """
    first = _given("first_name")
    known = records.select(
        "record_id", "birth_date", first.alias("first"), F.substring(first, 1, 1).alias("initial"), _given("street").alias("street"),
        F.when(~first.rlike(r"^.\.?$"), first).alias("full_first"),
        F.array_join(F.array_sort(F.split(_given("last_name"), "")), "").alias("last"), F.lit(None).cast("string").alias("nothing"),
    )
    near = known.withColumn("day", F.explode(F.array("birth_date", F.date_add("birth_date", 1))))  # dates one day apart have a day in common
    links = (
        _agreeing(known, ["last", "initial", "birth_date", "street"], "full_first")
        .unionByName(_agreeing(near, ["last", "first", "street", "day"], "nothing"))
        .unionByName(_agreeing(known, ["last", "first", "birth_date"], "street"))
    )
    persons = connected_components(links).withColumnRenamed("node", "record_id")
    return records.select("record_id").join(persons, "record_id", "left").select("record_id", F.coalesce("component", "record_id").alias("person"))
