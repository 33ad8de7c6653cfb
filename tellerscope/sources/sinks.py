"""Writing reports.

A report is a folder of versions. Every run writes its rows beside the earlier
ones and, once they are complete, a record of what it covers; readers take the
newest recorded run. A rerun so replaces the report as a whole, also where it
has no rows any more, and a failed run leaves the previous report readable.
Nothing is deleted here: old versions can go when no reader needs them.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name(values: object) -> str:
    return "/".join(map(str, values if isinstance(values, tuple) else (values,)))


def publish(df: DataFrame, root: str, by: Sequence[str] = (), keys: Sequence[str] = (), values: Iterable | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the report at ``root`` and return the report as read back.

    ``by`` names columns that get an output folder per value. With ``keys`` the
    report has an output per value of those columns, and only some are replaced:
    ``values``, whether ``df`` has rows for them or not, or those that ``df`` has.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.withColumn("version", F.lit(version)).write.mode("append").partitionBy(*keys, "version", *by).parquet(root)
    named = F.lit(list(keys)).cast("array<string>").alias("keys")
    if keys and values is None:
        covered = df.select(named, F.concat_ws("/", *[F.col(x).cast("string") for x in keys]).alias("value")).distinct()
    else:
        covered = df.sparkSession.createDataFrame([(_name(x),) for x in values or [""]], "value string").select(named, "value")
    covered.write.parquet(os.path.join(root, "_runs", f"version={version}"))
    return read_back(df.sparkSession, root, df.schema)


def read_back(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The report at ``root``: for every key value the rows of the newest run that covers it."""
    runs = spark.read.schema("keys array<string>, value string, version string").parquet(os.path.join(root, "_runs"))
    keys = runs.first()["keys"]
    reader = spark.read.schema(T.StructType([*schema, T.StructField("version", T.StringType())])) if schema else spark.read
    rows = reader.parquet(root)
    if keys:
        latest = runs.groupBy(F.col("value").alias("_value")).agg(F.max("version").alias("_version"))
        covered = F.concat_ws("/", *[F.col(x).cast("string") for x in keys]) == F.col("_value")
        rows = rows.join(latest, covered & (F.col("version") == F.col("_version")), "left_semi")
    else:
        rows = rows.where(F.col("version") == runs.agg(F.max("version")).first()[0])
    return rows.select(*[x for x in (schema.names if schema else rows.columns) if x != "version"])


def write_report(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Save each named table as its own report under ``root``, replacing it, and return them as read back."""
    return {name: publish(df, os.path.join(root, name)) for name, df in tables.items()}


def write_by_key(df: DataFrame, root: str, keys: Sequence[str], values: Iterable | None = None) -> DataFrame:
    """One output per key value; ``values`` are replaced, or only those present in ``df``.

    A key value with no rows writes nothing and leaves no output to read.
    """
    return publish(df, root, keys=keys, values=values)


def replace_feed(df: DataFrame, root: str, key: str) -> DataFrame:
    """Rewrite all feeds, one folder per ``key``; a feed without rows goes."""
    return publish(df, root, by=[key])
