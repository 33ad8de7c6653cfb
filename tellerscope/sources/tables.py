"""Reading the raw tables.

``Tables`` opens each table lazily from a folder of Parquet extracts (one
``<name>.parquet`` per table) and checks its schema against
``tellerscope.schemas`` before the first row is read. Scans are plain
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the
Parquet reader.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tellerscope import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and check it against its declared schema."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    expected = schemas.TABLES.get(name)
    if expected is not None:
        schemas.check_schema(df.schema, expected, name)
        df = df.select(*[f.name for f in expected.fields])
    return df


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema_name: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC, split into parallel range reads.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries instead of one, so a large table is not pulled through a
    single connection. The result is checked like a Parquet table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if schema_name is not None:
        expected = schemas.TABLES[schema_name]
        schemas.check_schema(df.schema, expected, schema_name)
        df = df.select(*[f.name for f in expected.fields])
    return df


class Tables:
    """The raw tables under one folder, each opened and checked on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read("atm_transactions")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts")

    @cached_property
    def account_details(self) -> DataFrame:
        return self._read("account_details")

    @cached_property
    def account_phones(self) -> DataFrame:
        return self._read("account_phones")

    @cached_property
    def machines(self) -> DataFrame:
        return self._read("machines")

    @cached_property
    def sites(self) -> DataFrame:
        return self._read("sites")

    @cached_property
    def machine_groups(self) -> DataFrame:
        return self._read("machine_groups")

    @cached_property
    def cash_collections(self) -> DataFrame:
        return self._read("cash_collections")

    @cached_property
    def bank_deposits(self) -> DataFrame:
        return self._read("bank_deposits")

    @cached_property
    def competitor_exports(self) -> DataFrame:
        return self._read("competitor_exports")

    @cached_property
    def review_log(self) -> DataFrame:
        return self._read("review_log")

    @cached_property
    def case_requests(self) -> DataFrame:
        return self._read("case_requests")

    @cached_property
    def sar_filings(self) -> DataFrame:
        return self._read("sar_filings")
