"""Table-backed state for streaming reports.

Raw rows arrive late (weeks after their time) and re-sent, so a watermark
would drop data and an in-memory de-duplication state would grow with every
id ever seen. Instead each stream keeps a curated Parquet table with one row
per key, partitioned by month:

* every micro-batch is de-duplicated and anti-joined with the months of the
  table it touches, and only unseen rows are appended;
* derived reports are recomputed from the curated table for the months the
  batch touched and written with dynamic partition overwrite.

Re-running a batch after a failure appends nothing new and rewrites the same
months, so restarts neither lose nor double-count rows. The stream's own
checkpoint records which input files were processed.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerscope import schemas


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of files) as a stream with its declared schema.

    Files are taken in order of arrival; ``max_files_per_trigger`` bounds how
    many go into one micro-batch.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(root, "{" + f"{name}.parquet" + "}"))


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, without rows when none were written there yet."""
    found = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


class KeyedStore:
    """A Parquet table holding one row per ``key``, partitioned by ``partition``.

    Rows that share a key are copies (a re-sent transaction, a re-delivered
    account), so de-duplication is a plain ``distinct``.
    """

    def __init__(self, path: str, key: str, partition: str):
        self.path = path
        self.key = key
        self.partition = partition

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_if_exists(spark, self.path)

    def add(self, batch: DataFrame) -> None:
        """Append the rows of ``batch`` whose key is not stored yet.

        ``batch`` must carry the partition column. Only the partitions the
        batch touches are read for the anti-join.
        """
        fresh = batch.distinct()
        stored = self.read(batch.sparkSession)
        if stored is not None:
            seen = self._partitions(stored, batch).select(self.key)
            fresh = fresh.join(seen, self.key, "left_anti")
        fresh.write.mode("append").partitionBy(self.partition).parquet(self.path)

    def rows_in(self, spark: SparkSession, touched: DataFrame) -> DataFrame:
        """Stored rows of the partitions listed in ``touched``."""
        return self._partitions(self.read(spark), touched)

    def _partitions(self, stored: DataFrame, touched: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``touched`` has, named in the scan's partition filter.

        A batch touches few partitions (months, or fixed buckets), so their values are collected.
        """
        values = [row[0] for row in touched.select(self.partition).distinct().collect()]
        return stored.where(F.col(self.partition).isin(values))


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def month_of(ts: str) -> F.Column:
    """First day of the month of a zone-less time, as the partition value."""
    return F.trunc(F.to_date(F.col(ts)), "month")
