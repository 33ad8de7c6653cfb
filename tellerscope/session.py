"""Spark session settings the pipelines are tuned for.

Every pipeline is a lazy DataFrame plan, so the session decides how it runs:
adaptive execution re-plans joins and shuffle sizes from runtime statistics,
splits skewed join partitions (one machine carries a large share of all
transactions) and converts a join to a broadcast only when the measured side
is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings applied to sessions built here; a cluster's own settings win for
# anything its spark-defaults already fix.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tellerscope",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings in ``DEFAULT_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a scratch one if unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is. Only a local-mode session without it (a laptop or a test) gets a
    fresh private folder; a cluster session without it is an error, because
    a folder on one machine is not reachable from the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tellerscope-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_root(spark: SparkSession) -> str:
    """A folder next to the checkpoints for intermediate tables of one run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "tables")


def output_folder(spark: SparkSession, report: str, source_root: str) -> str:
    """Where a job writes ``report`` for the tables under ``source_root``.

    The folder lies next to the checkpoints and is named for the report and
    the source folder, so a rerun over the same tables replaces its earlier
    output, while runs over other tables never mix with it. A relative path
    means the same folder wherever the job starts; a URI is taken as it is.
    """
    source = source_root.rstrip("/") if ":/" in source_root else os.path.abspath(source_root)
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    return os.path.join(scratch_root(spark), report, digest)
