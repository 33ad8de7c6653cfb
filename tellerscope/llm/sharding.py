"""Deal documents over shards by jump consistent hashing.

A key walks from shard to shard: from shard ``b`` it jumps to a later one that a
hash of the key and ``b`` decides, and it lies in the last shard it reaches
below the shard count. No table of shards is needed, and one shard more takes
only the keys whose walk reaches it; no other key moves. Everything is a Spark
expression.

Rows with equal keys share a shard, so do rows with a null key. Extra columns
are kept, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a key, from 0 to ``shards - 1``."""

    def jump(at: Column, _: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        further = F.floor((at + 1) / drawn)
        return F.when(further < shards, further).otherwise(at)

    # A walk that once left the range would draw the same jump again, so it stays.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("long"), jump).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with their ``shard`` and their ``slot``, gapless from 0 in every shard.

    Slots are counted in blocks of keys, so no shard is sorted as a whole.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [jump_shard(F.col(key), shards).alias("shard"), F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).alias("_block")]
    counts = docs.select(*place).groupBy("shard", "_block").count()
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_block").orderBy(key)) - 1
    dealt = docs.drop("shard", "slot").select("*", *place).withColumn("_inside", inside).join(starts, ["shard", "_block"])
    kept = [x for x in docs.columns if x not in ("shard", "slot")]
    return dealt.select(*kept, "shard", (F.col("_start") + F.col("_inside")).alias("slot"))
