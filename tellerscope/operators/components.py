"""Connected components of an undirected graph given as an edge table.

Every round rewires the edges twice. First each node hands its larger
neighbours to the smallest node it knows, then its smaller ones. A component
so shrinks to a star around its smallest node, in a number of rounds that grows
with the logarithm of its diameter; rounds go on until the edges stay the same.
All steps are joins and map-side-combined minimum aggregates, and never more
edges than before. Each round is written with a reliable ``checkpoint()`` to the
session's checkpoint folder, so the lineage stays one round deep and a lost
executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerscope.session import ensure_checkpoint_dir


def _rewired(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to the smallest node it knows."""
    links = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else edges
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = links.join(lowest, "a")
    if upwards:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node that has an edge with the smallest node id of its component.

    Returns ``(node, component)``. Isolated nodes (no edge) are not listed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col(src) != F.col(dst)).select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct().checkpoint()
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        links = _rewired(_rewired(links, upwards=True), upwards=False).checkpoint()
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
