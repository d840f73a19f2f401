"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame) -> DataFrame:
    """Point every node at the smallest id in its neighbourhood; components stay the same."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    parent = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(parent, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(parent).distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Components of the undirected links ``(a, b)``: one row ``(node, component)`` per linked node.

    ``component`` is the smallest node reachable.  Each pass is written under
    ``folder``, a new folder on shared storage, so lineage stays short and a lost
    executor costs one pass at most.  The number of passes grows with the logarithm
    of the longest chain.  Links from a node to itself are ignored.
    """
    spark = links.sparkSession
    current = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    mark, step = None, 0
    while True:
        path = f"{folder}/pass-{step}"
        (current.distinct() if step == 0 else _stars(current)).write.parquet(path)
        current = spark.read.parquet(path)
        now = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if now == mark or now[0] == 0:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        mark, step = now, step + 1
