"""Connected components of a graph of any depth, in few shuffles.

Each round lets every node point its larger neighbours, and then its smaller
ones, at the least node it knows.  Distances to the least node shrink by a
constant factor per round, so a chain of a million nodes needs some tens of
rounds, and the loop ends only when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from impressa.session import fresh_folder


def _point_at_least(pairs: DataFrame, larger: bool) -> DataFrame:
    """One half round: replace the links of every node by links to the least node around it."""
    low, high = F.least("a", "b"), F.greatest("a", "b")
    around = pairs.select(high.alias("a"), low.alias("b"))
    if larger:
        around = around.union(pairs.select(low.alias("a"), high.alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("_least"))
    linked = around.join(least, "a")
    if larger:
        out = linked.filter("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        out = linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
    return out.filter("a != b").distinct()


def connected_components(spark: SparkSession, links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Least node reachable from every node that has a link to another one.

    ``links`` holds pairs of 64-bit ids; direction and repeats do not matter.
    Returns ``(node, component)``.  Nodes without a link to another node (or
    with a null id) have no row; they are their own component.  Every round
    is written below the shared work folder, so a lost executor costs one
    round at most.
    """
    base = fresh_folder(spark, "components")
    pairs = links.select(F.col(left).cast("bigint").alias("a"), F.col(right).cast("bigint").alias("b"))
    pairs = pairs.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        seen = Observation(f"components{step}")
        (pairs.observe(seen, F.count(F.lit(1)).alias("links"),
                       F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("checksum"))
              .write.parquet(f"{base}/{step:05d}"))
        pairs = spark.read.schema("a bigint, b bigint").parquet(f"{base}/{step:05d}")
        now = (seen.get["links"], seen.get["checksum"])
        if now == before or not now[0]:
            break
        before, step = now, step + 1
        pairs = _point_at_least(_point_at_least(pairs, larger=True), larger=False)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select(F.col("b"), F.col("b"))).distinct()
