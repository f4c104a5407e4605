"""Which caps hold the day's best total down: budgets and cells where one more impression would sell.

In a maximal allocation impressions can still be moved around.  A cell limits
the total if a campaign with budget left can reach it by such moves, and a
campaign limits it if one of its cells can pass impressions on to spare supply.
Both sets are the same for every maximal allocation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.operators import limits as L
from impressa.plans.allocation import allocate_candidates
from impressa.plans.inputs import CURRENT_HOUR, prepared
from impressa.session import fresh_folder


def _reached(spark: SparkSession, moves: DataFrame, start: DataFrame) -> DataFrame:
    """All nodes that ``(origin, target)`` moves reach from ``start``, which are included.

    One written level per step, so a lost executor costs one step at most.
    """
    base = fresh_folder(spark, "bottlenecks")
    start.select("node").distinct().write.parquet(f"{base}/level=0")
    level = 0
    while True:
        newest = spark.read.schema(start.schema).parquet(f"{base}/level={level}")
        seen = spark.read.schema(start.schema).parquet(*[f"{base}/level={k}" for k in range(level + 1)])
        if newest.isEmpty():
            return seen
        level += 1
        (moves.join(newest, moves["origin"] == newest["node"]).select(F.col("target").alias("node")).distinct()
         .join(seen, "node", "left_anti").write.parquet(f"{base}/level={level}"))


def limiting_caps(spark: SparkSession, allocation: DataFrame, campaigns: DataFrame, cells: DataFrame) -> DataFrame:
    """Mark the caps that, raised alone by one, would raise the total of a maximal allocation.

    ``allocation`` holds ``campaign_id``, the cell key, ``bound`` and ``flow`` per
    candidate; the other two hold their key and ``cap``.  Raising a campaign's cap
    raises the bounds of its candidates too.
    """
    # A node is named by the JSON text of its key, so campaigns and cells never clash.
    campaign = F.to_json(F.struct("campaign_id"))
    cell = F.to_json(F.struct(*L.CELL_KEY))
    path = fresh_folder(spark, "bottlenecks")
    allocation.select(campaign.alias("campaign"), cell.alias("cell"), "bound", "flow").write.parquet(path)
    edges = spark.read.parquet(path)
    forward = edges.where("flow < bound").select(F.col("campaign").alias("origin"), F.col("cell").alias("target"))
    back = edges.where("flow > 0").select(F.col("cell").alias("origin"), F.col("campaign").alias("target"))
    moves = forward.union(back)
    sold = F.coalesce(F.col("sold"), F.lit(0))

    def spare(caps: DataFrame, node, side: str) -> DataFrame:
        used = edges.groupBy(F.col(side).alias("node")).agg(F.sum("flow").alias("sold"))
        return caps.select(node.alias("node"), "cap").join(used, "node", "left").where(F.col("cap") > sold).select("node")

    supplied = _reached(spark, moves, spare(campaigns, campaign, "campaign"))
    selling = _reached(spark, moves.select(F.col("target").alias("origin"), F.col("origin").alias("target")),
                       spare(cells, cell, "cell"))
    could_spend = (edges.join(selling, edges["cell"] == selling["node"]).select(F.col("campaign").alias("node"))
                   .distinct().withColumn("limits", F.lit(True)))
    by_campaign = campaigns.withColumn("node", campaign).join(could_spend, "node", "left").select(
        F.lit("campaign").alias("kind"), "campaign_id", F.lit(None).cast("bigint").alias("zone_id"),
        F.lit(None).cast("int").alias("hour"), F.lit(None).cast("string").alias("features"), "cap",
        F.coalesce("limits", F.lit(False)).alias("limits"))
    by_cell = cells.withColumn("node", cell).join(supplied.withColumn("limits", F.lit(True)), "node", "left").select(
        F.lit("cell").alias("kind"), F.lit(None).cast("bigint").alias("campaign_id"), *L.CELL_KEY, "cap",
        F.coalesce("limits", F.lit(False)).alias("limits"))
    return by_campaign.unionByName(by_cell)


def allocation_bottlenecks(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Every campaign budget and cell supply, and whether raising it alone would raise the day's best total."""
    prep = prepared(spark, data_dir, current_hour)
    result = allocate_candidates(spark, prep, fresh_folder(spark, "allocation"))
    if not result.optimal:
        raise RuntimeError(f"the allocation stopped by {result.stopped_by} before it was proven maximal")
    return limiting_caps(spark, result.edges, L.campaign_budget_caps(L.allocation_candidates(prep)).select("campaign_id", "cap"),
                         L.cell_supply_caps(prep).select(*L.CELL_KEY, "cap"))
