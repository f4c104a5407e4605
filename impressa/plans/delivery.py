"""What the day's published plans delivered: impressions served against impressions planned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions.epoch import utc_hour
from impressa.operators.ordering import attach_row
from impressa.plans.history import with_run
from impressa.plans.quality import PLAN_DAY_START
from impressa.sources.tables import published_plans, serving_log

SERVED_SLICE = ["hour", "zone_id", "country", "region", "banner_id"]
DAY_SECONDS = 86400


def delivery_by_run(plans: DataFrame, log: DataFrame, day_start: int) -> DataFrame:
    """Per planning run and banner, impressions planned and served while the run was in force.

    A run is in force until the next one, the last until the day ends.  Of the
    served impressions those within a slice's planned number count as planned,
    the rest as unplanned.  Impressions outside every run's time are left out.
    """
    rows = with_run(plans).where(F.col("run_epoch").isNotNull())
    # One row with the start of every run of the day: a planner starts a few dozen at most.
    runs = rows.agg(F.sort_array(F.collect_set("run_epoch")).alias("runs"))
    day_end = F.lit(day_start + DAY_SECONDS)

    def ends(run: str) -> F.Column:
        return F.coalesce(F.array_min(F.filter("runs", lambda r: r > F.col(run))), day_end)

    seen = F.unix_seconds("seen_at")
    served = (attach_row(log.where(F.col("banner_id").isNotNull()), runs)
              .withColumn("run_epoch", F.array_max(F.filter("runs", lambda r: r <= seen)))
              .where(F.col("run_epoch").isNotNull() & (seen < ends("run_epoch")))
              .select("run_epoch", utc_hour(seen).alias("hour"), *SERVED_SLICE[1:], F.lit(0).cast("bigint").alias("planned"),
                      F.coalesce("requests", F.lit(0)).alias("served")))
    hour_start = F.lit(day_start) + F.col("hour") * 3600
    planned = (attach_row(rows.where((F.col("zone_id") > 0) & (F.col("buy_at_most") > 0)), runs)
               .where(F.col("hour").between(0, 23) & (hour_start < ends("run_epoch"))
                      & (hour_start + 3600 > F.col("run_epoch")))
               .select("run_epoch", *SERVED_SLICE, F.col("buy_at_most").alias("planned"), F.lit(0).cast("bigint").alias("served")))
    slices = served.unionByName(planned).groupBy("run_epoch", *SERVED_SLICE).agg(
        F.sum("planned").alias("planned"), F.sum("served").alias("served"))
    return (slices.groupBy("run_epoch", "banner_id")
            .agg(F.sum("planned").alias("planned"), F.sum("served").alias("served"),
                 F.sum(F.least("planned", "served")).alias("as_planned"))
            .withColumn("unplanned", F.col("served") - F.col("as_planned")))


def plan_delivery_by_run(spark: SparkSession, data_dir: str, day_start: int = PLAN_DAY_START) -> DataFrame:
    """Per planning run and banner, what the published plan promised and what was served."""
    return delivery_by_run(published_plans(spark, data_dir), serving_log(spark, data_dir), day_start)


# Reference SQL (DuckDB, over views named as the tables) for the job above, on 2026-03-16.
PLAN_DELIVERY_BY_RUN_SQL = """
WITH plans AS (SELECT *, CAST(split_part(slice_id, '_', 2) AS BIGINT) AS run_epoch FROM published_plans),
runs AS (SELECT run_epoch, coalesce(lead(run_epoch) OVER (ORDER BY run_epoch), 1773705600) AS run_end
         FROM (SELECT DISTINCT run_epoch FROM plans)),
served AS (
  SELECT run_epoch, CAST(hour(seen_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, zone_id, country, region, banner_id,
         sum(coalesce(requests, 0)) AS served
  FROM serving_log JOIN runs ON epoch(seen_at) >= run_epoch AND epoch(seen_at) < run_end
  WHERE banner_id IS NOT NULL GROUP BY ALL),
planned AS (
  SELECT run_epoch, hour, zone_id, country, region, banner_id, sum(buy_at_most) AS planned
  FROM plans JOIN runs USING (run_epoch)
  WHERE zone_id > 0 AND buy_at_most > 0 AND hour BETWEEN 0 AND 23
    AND 1773619200 + hour * 3600 < run_end AND 1773619200 + (hour + 1) * 3600 > run_epoch
  GROUP BY ALL),
slices AS (
  SELECT coalesce(s.run_epoch, p.run_epoch) AS run_epoch, coalesce(s.banner_id, p.banner_id) AS banner_id,
         coalesce(planned, 0) AS planned, coalesce(served, 0) AS served
  FROM served s FULL JOIN planned p ON s.run_epoch = p.run_epoch AND s.hour = p.hour AND s.zone_id = p.zone_id
    AND s.banner_id = p.banner_id AND s.country IS NOT DISTINCT FROM p.country AND s.region IS NOT DISTINCT FROM p.region)
SELECT run_epoch, banner_id, CAST(sum(planned) AS BIGINT) AS planned, CAST(sum(served) AS BIGINT) AS served,
       CAST(sum(least(planned, served)) AS BIGINT) AS as_planned,
       CAST(sum(served) - sum(least(planned, served)) AS BIGINT) AS unplanned
FROM slices GROUP BY run_epoch, banner_id"""
