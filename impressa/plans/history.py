"""Jobs over the day's published plans: current plan per slice, changes between
runs, message batches per run, and publishing the latest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impressa.functions.epoch import utc_hour
from impressa.operators.ordering import row_position
from impressa.plans.assembly import balanced_batch, fixed_batch
from impressa.session import attempt_path, fresh_folder
from impressa.sources.keyed_table import KeyedTable
from impressa.sources.tables import published_plans
from impressa.sources.writers import message_lines, publish

SLICE_KEY = ["zone_id", "hour", "banner_id", "campaign_id", "country", "region"]
# Width of a numbering bucket: slices of one run are numbered within runs of this many ids.
POSITION_BUCKET = 4096


def with_run(plans: DataFrame) -> DataFrame:
    """Split ``slice_id = '<n>_<run epoch>'`` into ``n`` and ``run_epoch``."""
    return (plans.withColumn("n", F.split(F.col("slice_id"), "_").getItem(0).try_cast("bigint"))
                 .withColumn("run_epoch", F.split(F.col("slice_id"), "_").getItem(1).try_cast("bigint")))


def latest_per_slice(plans: DataFrame) -> DataFrame:
    """For every slice key, the row of the latest run holding it (largest ``n`` within that run).

    A ``max`` over a struct is a partial aggregate, so hot keys are combined
    map-side instead of being sorted in one task.
    """
    ranked = with_run(plans)
    payload = [c for c in ranked.columns if c not in SLICE_KEY]
    best = ranked.groupBy(*SLICE_KEY).agg(
        F.max(F.struct(F.col("run_epoch"), F.col("n"), *[F.col(c) for c in payload if c not in ("run_epoch", "n")]))
        .alias("_best"))
    return best.select(*SLICE_KEY, "_best.*")


CURRENT_PLAN_COLUMNS = ["zone_id", "hour", "banner_id", "campaign_id", "country", "region", "slice_id",
                        "run_epoch", "buy_at_most", "forecast"]


def merge_current_plan(spark: SparkSession, plans: DataFrame, table_path: str) -> DataFrame:
    """Upsert plan rows into a persistent current-plan table keyed by the slice key.

    Per key the table keeps the row of the latest run (largest ``n`` within
    it).  Only the (hour, zone bucket) partitions the rows touch are
    rewritten, so merging one run costs in proportion to that run; merging
    the same rows again leaves the table unchanged.
    """
    def latest(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(*SLICE_KEY).agg(F.max(F.struct("run_epoch", "n", "slice_id", "buy_at_most",
                                                           "forecast")).alias("_b"))
        return best.select(*SLICE_KEY, "_b.slice_id", "_b.run_epoch", "_b.buy_at_most", "_b.forecast", "_b.n")

    incoming = latest_per_slice(plans).select(*CURRENT_PLAN_COLUMNS, "n")
    return KeyedTable(spark, table_path).merge(incoming, latest)


def current_plan_by_slice(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the day's runs into one current plan: per slice key, the latest run's row."""
    table_path = table_path or fresh_folder(spark, "current_plan")
    merged = merge_current_plan(spark, published_plans(spark, data_dir), table_path)
    return merged.select(*CURRENT_PLAN_COLUMNS)


def plan_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slice, planned impressions in each run against the run before it."""
    p = with_run(published_plans(spark, data_dir))
    # Each run's predecessor, over the small table of runs (one row per planning run).
    prev = (p.select("run_epoch").distinct()
            .withColumn("prev_epoch", F.lag("run_epoch").over(Window.orderBy("run_epoch")))
            .where(F.col("prev_epoch").isNotNull()))
    per_run = p.groupBy("run_epoch", *SLICE_KEY).agg(F.sum("buy_at_most").alias("buy"))
    after = per_run.join(prev, "run_epoch").select("run_epoch", "prev_epoch", *SLICE_KEY,
                                                   F.col("buy").alias("after_buy"))
    before = per_run.join(prev.withColumnRenamed("run_epoch", "later").withColumnRenamed("prev_epoch", "run_epoch"),
                          "run_epoch").select(F.col("later").alias("run_epoch"), *SLICE_KEY,
                                              F.col("buy").alias("before_buy"))
    both = after.drop("prev_epoch").join(before, ["run_epoch", *SLICE_KEY], "full")
    run_hour = utc_hour(F.col("run_epoch"))
    return (both.where(F.col("hour") >= run_hour)
            .select("run_epoch", *SLICE_KEY,
                    F.coalesce(F.col("before_buy"), F.lit(0)).cast("bigint").alias("before_buy"),
                    F.coalesce(F.col("after_buy"), F.lit(0)).cast("bigint").alias("after_buy"))
            .withColumn("change", F.col("after_buy") - F.col("before_buy"))
            .where(F.col("change") != 0)
            .select("run_epoch", "zone_id", "hour", "banner_id", "campaign_id", "country", "region",
                    "before_buy", "after_buy", "change"))


def slice_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's slices in message batches: balanced (current planner) and fixed tens."""
    p = with_run(published_plans(spark, data_dir)).where(F.col("buy_at_most") != 0)
    pos = row_position(p, ["run_epoch"], ["n", "slice_id"], "slice_position",
                       bucket=F.floor(F.col("n") / POSITION_BUCKET))
    counts = p.groupBy("run_epoch").agg(F.count(F.lit(1)).alias("_r"))
    out = pos.join(counts, "run_epoch")
    return out.select("slice_id", "run_epoch", "slice_position",
                      fixed_batch(F.col("slice_position")).alias("batch_fixed"),
                      balanced_batch(F.col("slice_position"), F.col("_r")).alias("batch_balanced"))


PUBLISHED_COLUMNS = ["slice_id", "hour", "zone_id", "banner_id", "weight", "country", "region", "buy_at_most",
                     "kpi_type", "kpi_score", "is_programmatic"]


def publish_latest_plan(spark: SparkSession, data_dir: str, output_root: str | None = None,
                        strategy_id: int = -1) -> DataFrame:
    """Publish the latest run as the current plan and as its hourly snapshot."""
    root = output_root or fresh_folder(spark, "publish_latest_plan")
    p = with_run(published_plans(spark, data_dir))
    latest = p.agg(F.max("run_epoch")).first()[0]
    rows = p.where((F.col("run_epoch") == latest) & (F.col("buy_at_most") != 0))
    plan_path = attempt_path(f"{root}/plan")
    rows.write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    pos = row_position(plan, [], ["n", "slice_id"], "position", bucket=F.floor(F.col("n") / POSITION_BUCKET))
    rows_n = plan.count()
    batched = pos.withColumn("batch", balanced_batch(F.col("position"), F.lit(rows_n)))
    messages = message_lines(batched, PUBLISHED_COLUMNS, strategy_id)
    publish(spark, plan.select(*PUBLISHED_COLUMNS), messages, root, int(latest))
    return plan.select(*PUBLISHED_COLUMNS)


# Reference SQL (DuckDB, over views named as the tables) for the jobs above.
RUNS_CTE = """
WITH runs AS (
  SELECT *, CAST(split_part(slice_id, '_', 1) AS BIGINT) AS n, CAST(split_part(slice_id, '_', 2) AS BIGINT) AS run_epoch
  FROM published_plans)
"""

CURRENT_PLAN_BY_SLICE_SQL = RUNS_CTE + """
SELECT zone_id, hour, banner_id, campaign_id, country, region, slice_id, run_epoch, buy_at_most, forecast
FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, hour, banner_id, campaign_id, country, region
                                   ORDER BY run_epoch DESC, n DESC) AS rk FROM runs)
WHERE rk = 1"""

SLICE_BATCHES_SQL = RUNS_CTE + """
SELECT slice_id, run_epoch, i AS slice_position, i // 10 AS batch_fixed,
       CASE WHEN i < extra * (small + 1) THEN i // (small + 1)
            ELSE extra + (i - extra * (small + 1)) // small END AS batch_balanced
FROM (SELECT *, r - small * k AS extra
      FROM (SELECT *, r // k AS small
            FROM (SELECT *, greatest(1, r // 10) AS k
                  FROM (SELECT slice_id, run_epoch, row_number() OVER (PARTITION BY run_epoch ORDER BY n, slice_id) - 1 AS i,
                               count(*) OVER (PARTITION BY run_epoch) AS r
                        FROM runs WHERE buy_at_most <> 0))))"""

PLAN_RUN_CHANGES_SQL = RUNS_CTE + """
, per_run AS (SELECT run_epoch, zone_id, hour, banner_id, campaign_id, country, region, sum(buy_at_most) AS buy
              FROM runs GROUP BY ALL),
pairs AS (SELECT run_epoch, lag(run_epoch) OVER (ORDER BY run_epoch) AS prev_epoch
          FROM (SELECT DISTINCT run_epoch FROM runs)),
keys AS (SELECT p.run_epoch, p.prev_epoch, k.zone_id, k.hour, k.banner_id, k.campaign_id, k.country, k.region
         FROM pairs p JOIN per_run k ON k.run_epoch IN (p.run_epoch, p.prev_epoch)
         WHERE p.prev_epoch IS NOT NULL GROUP BY ALL)
SELECT k.run_epoch, k.zone_id, k.hour, k.banner_id, k.campaign_id, k.country, k.region,
       coalesce(b.buy, 0) AS before_buy, coalesce(a.buy, 0) AS after_buy,
       coalesce(a.buy, 0) - coalesce(b.buy, 0) AS change
FROM keys k
LEFT JOIN per_run a ON a.run_epoch = k.run_epoch AND a.zone_id IS NOT DISTINCT FROM k.zone_id
  AND a.hour IS NOT DISTINCT FROM k.hour AND a.banner_id = k.banner_id AND a.campaign_id = k.campaign_id
  AND a.country IS NOT DISTINCT FROM k.country AND a.region IS NOT DISTINCT FROM k.region
LEFT JOIN per_run b ON b.run_epoch = k.prev_epoch AND b.zone_id IS NOT DISTINCT FROM k.zone_id
  AND b.hour IS NOT DISTINCT FROM k.hour AND b.banner_id = k.banner_id AND b.campaign_id = k.campaign_id
  AND b.country IS NOT DISTINCT FROM k.country AND b.region IS NOT DISTINCT FROM k.region
WHERE k.hour >= hour(make_timestamp(k.run_epoch * 1000000)) AND coalesce(a.buy, 0) - coalesce(b.buy, 0) <> 0"""

PUBLISH_LATEST_PLAN_SQL = RUNS_CTE + """
SELECT slice_id, hour, zone_id, banner_id, weight, country, region, buy_at_most, kpi_type, kpi_score, is_programmatic
FROM runs WHERE run_epoch = (SELECT max(run_epoch) FROM runs) AND buy_at_most <> 0"""
