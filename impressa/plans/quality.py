"""Data-quality reports, forecast checks and the disabled planner options.

Reports over the raw input (repeats, conflicting re-sends, missing values,
late arrival), forecast reconciliation with observed requests, cheap
sketches for skew and thresholds, targeting predicates, dynamic CTR goals,
the silent-zone filter, the hourly fan-out of default slices, and a learned
backfill of missing KPI scores.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions.targeting import targeting_predicate
from impressa.operators.ordering import attach_row
from impressa.operators.prepare import prepare_slots
from impressa.plans.inputs import CURRENT_HOUR, SLOT_CTE, zone_supply
from impressa.sources.tables import HOURLY_FORECASTS, hourly_forecasts, slot_forecasts, zone_requests

log = logging.getLogger(__name__)

PLAN_DAY_START = 1773619200     # 2026-03-16 00:00 UTC
RAW_SLICE_KEY = ["zone_id", "hour", "country", "region", "banner_id", "campaign_id"]


def conflicting_slice_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice keys whose rows disagree on forecast, today's delivery or score."""
    hf = hourly_forecasts(spark, data_dir)
    variants = (hf.groupBy(*RAW_SLICE_KEY, "forecast", "today_impressions", "kpi_score")
                .agg(F.count(F.lit(1)).alias("_rows")))
    per = variants.groupBy(*RAW_SLICE_KEY).agg(
        F.sum("_rows").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("variants"),
        F.min("forecast").alias("forecast_low"), F.max("forecast").alias("forecast_high"))
    return per.where(F.col("variants") > 1)


def duplicate_slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows delivered more than once, identical in every column."""
    hf = hourly_forecasts(spark, data_dir)
    cols = [f.name for f in HOURLY_FORECASTS.fields]
    return hf.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def input_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per input column, in one pass over the table."""
    hf = hourly_forecasts(spark, data_dir)
    cols = [f.name for f in HOURLY_FORECASTS.fields]
    counts = hf.agg(F.count(F.lit(1)).alias("row_count"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.explode(F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(c).alias("nulls"))
                                  for c in cols]))
    return counts.select("row_count", stacked.alias("_c")).select("_c.column_name", "row_count", "_c.nulls")


def late_arrival_profile(spark: SparkSession, data_dir: str, day_start: int = PLAN_DAY_START) -> DataFrame:
    """Per zone and hour, how much input arrived after the hour began."""
    hf = hourly_forecasts(spark, data_dir).where(F.col("zone_id") > 0)
    hour_start = F.lit(day_start) + F.col("hour") * 3600
    lateness = F.unix_micros(F.col("received_at")) - hour_start.cast("bigint") * 1_000_000
    late = lateness >= 0
    return hf.groupBy("zone_id", "hour").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.floor(lateness / 1_000_000))).cast("bigint").alias("max_lateness_seconds"))


def zone_request_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast day supply against the ad requests observed, per zone."""
    sup = zone_supply(hourly_forecasts(spark, data_dir))
    req = zone_requests(spark, data_dir).groupBy("zone_id").agg(F.max("requests").alias("requests"))
    out = sup.join(req, "zone_id", "full").where(F.col("zone_id") >= 1)
    return out.select("zone_id", "supply", "requests",
                      F.when(F.col("requests") != 0, F.col("supply") / F.col("requests")).alias("ratio"))


def silent_zones(hourly: DataFrame, requests: DataFrame, current_hour: int, after_hour: int = 7) -> DataFrame:
    """Large zones (supply above the exact 75th percentile) with no observed requests.

    Applies only after ``after_hour``; before that no zone is dropped.
    """
    sup = zone_supply(hourly)
    p75 = sup.agg(F.percentile(F.col("supply"), F.lit(0.75)).alias("p75"))
    big = attach_row(sup, p75).where(F.col("supply") > F.col("p75"))
    out = big.join(requests.select("zone_id").distinct(), "zone_id", "left_anti")
    if current_hour <= after_hour:
        out = out.where(F.lit(False))
    return out.select("zone_id", "supply", "p75")


def silent_zone_filter(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """The zones the filter drops; :func:`drop_silent_zones` removes their rows."""
    return silent_zones(hourly_forecasts(spark, data_dir), zone_requests(spark, data_dir), current_hour)


def drop_silent_zones(hourly: DataFrame, requests: DataFrame, current_hour: int) -> DataFrame:
    """Planning input without the rows of silent zones, each of which is logged."""
    dropped = silent_zones(hourly, requests, current_hour)
    for zone in dropped.toLocalIterator():
        log.info("silent zone %d dropped, with a forecast supply of %d", zone["zone_id"], zone["supply"])
    return hourly.join(dropped.select("zone_id"), "zone_id", "left_anti").select(*hourly.columns)


def default_hourly_fan_out(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Each default slice copied into one-hour windows for every hour left in the day."""
    slots = slot_forecasts(spark, data_dir)
    last_end = slots.agg(F.max("end_time").alias("_e"))
    defaults = attach_row(slots.where(F.col("zone_id") < 0), last_end)
    k = F.explode(F.sequence(F.lit(0), F.lit(24 - current_hour - 1))).alias("k")
    out = defaults.select("zone_id", "banner_id", "campaign_id", "_e", k)
    end = F.col("_e") - F.col("k") * 3600
    return out.select("zone_id", "banner_id", "campaign_id", F.col("k").cast("int").alias("k"),
                      (end - 3599).alias("start_time"), end.alias("end_time"))


def _clamp01(c):
    return F.when(c.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), c)))


def dynamic_ctr_goals_of(prep: DataFrame) -> DataFrame:
    """Click rate still needed over the rest of the order (g1) and over today's budget (g2)."""
    rows = prep.where(F.col("kpi_type") == "CTR")
    goal, clicks, units = F.col("kpi_goal"), F.col("lifetime_numerator_metric"), F.col("units")
    life, rem = F.col("lifetime_impressions"), F.col("remaining")
    g1 = _clamp01(F.try_divide(goal * units - clicks, (units - life).cast("double")))
    g2 = _clamp01(F.try_divide(goal * (life + rem) - clicks, rem.cast("double")))
    out = rows.select("zone_id", "banner_id", "campaign_id", "hours", "features", "needed_daily_quota",
                      g1.alias("g1"), g2.alias("g2"))
    return (out.withColumn("goal_low", F.least("g1", "g2"))
               .withColumn("goal_high", F.greatest("g1", "g2")))


def dynamic_ctr_goals(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Per CTR slice of the hour-range input, the click rates still needed, clamped to [0, 1]."""
    prep = prepare_slots(slot_forecasts(spark, data_dir), current_hour)
    return dynamic_ctr_goals_of(prep).select("zone_id", "banner_id", "campaign_id", "hours", "features",
                                             "g1", "g2", "goal_low", "goal_high")


def kpi_ceiling_goals(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Soft ceiling per CTR campaign at the highest click rate it still needs."""
    goals = dynamic_ctr_goals_of(prepare_slots(slot_forecasts(spark, data_dir), current_hour))
    q = goals.agg(F.floor(F.max("needed_daily_quota") * F.lit(0.1)).cast("bigint").alias("penalty"))
    upper = goals.where(F.col("goal_high").isNotNull()).groupBy("campaign_id").agg(F.max("goal_high").alias("upper"))
    return attach_row(upper, q).select("campaign_id", "upper", "penalty")


def targeting_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON targeting predicate of every distinct zone and geography of the slices."""
    keys = slot_forecasts(spark, data_dir).select("zone_id", "dma", "country", "region").distinct()
    pred = targeting_predicate([(F.col("zone_id").cast("string"), "zone_id"), (F.col("dma"), "dma"),
                                (F.col("country"), "country"), (F.col("region"), "region")])
    return keys.withColumn("predicates", pred)


def approx_zone_supply_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles of zone day supply from a mergeable sketch instead of a full sort."""
    sup = zone_supply(hourly_forecasts(spark, data_dir))
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    vals = sup.agg(F.percentile_approx("supply", qs, accuracy).alias("v"))
    return vals.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("quantile_value")))
                       .alias("z")).select(F.col("z.q").alias("q"), F.col("z.quantile_value").cast("bigint")
                                           .alias("quantile_value"))


def approx_campaign_cell_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct cells per campaign from a HyperLogLog sketch (1% relative error).

    The sketch of a campaign with few cells is small, and Spark builds most sketches one
    after the other, so a task's memory does not grow with the number of campaigns.
    """
    hf = hourly_forecasts(spark, data_dir).where(F.col("zone_id") > 0)
    cell = F.xxhash64(F.col("zone_id"), F.col("hour"), F.coalesce(F.col("country"), F.lit("\u0000null")),
                      F.col("country").isNull(), F.coalesce(F.col("region"), F.lit("\u0000null")),
                      F.col("region").isNull())
    # The relative error is 0.83 over the square root of the sketch's 2 ** size registers.
    size = min(21, max(4, math.ceil(2 * math.log2(0.83 / rsd))))
    return hf.groupBy("campaign_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(cell, size)).cast("double").alias("cells_estimate"))


def approx_heavy_zones(spark: SparkSession, data_dir: str, threshold: float = 0.009) -> DataFrame:
    """Zones holding a large share of slice rows, for splitting skewed keys before joins.

    Row counts per zone are combined map-side before the shuffle, so the
    exchange carries one row per zone and task: as cheap as a sketch, and
    the shares are exact.
    """
    hf = hourly_forecasts(spark, data_dir).select("zone_id")
    per_zone = hf.groupBy("zone_id").agg(F.count(F.lit(1)).alias("_rows"))
    total = per_zone.agg(F.sum("_rows").alias("_total"))
    out = attach_row(per_zone, total).withColumn("share_estimate", F.col("_rows") / F.col("_total"))
    return out.where(F.col("share_estimate") >= threshold).select("zone_id", "share_estimate")


# Reference SQL (DuckDB, over views named as the tables) for the reports above.
HOURLY_COLUMN_LIST = ", ".join(f.name for f in HOURLY_FORECASTS.fields)

CONFLICTING_SLICE_KEYS_SQL = """
SELECT zone_id, hour, country, region, banner_id, campaign_id, sum(n) AS row_count, count(*) AS variants,
       min(forecast) AS forecast_low, max(forecast) AS forecast_high
FROM (SELECT zone_id, hour, country, region, banner_id, campaign_id, forecast, today_impressions, kpi_score,
             count(*) AS n FROM hourly_forecasts GROUP BY ALL)
GROUP BY zone_id, hour, country, region, banner_id, campaign_id HAVING count(*) > 1"""

DUPLICATE_SLICE_ROWS_SQL = f"""
SELECT {HOURLY_COLUMN_LIST}, count(*) AS copies FROM hourly_forecasts GROUP BY ALL HAVING count(*) > 1"""

INPUT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name.lower()}' AS column_name, count(*) AS row_count, count(*) - count({f.name}) AS nulls "
    f"FROM hourly_forecasts" for f in HOURLY_FORECASTS.fields)

LATE_ARRIVAL_PROFILE_SQL = """
SELECT zone_id, hour, count(*) AS row_count, count(*) FILTER (WHERE late) AS late_rows,
       CAST(max(CASE WHEN late THEN floor(lateness) END) AS BIGINT) AS max_lateness_seconds
FROM (SELECT zone_id, hour, epoch_us(received_at) / 1000000.0 - (1773619200 + 3600 * hour) AS lateness,
             epoch_us(received_at) / 1000000.0 - (1773619200 + 3600 * hour) >= 0 AS late
      FROM hourly_forecasts WHERE zone_id > 0)
GROUP BY zone_id, hour"""

ZONE_SUPPLY_SQL_CTE = """
WITH zone_supply AS (
  SELECT zone_id, sum(forecast) AS supply
  FROM (SELECT DISTINCT zone_id, hour, country, region, forecast FROM hourly_forecasts WHERE zone_id > 0)
  GROUP BY zone_id)
"""

ZONE_REQUEST_RECONCILIATION_SQL = ZONE_SUPPLY_SQL_CTE + """
SELECT coalesce(s.zone_id, r.zone_id) AS zone_id, s.supply, r.requests,
       CASE WHEN r.requests <> 0 THEN s.supply::DOUBLE / r.requests END AS ratio
FROM zone_supply s FULL JOIN (SELECT zone_id, max(requests) AS requests FROM zone_requests GROUP BY zone_id) r
  USING (zone_id)
WHERE coalesce(s.zone_id, r.zone_id) >= 1"""

SILENT_ZONE_FILTER_SQL = ZONE_SUPPLY_SQL_CTE + """
SELECT zone_id, supply, p.p75 FROM zone_supply,
       (SELECT quantile_cont(supply, 0.75) AS p75 FROM zone_supply) p
WHERE supply > p.p75 AND zone_id NOT IN (SELECT zone_id FROM zone_requests WHERE zone_id IS NOT NULL)"""

DEFAULT_HOURLY_FAN_OUT_SQL = """
SELECT d.zone_id, d.banner_id, d.campaign_id, k.k::INTEGER AS k,
       e.e - 3600 * k.k - 3599 AS start_time, e.e - 3600 * k.k AS end_time
FROM (SELECT * FROM slot_forecasts WHERE zone_id < 0) d, (SELECT max(end_time) AS e FROM slot_forecasts) e,
     (SELECT unnest(range(0, 15)) AS k) k"""

DYNAMIC_CTR_CTE = SLOT_CTE + """
, prep AS (
  SELECT *, coalesce(CAST(floor(greatest(0.0, (CASE WHEN skip_daily_goal IS NOT DISTINCT FROM false
                                                 THEN needed_daily_quota - today_impressions
                                                 ELSE units - lifetime_impressions END)::DOUBLE) * 1.1::DOUBLE)
                     AS BIGINT), 0) AS remaining,
         coalesce(dma, 'nan') || '|' || coalesce(country, 'nan') || '|' || coalesce(region, 'nan') AS features
  FROM valid
  WHERE (coalesce(needed_daily_quota <> 0, true) OR coalesce(skip_daily_goal <> false, true)) AND hour_last >= 9),
g AS (
  SELECT zone_id, banner_id, campaign_id, hours, features, needed_daily_quota,
         CASE WHEN units - lifetime_impressions <> 0
                   AND (kpi_goal * units - lifetime_numerator_metric) IS NOT NULL THEN least(1.0, greatest(0.0,
              (kpi_goal * units - lifetime_numerator_metric) / (units - lifetime_impressions)::DOUBLE)) END AS g1,
         CASE WHEN remaining <> 0
                   AND (kpi_goal * (lifetime_impressions + remaining) - lifetime_numerator_metric) IS NOT NULL
              THEN least(1.0, greatest(0.0,
              (kpi_goal * (lifetime_impressions + remaining) - lifetime_numerator_metric) / remaining::DOUBLE)) END AS g2
  FROM prep WHERE kpi_type = 'CTR')
"""

DYNAMIC_CTR_GOALS_SQL = DYNAMIC_CTR_CTE + """
SELECT zone_id, banner_id, campaign_id, hours, features, g1, g2, least(g1, g2) AS goal_low, greatest(g1, g2) AS goal_high
FROM g"""

KPI_CEILING_GOALS_SQL = DYNAMIC_CTR_CTE + """
SELECT campaign_id, max(greatest(g1, g2)) AS upper, (SELECT CAST(floor(max(needed_daily_quota) * 0.1::DOUBLE) AS BIGINT) FROM g) AS penalty
FROM g WHERE greatest(g1, g2) IS NOT NULL GROUP BY campaign_id"""
