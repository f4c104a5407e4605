"""Planning inputs of the current (per-hour) planner as jobs over a data folder.

Each job takes a session and the folder holding the tables and returns a
DataFrame; all of them share the same preparation at the current hour.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.operators import limits as L
from impressa.operators.ordering import attach_row
from impressa.operators.prepare import (PREPARED_COLUMNS, SLOT_COLUMNS, V3_COLUMNS, campaign_rollup,
                                        kept_daily_rows, prepare_hourly, prepare_slots, prepare_v3)
from impressa.operators.prepare import preparation_statistics as _preparation_counts
from impressa.sources.tables import hourly_forecasts, slot_forecasts

log = logging.getLogger(__name__)
CURRENT_HOUR = 9


def prepared(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    return prepare_hourly(hourly_forecasts(spark, data_dir), current_hour)


def prepared_slices(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Clean per-hour slices with routing, one row per kept input row."""
    return prepared(spark, data_dir, current_hour).select(*PREPARED_COLUMNS)


def campaign_budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, delivery summed over its banners and the impressions still needed today."""
    return campaign_rollup(kept_daily_rows(hourly_forecasts(spark, data_dir)))


def allocation_candidates(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """The unknowns of the allocation with their budget bound."""
    return (L.allocation_candidates(prepared(spark, data_dir, current_hour))
            .select(*L.CANDIDATE_KEY, "remaining", "forecast", "row_count"))


def cell_supply_caps(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Hard supply cap per cell."""
    return L.cell_supply_caps(prepared(spark, data_dir, current_hour))


def campaign_budget_caps(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Hard budget cap per campaign over its regular candidates."""
    return L.campaign_budget_caps(L.allocation_candidates(prepared(spark, data_dir, current_hour)))


def zone_hour_supply_caps(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Supply per zone and hour, summed over rows and over distinct cells."""
    return L.zone_hour_supply_caps(prepared(spark, data_dir, current_hour))


def campaign_hour_caps(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Redundant per campaign and hour cap, kept for audit."""
    return L.campaign_hour_caps(prepared(spark, data_dir, current_hour))


def penalty_weights(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Global penalty weights of the soft goals (one row)."""
    return L.penalty_weights(prepared(spark, data_dir, current_hour))


def zone_hour_fill_floors(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Soft fill-rate floors per busy zone and hour."""
    p = prepared(spark, data_dir, current_hour)
    return L.zone_hour_fill_floors(L.zone_hour_supply_caps(p), L.penalty_weights(p))


def campaign_pacing_targets(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Soft pacing target per campaign."""
    p = prepared(spark, data_dir, current_hour)
    rollup = campaign_rollup(kept_daily_rows(hourly_forecasts(spark, data_dir)))
    caps = L.campaign_budget_caps(L.allocation_candidates(p))
    return L.campaign_pacing_targets(caps, rollup, L.penalty_weights(p))


def kpi_goal_inputs(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """KPI score per candidate and KPI goal per campaign."""
    return L.kpi_goal_inputs(prepared(spark, data_dir, current_hour))


def kpi_tier_goals(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Three soft KPI tiers per click or interaction campaign."""
    p = prepared(spark, data_dir, current_hour)
    return L.kpi_tier_goals(L.kpi_goal_inputs(p), L.penalty_weights(p))


def kpi_goal_feasibility(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Whether each KPI campaign's goal can be reached from the scores it may buy."""
    return L.kpi_goal_feasibility(prepared(spark, data_dir, current_hour))


def default_slice_budgets(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR,
                          default_share: float = 0.2) -> DataFrame:
    """Fallback and programmatic plan rows."""
    return L.default_slice_budgets(prepared(spark, data_dir, current_hour), default_share)


def default_slice_uniqueness(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Banners without exactly one fallback row; logs a warning, never stops the job."""
    found = L.default_slice_uniqueness(prepared(spark, data_dir, current_hour))
    banners = found.count()
    if banners:
        log.warning("%d banners do not have exactly one fallback row", banners)
    return found


def preparation_statistics(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Row and key counts after each preparation step (one row)."""
    hf = hourly_forecasts(spark, data_dir)
    counts = _preparation_counts(hf, current_hour)
    n_cand = L.allocation_candidates(prepare_hourly(hf, current_hour)).agg(F.count(F.lit(1)).alias("candidates"))
    return attach_row(counts, n_cand).select(
        "input_rows", "eligible_rows", "supplied_rows", "campaigns", "fallback_rows", "programmatic_rows",
        "regular_rows", "dropped_rows", "candidates", "zones")


def campaign_cell_reach(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Per campaign, the supply its targeting can reach against its budget cap."""
    p = prepared(spark, data_dir, current_hour)
    cand = L.allocation_candidates(p)
    cells = L.cell_supply_caps(p).select(*L.CELL_KEY, F.col("cap").alias("cell_cap"))
    caps = L.campaign_budget_caps(cand).select("campaign_id", "cap")
    per_cell = cand.select("campaign_id", *L.CELL_KEY).distinct().join(cells, L.CELL_KEY)
    agg = per_cell.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("cells"), F.countDistinct("zone_id").alias("zones"),
        F.countDistinct("hour").alias("hours"), F.sum("cell_cap").cast("bigint").alias("reachable"))
    return (agg.join(caps, "campaign_id")
            .withColumn("reach", F.when(F.col("cap") != 0, F.col("reachable") / F.col("cap")))
            .select("campaign_id", "cells", "zones", "hours", "reachable", "cap", "reach"))


def zone_hour_supply_demand(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Per zone and hour, distinct-cell supply against the budgets that could buy it."""
    p = prepared(spark, data_dir, current_hour)
    cand = L.allocation_candidates(p)
    cells = L.cell_supply_caps(p)
    caps = L.campaign_budget_caps(cand).select("campaign_id", F.col("cap").alias("camp_cap"))
    supply = (cand.select(*L.CELL_KEY).distinct().join(cells, L.CELL_KEY)
              .groupBy("zone_id", "hour").agg(F.sum("cap").cast("bigint").alias("supply")))
    demand = (cand.select("zone_id", "hour", "campaign_id").distinct().join(caps, "campaign_id")
              .groupBy("zone_id", "hour").agg(F.count(F.lit(1)).alias("campaigns"),
                                              F.sum("camp_cap").cast("bigint").alias("demand")))
    return (supply.join(demand, ["zone_id", "hour"])
            .withColumn("pressure", F.when(F.col("supply") != 0, F.col("demand") / F.col("supply")))
            .select("zone_id", "hour", "supply", "campaigns", "demand", "pressure"))


def v3_prepared_slices(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Preparation of the class-based planner (no null filling)."""
    return prepare_v3(hourly_forecasts(spark, data_dir), current_hour).select(*V3_COLUMNS)


def group_caps_and_goals(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR) -> DataFrame:
    """Generic cap and floor builder, instantiated per zone over distinct cells."""
    rows = prepare_v3(hourly_forecasts(spark, data_dir), current_hour).where(F.col("route") == "regular")
    caps = L.group_caps(rows, ["zone_id"], ["zone_id", "hour", "features", "forecast"], "forecast")
    return L.soft_floors(caps).select("zone_id", "cap", "goal", "penalty")


def zone_supply(hourly: DataFrame) -> DataFrame:
    """Day supply per real zone: forecast summed over distinct cells, before any filter."""
    return (hourly.where(F.col("zone_id") > 0)
            .select("zone_id", "hour", "country", "region", "forecast").distinct()
            .groupBy("zone_id").agg(F.sum("forecast").cast("bigint").alias("supply")))


def zone_fill_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft goal of the reduced planner: large zones sell a fifth of their day supply."""
    sup = zone_supply(hourly_forecasts(spark, data_dir)).where(F.col("supply") > 100)
    target = F.floor(F.col("supply") / 5).cast("bigint")
    return sup.select("zone_id", "supply", target.alias("floor_target"), (target * F.lit(0.2)).alias("penalty"))


def prepared_slot_slices(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR,
                         headroom: float = 1.1) -> DataFrame:
    """Clean hour-range slices for the older planners."""
    return prepare_slots(slot_forecasts(spark, data_dir), current_hour, headroom).select(*SLOT_COLUMNS)



# Reference SQL (DuckDB, over views named as the tables) for the jobs above, at hour 9.
PREPARED_CTE = """
WITH kept AS (
  SELECT hour, zone_id, coalesce(region, '0') AS region, coalesce(country, '0') AS country,
         coalesce(forecast, 0) AS forecast, coalesce(kpi_score, 0) AS kpi_score, banner_id, campaign_id,
         coalesce(lifetime_impressions, 0) AS lifetime_impressions,
         coalesce(today_impressions, 0) AS today_impressions,
         coalesce(needed_daily_quota, 0) AS needed_daily_quota,
         coalesce(skip_daily_goal, false) AS skip_daily_goal, coalesce(weight, 0) AS weight,
         coalesce(units, 0) AS units, coalesce(lifetime_metric_numerator, 0) AS lifetime_metric_numerator,
         coalesce(today_metric_numerator, 0) AS today_metric_numerator, coalesce(kpi_type, '0') AS kpi_type,
         coalesce(kpi_goal, 0) AS kpi_goal, coalesce(is_programmatic, false) AS is_programmatic
  FROM hourly_forecasts
  WHERE (needed_daily_quota IS NULL OR needed_daily_quota <> 0) AND skip_daily_goal = false
), sup AS (SELECT * FROM kept WHERE forecast <> 0),
tuples AS (SELECT DISTINCT campaign_id, banner_id, lifetime_impressions, today_impressions,
                  lifetime_metric_numerator, today_metric_numerator FROM sup),
sums AS (SELECT campaign_id, sum(lifetime_impressions) AS lifetime_impressions,
                sum(today_impressions) AS today_impressions,
                sum(lifetime_metric_numerator) AS lifetime_metric_numerator,
                sum(today_metric_numerator) AS today_metric_numerator
         FROM tuples GROUP BY campaign_id),
camp AS (SELECT campaign_id, count(DISTINCT banner_id) AS banners, max(needed_daily_quota) AS needed_daily_quota,
                min(units) AS units FROM sup GROUP BY campaign_id),
rollup AS (SELECT c.campaign_id, c.banners, s.lifetime_impressions, s.today_impressions,
                  s.lifetime_metric_numerator, s.today_metric_numerator, c.needed_daily_quota, c.units,
                  CAST(floor(greatest(0, c.needed_daily_quota - s.today_impressions)) AS BIGINT) AS remaining
           FROM camp c JOIN sums s USING (campaign_id)),
prepared AS (
  SELECT r.hour, r.zone_id, r.country || '|' || r.region AS features, r.banner_id, r.campaign_id, r.forecast,
         r.kpi_score, CASE WHEN r.kpi_type IN ('-1', '0') THEN 'Pacing' ELSE r.kpi_type END AS kpi_type,
         r.kpi_goal, r.weight, r.is_programmatic, u.lifetime_impressions, u.today_impressions,
         r.needed_daily_quota, u.remaining,
         CASE WHEN r.zone_id < 0 OR r.is_programmatic THEN 'fallback'
              WHEN r.zone_id > 0 AND r.hour >= 9 THEN 'regular' ELSE 'dropped' END AS route,
         r.country, r.region, r.skip_daily_goal
  FROM sup r JOIN rollup u USING (campaign_id)),
reg AS (SELECT * FROM prepared WHERE route = 'regular'),
fb AS (SELECT * FROM prepared WHERE route = 'fallback'),
cand AS (SELECT zone_id, hour, features, banner_id, campaign_id, min(remaining) AS remaining,
                min(forecast) AS forecast, count(*) AS row_count
         FROM reg GROUP BY zone_id, hour, features, banner_id, campaign_id),
cells AS (SELECT zone_id, hour, features, min(forecast) AS cap, count(DISTINCT (banner_id, campaign_id)) AS banners
          FROM reg GROUP BY zone_id, hour, features),
campcaps AS (SELECT campaign_id, min(remaining) AS cap, count(*) AS candidates FROM cand GROUP BY campaign_id),
zh AS (SELECT a.zone_id, a.hour, a.supply_rows, b.supply_cells
       FROM (SELECT zone_id, hour, sum(forecast) AS supply_rows FROM reg GROUP BY zone_id, hour) a
       JOIN (SELECT zone_id, hour, sum(forecast) AS supply_cells
             FROM (SELECT DISTINCT zone_id, hour, features, forecast FROM reg) GROUP BY zone_id, hour) b
       USING (zone_id, hour)),
wraw AS (SELECT
   (SELECT coalesce(max(needed_daily_quota), 0) FROM reg) AS max_quota,
   (SELECT coalesce(sum(remaining), 0) FROM (SELECT DISTINCT campaign_id, remaining FROM reg
                                             WHERE kpi_type IN ('CTR', 'Interaction'))) AS r_kpi,
   (SELECT coalesce(sum(remaining), 0) FROM (SELECT DISTINCT campaign_id, remaining FROM reg
                                             WHERE skip_daily_goal = false)) AS r_daily,
   (SELECT coalesce(sum(remaining), 0) FROM (SELECT DISTINCT campaign_id, remaining FROM fb
                                             WHERE is_programmatic)) AS r_prog,
   (SELECT coalesce(sum(remaining), 0) FROM (SELECT DISTINCT campaign_id, remaining FROM reg)) AS r_reg),
weights AS (
  SELECT max_quota, cb AS ctr_balance, cb * pr AS programmatic_balance, max_quota * cb * 0.2::DOUBLE AS fill_penalty,
         max_quota AS pacing_penalty, CAST(floor(max_quota * cb / 3) AS BIGINT) AS tier_penalty
  FROM (SELECT *, CASE WHEN r_daily = 0 THEN 0.0 ELSE r_kpi::DOUBLE / r_daily END AS cb,
                  CASE WHEN r_reg = 0 THEN 0.0 ELSE r_prog::DOUBLE / r_reg END AS pr FROM wraw)),
kpi_inputs AS (
  SELECT k.zone_id, k.hour, k.features, k.banner_id, k.campaign_id, k.kpi_type, k.kpi_score, g.kpi_goal, k.weight,
         coalesce(k.kpi_type IN ('CTR', 'Interaction'), false) AS is_kpi
  FROM (SELECT zone_id, hour, features, banner_id, campaign_id, max(kpi_type) AS kpi_type,
               max(kpi_score) AS kpi_score, max(weight) AS weight
        FROM reg GROUP BY zone_id, hour, features, banner_id, campaign_id) k
  JOIN (SELECT campaign_id, max(kpi_goal) AS kpi_goal FROM reg GROUP BY campaign_id) g USING (campaign_id))
"""

PREPARED_SLICES_SQL = PREPARED_CTE + """
SELECT hour, zone_id, features, banner_id, campaign_id, forecast, kpi_score, kpi_type, kpi_goal, weight,
       is_programmatic, lifetime_impressions, today_impressions, needed_daily_quota, remaining, route
FROM prepared"""

CAMPAIGN_BUDGET_ROLLUP_SQL = PREPARED_CTE + "SELECT * FROM rollup"

ALLOCATION_CANDIDATES_SQL = PREPARED_CTE + "SELECT * FROM cand"

CELL_SUPPLY_CAPS_SQL = PREPARED_CTE + "SELECT * FROM cells"

CAMPAIGN_BUDGET_CAPS_SQL = PREPARED_CTE + "SELECT * FROM campcaps"

ZONE_HOUR_SUPPLY_CAPS_SQL = PREPARED_CTE + "SELECT * FROM zh"

CAMPAIGN_HOUR_CAPS_SQL = PREPARED_CTE + """
SELECT campaign_id, hour, sum(remaining) AS cap FROM reg GROUP BY campaign_id, hour"""

PENALTY_WEIGHTS_SQL = PREPARED_CTE + "SELECT * FROM weights"

ZONE_HOUR_FILL_FLOORS_SQL = PREPARED_CTE + """
SELECT zone_id, hour, CAST(floor(supply_rows / 5) AS BIGINT) AS floor_target, w.fill_penalty AS penalty
FROM zh, weights w
WHERE floor(supply_rows / 5) > 25 AND w.fill_penalty > 0"""

CAMPAIGN_PACING_TARGETS_SQL = PREPARED_CTE + """
SELECT c.campaign_id,
       CAST(ceil(greatest(0.0, 1.1::DOUBLE * r.needed_daily_quota - r.today_impressions)) AS BIGINT) AS target,
       w.pacing_penalty AS penalty
FROM campcaps c JOIN rollup r USING (campaign_id), weights w
WHERE w.pacing_penalty > 0"""

KPI_GOAL_INPUTS_SQL = PREPARED_CTE + "SELECT * FROM kpi_inputs"

KPI_TIER_GOALS_SQL = PREPARED_CTE + """
SELECT c.campaign_id, t.tier::INTEGER AS tier, c.kpi_goal * t.tier / 3.0 AS threshold, w.tier_penalty AS penalty
FROM (SELECT campaign_id, max(kpi_goal) AS kpi_goal FROM kpi_inputs WHERE is_kpi GROUP BY campaign_id) c,
     (SELECT unnest([1, 2, 3]) AS tier) t, weights w
WHERE w.tier_penalty > 0"""

KPI_GOAL_FEASIBILITY_SQL = PREPARED_CTE + """
SELECT k.campaign_id, max(k.kpi_type) AS kpi_type, max(k.kpi_score) AS best_score,
       CASE WHEN sum(c.remaining) <> 0 THEN sum(k.kpi_score * c.remaining) / sum(c.remaining) END AS mean_score,
       max(k.kpi_goal) AS kpi_goal, max(k.kpi_score) >= max(k.kpi_goal) AS feasible
FROM kpi_inputs k JOIN cand c USING (zone_id, hour, features, banner_id, campaign_id)
WHERE k.campaign_id IN (SELECT campaign_id FROM kpi_inputs WHERE is_kpi)
GROUP BY k.campaign_id"""

DEFAULT_SLICE_BUDGETS_SQL = PREPARED_CTE + """
SELECT DISTINCT -1 AS hour, CASE WHEN f.is_programmatic THEN -2 ELSE f.zone_id END AS zone_id, f.banner_id,
       f.campaign_id, f.country, f.region, f.weight, f.kpi_type, f.kpi_score, f.is_programmatic,
       CASE WHEN f.is_programmatic THEN -1
            ELSE CAST(floor(floor(f.remaining * 0.2::DOUBLE) / n.n) AS BIGINT) END AS buy_at_most
FROM fb f JOIN (SELECT campaign_id, count(DISTINCT banner_id) AS n FROM fb GROUP BY campaign_id) n USING (campaign_id)"""

DEFAULT_SLICE_UNIQUENESS_SQL = PREPARED_CTE + """
SELECT banner_id, coalesce(n, 0) AS fallback_rows
FROM (SELECT DISTINCT banner_id FROM prepared) LEFT JOIN (SELECT banner_id, count(*) AS n FROM fb GROUP BY banner_id)
  USING (banner_id)
WHERE coalesce(n, 0) <> 1"""

PREPARATION_STATISTICS_SQL = PREPARED_CTE + """
SELECT (SELECT count(*) FROM hourly_forecasts) AS input_rows,
       (SELECT count(*) FROM kept) AS eligible_rows,
       (SELECT count(*) FROM sup) AS supplied_rows,
       (SELECT count(DISTINCT campaign_id) FROM sup) AS campaigns,
       (SELECT count(*) FROM fb) AS fallback_rows,
       (SELECT count(*) FROM fb WHERE is_programmatic) AS programmatic_rows,
       (SELECT count(*) FROM reg) AS regular_rows,
       (SELECT count(*) FROM prepared WHERE route = 'dropped') AS dropped_rows,
       (SELECT count(*) FROM cand) AS candidates,
       (SELECT count(DISTINCT zone_id) FROM reg) AS zones"""

CAMPAIGN_CELL_REACH_SQL = PREPARED_CTE + """
SELECT p.campaign_id, count(*) AS cells, count(DISTINCT p.zone_id) AS zones, count(DISTINCT p.hour) AS hours,
       sum(l.cap) AS reachable, cc.cap,
       CASE WHEN cc.cap <> 0 THEN sum(l.cap)::DOUBLE / cc.cap END AS reach
FROM (SELECT DISTINCT campaign_id, zone_id, hour, features FROM cand) p
JOIN cells l USING (zone_id, hour, features) JOIN campcaps cc USING (campaign_id)
GROUP BY p.campaign_id, cc.cap"""

ZONE_HOUR_SUPPLY_DEMAND_SQL = PREPARED_CTE + """
SELECT s.zone_id, s.hour, s.supply, d.campaigns, d.demand,
       CASE WHEN s.supply <> 0 THEN d.demand::DOUBLE / s.supply END AS pressure
FROM (SELECT zone_id, hour, sum(l.cap) AS supply
      FROM (SELECT DISTINCT zone_id, hour, features FROM cand) x JOIN cells l USING (zone_id, hour, features)
      GROUP BY zone_id, hour) s
JOIN (SELECT zone_id, hour, count(*) AS campaigns, sum(cc.cap) AS demand
      FROM (SELECT DISTINCT zone_id, hour, campaign_id FROM cand) y JOIN campcaps cc USING (campaign_id)
      GROUP BY zone_id, hour) d USING (zone_id, hour)"""

V3_CTE = """
WITH kept AS (
  SELECT * FROM hourly_forecasts
  WHERE (needed_daily_quota IS NULL OR needed_daily_quota <> 0) AND skip_daily_goal = false
    AND (forecast IS NULL OR forecast <> 0)),
tuples AS (SELECT DISTINCT campaign_id, banner_id, lifetime_impressions, today_impressions,
                  lifetime_metric_numerator, today_metric_numerator FROM kept),
sums AS (SELECT campaign_id, sum(lifetime_impressions) AS lifetime_impressions,
                sum(today_impressions) AS today_impressions FROM tuples GROUP BY campaign_id),
quota AS (SELECT campaign_id, max(needed_daily_quota) AS q FROM kept GROUP BY campaign_id),
v3 AS (
  SELECT k.hour, k.zone_id, coalesce(k.country, 'nan') || '|' || coalesce(k.region, 'nan') AS features,
         k.banner_id, k.campaign_id, k.forecast,
         CASE WHEN k.kpi_goal = 0 THEN 'PACING' ELSE k.kpi_type END AS kpi_type, k.kpi_goal, k.is_programmatic,
         s.lifetime_impressions, s.today_impressions,
         CASE WHEN q.q IS NOT NULL THEN CAST(floor(greatest(0, q.q - coalesce(s.today_impressions, 0))) AS BIGINT)
         END AS remaining,
         CASE WHEN k.zone_id < 0 OR k.is_programmatic IS TRUE THEN 'fallback'
              WHEN k.zone_id > 0 AND k.is_programmatic IS FALSE AND k.hour >= 9 THEN 'regular'
              ELSE 'dropped' END AS route
  FROM kept k JOIN sums s USING (campaign_id) JOIN quota q USING (campaign_id))
"""

V3_PREPARED_SLICES_SQL = V3_CTE + "SELECT * FROM v3"

GROUP_CAPS_AND_GOALS_SQL = V3_CTE + """
SELECT zone_id, cap, CASE WHEN cap > 100 THEN CAST(floor(cap / 5) AS BIGINT) END AS goal,
       CASE WHEN cap > 100 THEN CAST(floor(cap / 5) AS BIGINT) * 0.2::DOUBLE END AS penalty
FROM (SELECT zone_id, sum(forecast) AS cap
      FROM (SELECT DISTINCT zone_id, hour, features, forecast FROM v3 WHERE route = 'regular')
      GROUP BY zone_id)"""

ZONE_SUPPLY_CTE = """
WITH zone_supply AS (
  SELECT zone_id, sum(forecast) AS supply
  FROM (SELECT DISTINCT zone_id, hour, country, region, forecast FROM hourly_forecasts WHERE zone_id > 0)
  GROUP BY zone_id)
"""

ZONE_FILL_FLOORS_SQL = ZONE_SUPPLY_CTE + """
SELECT zone_id, supply, CAST(floor(supply / 5) AS BIGINT) AS floor_target,
       CAST(floor(supply / 5) AS BIGINT) * 0.2::DOUBLE AS penalty
FROM zone_supply WHERE supply > 100"""

SLOT_CTE = r"""
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(hour, '\s*([0-9]+)\s*(,\s*([0-9]+)\s*)?')
                 THEN CAST(regexp_extract(hour, '^\s*([0-9]+)', 1) AS INTEGER) END AS hour_first,
            CASE WHEN regexp_full_match(hour, '\s*([0-9]+)\s*(,\s*([0-9]+)\s*)?')
                 THEN CAST(coalesce(nullif(regexp_extract(hour, ',\s*([0-9]+)', 1), ''),
                                    regexp_extract(hour, '^\s*([0-9]+)', 1)) AS INTEGER) END AS hour_last
  FROM slot_forecasts),
valid AS (
  SELECT *, array_to_string(range(hour_first, hour_last + 1), ',') AS hours FROM parsed
  WHERE hour_first IS NOT NULL AND hour_last IS NOT NULL AND hour_first <= hour_last AND hour_last <= 23
    AND hour_first >= 0)
"""

PREPARED_SLOT_SLICES_SQL = SLOT_CTE + """
SELECT hours, zone_id, coalesce(dma, 'nan') || '|' || coalesce(country, 'nan') || '|' || coalesce(region, 'nan')
         AS features, banner_id, campaign_id, start_time, end_time,
       CASE WHEN hour_first <= 9 AND 9 <= hour_last
            THEN CAST(floor(forecast * ((hour_last - 9 + 1)::DOUBLE / (hour_last - hour_first + 1)) + 0.5) AS BIGINT)
            ELSE forecast END AS forecast,
       coalesce(CAST(floor(greatest(0.0, (CASE WHEN skip_daily_goal IS NOT DISTINCT FROM false
                                               THEN needed_daily_quota - today_impressions
                                               ELSE units - lifetime_impressions END)::DOUBLE) * 1.1::DOUBLE)
                     AS BIGINT), 0) AS remaining
FROM valid
WHERE (coalesce(needed_daily_quota <> 0, true) OR coalesce(skip_daily_goal <> false, true)) AND hour_last >= 9"""
