"""Allocation unknowns, hard caps, soft goals and penalty weights.

The caps are tables a user can inspect and hand to the allocator; goals are
tables of targets and penalties that a plan is scored against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impressa.functions.budget import KPI_TYPES, is_kpi_type
from impressa.operators.ordering import attach_row

CANDIDATE_KEY = ["zone_id", "hour", "features", "banner_id", "campaign_id"]
CELL_KEY = ["zone_id", "hour", "features"]


def regular_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("route") == "regular")


def fallback_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("route") == "fallback")


def allocation_candidates(prepared: DataFrame) -> DataFrame:
    """One unknown per distinct (zone, hour, features, banner, campaign) of the regular rows.

    Repeated and conflicting rows collapse: the bound is the least remaining,
    the forecast the least; ``country`` and ``region`` are kept for publishing.

    ``features`` is ``country|region``, so the length of the country tells both.  Spark
    aggregates numbers by hash, but would have to sort all rows for the least text.
    """
    length = F.col("_country")
    return (regular_rows(prepared).groupBy(*CANDIDATE_KEY)
            .agg(F.min("remaining").alias("remaining"), F.min("forecast").alias("forecast"),
                 F.count(F.lit(1)).alias("row_count"), F.min(F.length("country")).alias("_country"))
            .select(*CANDIDATE_KEY, "remaining", "forecast", "row_count",
                    F.substring("features", F.lit(1), length).alias("country"),
                    F.substring("features", length + 2, F.length("features")).alias("region")))


def cell_supply_caps(prepared: DataFrame) -> DataFrame:
    """Hard cap per cell: the least forecast over the cell's regular rows."""
    return (regular_rows(prepared).groupBy(*CELL_KEY)
            .agg(F.min("forecast").alias("cap"),
                 F.countDistinct("banner_id", "campaign_id").alias("banners")))


def campaign_budget_caps(candidates: DataFrame) -> DataFrame:
    """Hard cap per campaign: the least remaining over its candidates."""
    return (candidates.groupBy("campaign_id")
            .agg(F.min("remaining").alias("cap"), F.count(F.lit(1)).alias("candidates")))


def zone_hour_supply_caps(prepared: DataFrame) -> DataFrame:
    """Supply per zone and hour, summed over rows and over distinct cells."""
    reg = regular_rows(prepared)
    rows = reg.groupBy("zone_id", "hour").agg(F.sum("forecast").alias("supply_rows"))
    cells = (reg.select("zone_id", "hour", "features", "forecast").distinct()
             .groupBy("zone_id", "hour").agg(F.sum("forecast").alias("supply_cells")))
    return rows.join(cells, ["zone_id", "hour"])


def campaign_hour_caps(prepared: DataFrame) -> DataFrame:
    """Redundant cap per campaign and hour: the row sum of remaining budget."""
    return (regular_rows(prepared).groupBy("campaign_id", "hour")
            .agg(F.sum("remaining").cast("bigint").alias("cap")))


def group_caps(rows: DataFrame, keys: Sequence[str], grain: Sequence[str], value: str) -> DataFrame:
    """Generic cap: deduplicate at ``grain``, then sum ``value`` per ``keys``."""
    return (rows.select(*grain).distinct().groupBy(*keys)
            .agg(F.sum(value).cast("bigint").alias("cap")))


def soft_floors(caps: DataFrame, divisor: int = 5, threshold: int = 100, penalty_share: float = 0.2) -> DataFrame:
    """Generic soft floor on a cap: ``cap div divisor`` with a penalty of a share
    of the floor, for groups whose cap exceeds ``threshold``."""
    big = F.col("cap") > threshold
    goal = F.when(big, F.floor(F.col("cap") / divisor).cast("bigint"))
    return (caps.withColumn("goal", goal)
                .withColumn("penalty", F.when(big, F.col("goal") * F.lit(penalty_share))))


def _distinct_remaining(rows: DataFrame) -> DataFrame:
    return rows.select("campaign_id", "remaining").distinct()


def penalty_weights(prepared: DataFrame) -> DataFrame:
    """One row of global weights for the soft goals of the current planner."""
    reg = regular_rows(prepared)
    fb = fallback_rows(prepared)

    def R(rows: DataFrame, name: str) -> DataFrame:
        return _distinct_remaining(rows).agg(F.coalesce(F.sum("remaining"), F.lit(0)).cast("double").alias(name))

    q = reg.agg(F.coalesce(F.max("needed_daily_quota"), F.lit(0)).cast("bigint").alias("max_quota"))
    parts = attach_row(q, R(reg.where(F.col("kpi_type").isin(*KPI_TYPES)), "r_kpi"))
    parts = attach_row(parts, R(reg.where(F.col("skip_daily_goal").eqNullSafe(False)), "r_daily"))
    parts = attach_row(parts, R(fb.where(F.col("is_programmatic")), "r_prog"))
    parts = attach_row(parts, R(reg, "r_reg"))

    def ratio(a: str, b: str):
        return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))

    out = (parts.withColumn("ctr_balance", ratio("r_kpi", "r_daily"))
                .withColumn("programmatic_balance", F.col("ctr_balance") * ratio("r_prog", "r_reg")))
    return out.select(
        "max_quota", "ctr_balance", "programmatic_balance",
        (F.col("max_quota") * F.col("ctr_balance") * F.lit(0.2)).alias("fill_penalty"),
        F.col("max_quota").alias("pacing_penalty"),
        F.floor(F.col("max_quota") * F.col("ctr_balance") / F.lit(3)).cast("bigint").alias("tier_penalty"))


def zone_hour_fill_floors(zone_hour_caps: DataFrame, weights: DataFrame, divisor: int = 5,
                          threshold: int = 25) -> DataFrame:
    """Soft fill floors per busy zone and hour: ``supply_rows div divisor`` above ``threshold``."""
    floors = (zone_hour_caps.withColumn("floor_target", F.floor(F.col("supply_rows") / divisor).cast("bigint"))
              .where(F.col("floor_target") > threshold))
    w = weights.select(F.col("fill_penalty").alias("penalty")).where(F.col("penalty") > 0)
    return attach_row(floors, w).select("zone_id", "hour", "floor_target", "penalty")


def campaign_pacing_targets(campaign_caps: DataFrame, rollup: DataFrame, weights: DataFrame,
                            headroom: float = 1.1) -> DataFrame:
    """Soft pacing goal: today's delivery plus the plan should reach ``headroom`` times the quota."""
    target = F.ceil(F.greatest(F.lit(0.0), F.lit(headroom) * F.col("needed_daily_quota").cast("double")
                               - F.col("today_impressions").cast("double"))).cast("bigint")
    w = weights.select(F.col("pacing_penalty").alias("penalty")).where(F.col("penalty") > 0)
    return (campaign_caps.select("campaign_id").join(rollup, "campaign_id")
            .select("campaign_id", target.alias("target")).transform(lambda d: attach_row(d, w)))


def kpi_goal_inputs(prepared: DataFrame) -> DataFrame:
    """Score, type, weight per candidate and goal per campaign."""
    reg = regular_rows(prepared)
    goals = reg.groupBy("campaign_id").agg(F.max("kpi_goal").alias("kpi_goal"))
    per_key = reg.groupBy(*CANDIDATE_KEY).agg(
        F.max("kpi_type").alias("kpi_type"), F.max("kpi_score").alias("kpi_score"),
        F.max("weight").alias("weight"))
    return (per_key.join(goals, "campaign_id")
            .select(*CANDIDATE_KEY, "kpi_type", "kpi_score", "kpi_goal", "weight",
                    is_kpi_type(F.col("kpi_type")).alias("is_kpi")))


def kpi_tier_goals(goal_inputs: DataFrame, weights: DataFrame, tiers: int = 3) -> DataFrame:
    """Three soft goals per KPI campaign: the weighted score reaches a third,
    two thirds and all of the goal."""
    camps = (goal_inputs.where(F.col("is_kpi")).groupBy("campaign_id").agg(F.max("kpi_goal").alias("kpi_goal")))
    tier_tab = camps.select("campaign_id", "kpi_goal",
                            F.explode(F.sequence(F.lit(1), F.lit(tiers))).alias("tier"))
    w = weights.select(F.col("tier_penalty").alias("penalty")).where(F.col("penalty") > 0)
    return (attach_row(tier_tab, w)
            .select("campaign_id", F.col("tier").cast("int").alias("tier"),
                    (F.col("kpi_goal") * F.col("tier") / F.lit(float(tiers))).alias("threshold"), "penalty"))


def kpi_goal_feasibility(prepared: DataFrame) -> DataFrame:
    """Whether each KPI campaign's goal is reachable from the scores it may buy.

    A campaign counts if the greatest type of one of its candidates is a KPI type.
    Spark aggregates numbers by hash, but would have to sort all rows for the
    greatest text, so types are compared by ``place``: odd for KPI types, even between them.
    """
    reg = regular_rows(prepared)
    place = sum((F.when(F.col("kpi_type") > t, 2).when(F.col("kpi_type") == t, 1).otherwise(0) for t in KPI_TYPES), F.lit(0))
    per_key = reg.groupBy(*CANDIDATE_KEY).agg(F.max(place).alias("place"), F.max("kpi_score").alias("kpi_score"),
                                              F.min("remaining").alias("remaining"))
    scores = per_key.groupBy("campaign_id").agg(
        F.max(F.col("place") % 2).alias("_kpi"), F.max("kpi_score").alias("best_score"),
        F.sum(F.col("kpi_score") * F.col("remaining")).alias("_num"), F.sum("remaining").alias("_den")).where("_kpi = 1")
    goals = (reg.groupBy("campaign_id", "kpi_type").agg(F.max("kpi_goal").alias("kpi_goal"))
             .groupBy("campaign_id").agg(F.max("kpi_type").alias("kpi_type"), F.max("kpi_goal").alias("kpi_goal")))
    return scores.join(goals, "campaign_id").select(
        "campaign_id", "kpi_type", "best_score", F.when(F.col("_den") != 0, F.col("_num") / F.col("_den")).alias("mean_score"),
        "kpi_goal", (F.col("best_score") >= F.col("kpi_goal")).alias("feasible"))


def default_slice_budgets(prepared: DataFrame, default_share: float = 0.2) -> DataFrame:
    """Fallback plan rows: a share of the campaign's remaining budget per banner on
    default rows; programmatic rows are marked to bypass allocation."""
    fb = fallback_rows(prepared)
    n = fb.groupBy("campaign_id").agg(F.countDistinct("banner_id").alias("_n"))
    share = F.floor(F.floor(F.col("remaining").cast("double") * F.lit(default_share)) / F.col("_n").cast("double"))
    prog = F.col("is_programmatic")
    out = (fb.join(n, "campaign_id")
           .select(F.lit(-1).cast("int").alias("hour"),
                   F.when(prog, F.lit(-2).cast("bigint")).otherwise(F.col("zone_id")).alias("zone_id"),
                   "banner_id", "campaign_id", "country", "region", "weight", "kpi_type", "kpi_score",
                   "is_programmatic",
                   F.when(prog, F.lit(-1).cast("bigint")).otherwise(share.cast("bigint")).alias("buy_at_most")))
    return out.distinct()


def default_slice_uniqueness(prepared: DataFrame) -> DataFrame:
    """Banners that do not have exactly one fallback row: none, or several (exact repeats included)."""
    found = fallback_rows(prepared).groupBy("banner_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (prepared.select("banner_id").distinct().join(found, "banner_id", "left")
            .select("banner_id", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("fallback_rows"))
            .where(F.col("fallback_rows") != 1))


def soft_goal_shortfall(allocation: DataFrame, goals: DataFrame, keys: Sequence[str], sense: str = ">=",
                        coefficient: str | None = None, free_band: float = 0.0) -> DataFrame:
    """How far an allocation misses each soft goal, and what that costs.

    ``goals`` holds ``keys``, ``target`` and ``penalty``; the goal is
    ``sum(coefficient * buy_at_most) sense target`` over the allocation rows
    of each key (a plain sum without a coefficient).  Misses within
    ``free_band`` times the target are free.
    """
    weight = F.col(coefficient) if coefficient else F.lit(1.0)
    sums = allocation.groupBy(*keys).agg(F.sum(weight * F.col("buy_at_most")).alias("achieved"))
    out = goals.join(sums, list(keys), "left").withColumn("achieved", F.coalesce(F.col("achieved"), F.lit(0.0)))
    band = F.abs(F.col("target")) * F.lit(free_band)
    gap = (F.col("target") - F.col("achieved")) if sense == ">=" else (F.col("achieved") - F.col("target"))
    out = out.withColumn("shortfall", F.greatest(F.lit(0.0), gap - band))
    return out.withColumn("cost", F.col("shortfall") * F.col("penalty"))
