"""Allocation that weighs impressions against the soft goals of the plan.

The goals are fill floors per zone and hour, pacing targets per campaign and KPI
tiers per campaign; each has a penalty per missed unit.

Selling more never hurts a floor or a pacing target, and which cells are sold can
be settled apart from which campaigns buy: for every best choice on one side there
is a largest allocation that also makes the best choice on the other.  So floors
need no trade-off with the total:

1. A flow in which supply counts only up to the floors finds the allocation that
   meets them best.
2. From there the allocation is made as large as possible.  No cell loses
   impressions on the way, so the floors keep what they have.

A campaign's budget never exceeds its pacing target, so the largest total also
misses the pacing targets least.  KPI tiers can pull the other way.  They decide
which candidates campaigns buy first, and if some tier is still missed, the plain
allocation is valued too and the better one is taken.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impressa.operators import limits as L
from impressa.operators.allocate import FlowResult, max_flow
from impressa.operators.ordering import exclusive_prefix_sum
from impressa.operators.prepare import campaign_rollup, kept_daily_rows, prepare_hourly
from impressa.plans.buying import PLANNING_COLUMNS, require_optimal
from impressa.plans.inputs import CURRENT_HOUR
from impressa.session import fresh_folder
from impressa.sources.tables import hourly_forecasts

log = logging.getLogger(__name__)

GOAL_COLUMNS = ["goal", "zone_id", "hour", "campaign_id", "tier", "target", "achieved", "penalty", "shortfall", "cost"]


def kpi_priorities(candidates: DataFrame, goal_inputs: DataFrame) -> DataFrame:
    """Add ``priority``: candidates of KPI campaigns rank by the tiers of the goal that their score reaches."""
    scored = candidates.join(goal_inputs.select(*L.CANDIDATE_KEY, "is_kpi", "kpi_score", "kpi_goal"), L.CANDIDATE_KEY, "left")
    tiers = F.when(F.col("kpi_goal") > 0, F.floor(3 * F.col("kpi_score") / F.col("kpi_goal"))).otherwise(3)
    rank = F.when(F.col("is_kpi"), F.least(F.lit(6), F.greatest(F.lit(0), tiers)))
    return scored.withColumn("priority", F.coalesce(rank, F.lit(0)).cast("int")).drop("is_kpi", "kpi_score", "kpi_goal")


def _reach(candidates: DataFrame, campaigns: DataFrame, cells: DataFrame) -> DataFrame:
    """Candidates with the ``room`` that both caps leave them, and whether their cell is ``open``: nobody can fill it.

    Several banners of one campaign share what the campaign can use of a cell.
    """
    cell, pair = Window.partitionBy(*L.CELL_KEY), Window.partitionBy(*L.CELL_KEY, "campaign_id")
    before = F.sum("room").over(pair.orderBy(F.desc("priority"), "banner_id").rowsBetween(Window.unboundedPreceding, -1))
    most = F.greatest(F.lit(0), F.least("budget", "supply")).cast("bigint")
    return (candidates.join(campaigns.withColumnRenamed("cap", "budget"), "campaign_id")
            .join(cells.withColumnRenamed("cap", "supply"), L.CELL_KEY)
            .withColumn("room", F.greatest(F.lit(0), F.least(F.coalesce("bound", F.lit(0)), most)))
            .withColumn("room", F.greatest(F.lit(0), F.least("room", most - F.coalesce(before, F.lit(0)))))
            .withColumn("open", F.sum("room").over(cell) <= F.col("supply")))


def _dealt(amounts: DataFrame, rows: DataFrame, group: list[str]) -> DataFrame:
    """Deal each group's ``amount`` to its rows as far as their ``room`` goes, in column ``part``."""
    before = F.sum("room").over(Window.partitionBy(*group).orderBy("features", "banner_id").rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(amounts.select(*group, "amount"), group, "left")
            .withColumn("part", F.greatest(F.lit(0), F.least("room", F.coalesce("amount", F.lit(0)) - F.coalesce(before, F.lit(0)))))
            .drop("amount"))


def allocate_with_floors(spark: SparkSession, candidates: DataFrame, campaigns: DataFrame, cells: DataFrame,
                         floors: DataFrame, state_path: str, floor_rounds: int | None = None) -> FlowResult:
    """Largest allocation that, among all of them, misses the floors by the fewest impressions.

    With ``floor_rounds`` the search for the fewest stops after so many rounds; the
    total is the largest in any case.

    ``candidates`` hold the candidate key and ``bound``, ``campaigns`` and ``cells``
    their key and ``cap``, ``floors`` a ``floor_target`` per ``zone_id`` and ``hour``.

    No allocation can fill an open cell, so its cap is left out of both searches.
    For the floors, a campaign's open candidates in one zone and hour are one edge;
    for the total, all its open candidates are one.  What these edges carry is dealt
    to the candidates at the end.
    """
    if "priority" not in candidates.columns:
        candidates = candidates.withColumn("priority", F.lit(0))
    path = fresh_folder(spark, "goal_aware_allocation/reach")
    _reach(candidates, campaigns, cells).select(
        *L.CANDIDATE_KEY, *[c for c in candidates.columns if c not in L.CANDIDATE_KEY], "supply", "room", "open").write.parquet(path)
    reach = spark.read.parquet(path)
    usable, place = reach.where("room > 0"), ["zone_id", "hour"]
    room, no_cell = F.sum("room").alias("bound"), F.lit(None).cast("string").alias("features")
    contested = usable.where("not open").groupBy("campaign_id", *L.CELL_KEY, "priority").agg(room)
    places = floors.select(*place, "floor_target")

    # A contested cell with a floor also stands on the side of the campaigns, without a campaign_id.  There it fills its own
    # place, and passes on to the floor as much as campaigns take that place.  A floor is a cell without features.
    inside = (usable.where("not open").groupBy(*L.CELL_KEY).agg(F.min("supply").alias("bound"))
              .join(places.select(*place), place))
    none = F.lit(None).cast("bigint")
    names = {"source": F.to_json(F.struct("campaign_id", "own")), "sink": F.to_json(F.struct(*L.CELL_KEY))}
    own = F.to_json(F.struct(*L.CELL_KEY))
    held = inside.select(none.alias("campaign_id"), own.alias("own"), *L.CELL_KEY, F.lit(0).alias("priority"), "bound")
    bought = (contested.unionByName(usable.where("open").groupBy("campaign_id", *place, "priority").agg(room)
                                    .withColumn("features", no_cell)).join(places.select(*place), place)
              .withColumn("own", F.lit(None).cast("string")))
    edges = bought.unionByName(held).unionByName(held.withColumn("features", no_cell)).withColumns(names)
    sources = (campaigns.withColumn("own", F.lit(None).cast("string")).select(names["source"].alias("source"), "cap")
               .union(held.select(names["source"], "bound")))
    sinks = (inside.select(names["sink"].alias("sink"), F.col("bound").alias("cap"))
             .union(places.withColumn("features", no_cell).select(names["sink"], "floor_target")))
    filled = max_flow(spark, edges, sources, sinks, ["source"], ["sink"], f"{state_path}/floors", max_rounds=floor_rounds)
    filled.edges.where("campaign_id is not null and flow > 0").select(
        "campaign_id", *L.CELL_KEY, "priority", F.col("flow").alias("amount")).write.parquet(f"{path}-floors")
    start = spark.read.parquet(f"{path}-floors")

    # From there the total: contested cells, and one sink per campaign for all its open cells.
    key = ["campaign_id", *L.CELL_KEY, "priority"]
    begun = start.where("features is not null").withColumnRenamed("amount", "start")
    elsewhere = (usable.where("open").groupBy("campaign_id", "priority").agg(room)
                 .join(start.where("features is null").groupBy("campaign_id", "priority").agg(F.sum("amount").alias("start")),
                       ["campaign_id", "priority"], "left")
                 .withColumns({"zone_id": none, "hour": F.lit(None).cast("int"), "features": no_cell}))
    edges = contested.join(begun, key, "left").unionByName(elsewhere)
    sink = F.to_json(F.struct(*L.CELL_KEY, F.when(F.col("features").isNull(), F.col("campaign_id")).alias("campaign_id")))
    sinks = (usable.where("not open").groupBy(*L.CELL_KEY).agg(F.min("supply").alias("cap")).withColumn("campaign_id", none)
             .unionByName(elsewhere.groupBy("campaign_id", *L.CELL_KEY).agg(F.sum("bound").alias("cap"))))
    total = max_flow(spark, edges.withColumn("sink", sink), campaigns, sinks.select(sink.alias("sink"), "cap"),
                     ["campaign_id"], ["sink"], f"{state_path}/total")

    found = total.edges.where("flow > 0").withColumnRenamed("flow", "amount")
    flow = F.col("part").cast("bigint").alias("flow")
    columns = [c for c in reach.columns if c not in ("supply", "room", "open")]
    parts = [reach.where("room = 0").select(*columns, F.lit(0).cast("bigint").alias("flow")),
             _dealt(found.where("features is not null"), usable.where("not open"), key).select(*columns, flow)]
    _dealt(start.where("features is null"), usable.where("open"), ["campaign_id", *place, "priority"]).write.parquet(f"{path}-open")
    opened = spark.read.parquet(f"{path}-open").withColumn("left", F.col("room") - F.col("part"))
    given = opened.groupBy("campaign_id", "priority").agg(F.sum("part").alias("given"))
    more = (found.where("features is null").join(given, ["campaign_id", "priority"])
            .select("campaign_id", "priority", (F.col("amount") - F.col("given")).alias("more")))
    rest = exclusive_prefix_sum(opened, ["campaign_id", "priority"], [*L.CELL_KEY, "banner_id"], "left", "before")
    parts.append(rest.join(more, ["campaign_id", "priority"], "left").withColumn("part", F.col("part") + F.greatest(
        F.lit(0), F.least("left", F.coalesce("more", F.lit(0)) - F.col("before")))).select(*columns, flow))
    parts[0].unionByName(parts[1]).unionByName(parts[2]).write.parquet(f"{path}-flow")
    return replace(total, edges=spark.read.parquet(f"{path}-flow"))


def goal_costs(allocation: DataFrame, floors: DataFrame, pacing: DataFrame, tiers: DataFrame,
               goal_inputs: DataFrame) -> DataFrame:
    """What an allocation reaches of every soft goal, by how much it misses it and what that costs.

    ``allocation`` holds the candidate key and ``buy_at_most``.  A KPI tier is missed
    by the clicks or interactions that its threshold asks for beyond the forecast ones.
    """
    scored = (allocation.join(goal_inputs.where("is_kpi").select(*L.CANDIDATE_KEY, "kpi_score"), L.CANDIDATE_KEY)
              .join(tiers.select("campaign_id", "tier", "threshold"), "campaign_id")
              .withColumn("surplus", F.col("kpi_score") - F.col("threshold")))
    parts = [
        ("fill floor", L.soft_goal_shortfall(allocation, floors.withColumnRenamed("floor_target", "target"), ["zone_id", "hour"])),
        ("pacing", L.soft_goal_shortfall(allocation, pacing, ["campaign_id"])),
        ("KPI tier", L.soft_goal_shortfall(scored, tiers.withColumn("target", F.lit(0.0)), ["campaign_id", "tier"],
                                           coefficient="surplus"))]
    types = {"zone_id": "bigint", "hour": "int", "campaign_id": "bigint", "tier": "int"}
    out = None
    for name, part in parts:
        part = part.withColumn("goal", F.lit(name)).select(*[
            F.col(c).cast(types.get(c, "string" if c == "goal" else "double")) if c in (*part.columns, "goal")
            else F.lit(None).cast(types[c]).alias(c) for c in GOAL_COLUMNS])
        out = part if out is None else out.unionByName(part)
    return out


def goal_aware_allocation(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR,
                          state_path: str | None = None, floor_rounds: int | None = 8) -> DataFrame:
    """The allocation with the largest total less the cost of missed goals, as far as KPI tiers allow to tell.

    It keeps the hard caps and the total of the largest allocation.  The first
    ``floor_rounds`` rounds fill the floors, nearly as far as possible; None goes on
    until no allocation could fill them further.  What it reaches of every goal is
    written to ``goals`` below ``state_path``.
    """
    state_path = state_path or fresh_folder(spark, "goal_aware_allocation")
    hourly = hourly_forecasts(spark, data_dir)
    path = fresh_folder(spark, "goal_aware_allocation/prepared")
    prepare_hourly(hourly, current_hour).where("route != 'dropped'").select(*PLANNING_COLUMNS).write.parquet(path)
    prep = spark.read.parquet(path)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}-{name}")
        return spark.read.parquet(f"{path}-{name}")

    weights = stored(L.penalty_weights(prep), "weights")
    goal_inputs = stored(L.kpi_goal_inputs(prep).select(*L.CANDIDATE_KEY, "is_kpi", "kpi_score", "kpi_goal"), "goal_inputs")
    candidates = stored(kpi_priorities(L.allocation_candidates(prep).select(*L.CANDIDATE_KEY, "remaining", "forecast"),
                                       goal_inputs), "candidates")
    campaigns = stored(L.campaign_budget_caps(candidates).select("campaign_id", "cap"), "campaigns")
    # The least forecast of a cell's rows is the least of its candidates.
    cells = candidates.groupBy(*L.CELL_KEY).agg(F.min("forecast").alias("cap"))
    floors = stored(L.zone_hour_fill_floors(L.zone_hour_supply_caps(prep), weights), "floors")
    pacing = L.campaign_pacing_targets(campaigns, campaign_rollup(kept_daily_rows(hourly)), weights)
    tiers = L.kpi_tier_goals(goal_inputs, weights)
    bounded = candidates.select(*L.CANDIDATE_KEY, F.col("remaining").alias("bound"), "priority")

    def valued(result: FlowResult, name: str) -> tuple[DataFrame, float, float]:
        require_optimal(result)
        allocation = result.edges.select(*L.CANDIDATE_KEY, F.col("flow").alias("buy_at_most"))
        goal_costs(allocation, floors, pacing, tiers, goal_inputs).write.parquet(f"{state_path}/{name}")
        costs = {r["goal"]: r["cost"] for r in spark.read.parquet(f"{state_path}/{name}")
                 .groupBy("goal").agg(F.sum("cost").alias("cost")).collect()}
        worth = result.allocated - sum(costs.values())
        log.info("%s: total %d, goals missed at a cost of %s, worth %.1f", name, result.allocated, costs, worth)
        return allocation, worth, costs.get("KPI tier", 0.0)

    best, worth, missed = valued(allocate_with_floors(spark, bounded, campaigns, cells, floors, state_path,
                                                             floor_rounds), "goals")
    if missed > 0:
        plain, plain_worth, _ = valued(max_flow(spark, bounded, campaigns, cells, ["campaign_id"], L.CELL_KEY,
                                                f"{state_path}/plain"), "plain_goals")
        best = plain if plain_worth > worth else best
    return best
