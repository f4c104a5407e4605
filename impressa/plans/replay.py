"""Replay of a planning day: what each hourly run could have bought with what was known by then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impressa.operators import limits as L
from impressa.operators.allocate import max_flow
from impressa.operators.prepare import COUNTERS, campaign_rollup, kept_daily_rows, route
from impressa.plans.buying import require_optimal
from impressa.plans.quality import PLAN_DAY_START
from impressa.session import fresh_folder
from impressa.sources.ingest import HOURLY_COLUMNS, RESEND_KEY, RESEND_ORDER
from impressa.sources.tables import hourly_forecasts, serving_log

HOUR = ["current_hour"]
RUNS = range(24)
#: Columns of a forecast that planning reads.
KNOWN_COLUMNS = [*RESEND_KEY, "forecast", "lifetime_impressions", "today_impressions", "lifetime_metric_numerator",
                 "today_metric_numerator", "needed_daily_quota", "units", "skip_daily_goal", "is_programmatic"]


def first_run_after(at: Column, day_start: int) -> Column:
    """The first hourly run (0 to 23) that starts later than the moment ``at``; above 23 if none does."""
    hours = F.floor((F.unix_micros(at) - F.lit(day_start * 1_000_000)) / F.lit(3_600_000_000)) + 1
    return F.greatest(F.lit(0), hours).cast("int")


def slice_versions(hourly: DataFrame, day_start: int) -> DataFrame:
    """Every version of a slice that some hourly run saw, with the first and last run that did.

    A re-send replaces the version before it from the next run on, so a slice has
    as many rows here as it has versions, not one per run.
    """
    arrived = hourly.withColumn("first_run", first_run_after(F.col("received_at"), day_start)).where("first_run <= 23")
    rest = [c for c in HOURLY_COLUMNS if c not in (*RESEND_KEY, *RESEND_ORDER)]
    following = F.lead("first_run").over(Window.partitionBy(*RESEND_KEY).orderBy("first_run", *RESEND_ORDER, *rest))
    # Of the re-sends that came between two runs, only the last one was ever seen.
    return (arrived.withColumn("last_run", F.coalesce(following - 1, F.lit(23))).where("last_run >= first_run")
            .select("first_run", "last_run", *KNOWN_COLUMNS))


# Rows that several runs share are kept once, with the runs as a set: bit h of the number ``runs`` stands for run h.
def _run_set(first: str, last: str) -> Column:
    return F.expr(f"shiftleft(1, {last} + 1) - shiftleft(1, {first})")


def _each_run(runs: str = "runs") -> Column:
    """One row per run of the set."""
    return F.explode(F.filter(F.lit(list(RUNS)), lambda run: F.getbit(runs, run) == 1)).alias("current_hour")


def _sum_by_run(rows: DataFrame, key: str, value: str, total: str) -> DataFrame:
    """``value`` summed per ``key`` and run; no row where a run has none."""
    sums = rows.groupBy(key).agg(*[F.sum(F.when(F.getbit("runs", F.lit(run)) == 1, F.col(value))).alias(f"_{run}")
                                   for run in RUNS])
    return (sums.select(key, F.posexplode(F.array(*[f"_{run}" for run in RUNS])).alias(*HOUR, total))
            .where(F.col(total).isNotNull()))


def silent_zones_by_run(versions: DataFrame, log: DataFrame, day_start: int, after_hour: int = 7) -> DataFrame:
    """Per run after ``after_hour``, the zones with a supply above the 75th percentile and no ad request so far."""
    later = F.col("runs").bitwiseAND(F.lit(sum(1 << run for run in RUNS if run > after_hour)))
    cells = (versions.where("zone_id > 0").withColumn("runs", later).where("runs != 0")
             .groupBy("zone_id", "hour", "country", "region", "forecast").agg(F.bit_or("runs").alias("runs")))
    supply = _sum_by_run(cells, "zone_id", "forecast", "supply")
    p75 = supply.groupBy(*HOUR).agg(F.percentile("supply", F.lit(0.75)).alias("p75"))
    heard = log.groupBy("zone_id").agg(first_run_after(F.min("seen_at"), day_start).alias("heard_from"))
    return (supply.join(p75, HOUR).where("supply > p75").join(heard, "zone_id", "left")
            .where(F.col("heard_from").isNull() | (F.col("heard_from") > F.col("current_hour"))).select(*HOUR, "zone_id"))


def planning_day_replay(spark: SparkSession, data_dir: str, day_start: int = PLAN_DAY_START,
                        state_path: str | None = None) -> DataFrame:
    """Per hourly run, the slices known, the silent zones left out and the largest total it could have bought.

    A run knows the forecasts and ad requests that came before it started.  The 24
    problems share nothing, so they are solved as one flow problem whose nodes
    carry the run's hour.  A cell that only one campaign can buy needs no search:
    such supply is added up per campaign and run.
    """
    state_path = state_path or fresh_folder(spark, "day_replay")
    work = fresh_folder(spark, "day_replay_input")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    versions = stored(slice_versions(hourly_forecasts(spark, data_dir), day_start)
                      .withColumn("runs", _run_set("first_run", "last_run")), "versions")
    silent = stored(silent_zones_by_run(versions, serving_log(spark, data_dir), day_start), "silent")
    left_out = silent.groupBy("zone_id").agg(F.bit_or(F.call_function("shiftleft", F.lit(1), "current_hour")).alias("silent"))
    rows = kept_daily_rows(
        versions.join(left_out, "zone_id", "left")
        .withColumn("runs", F.col("runs").bitwiseAND(F.bitwise_not(F.coalesce("silent", F.lit(0))))).where("runs != 0"))

    counters = rows.groupBy("campaign_id", "banner_id", *COUNTERS, "needed_daily_quota", "units", "skip_daily_goal").agg(
        F.bit_or("runs").alias("runs"))
    budgets = campaign_rollup(counters.select("*", _each_run()), by=HOUR).select(*HOUR, "campaign_id", "remaining")

    ahead = F.col("runs").bitwiseAND(F.expr("shiftleft(1, least(hour, 23) + 1) - 1"))
    cell = Window.partitionBy(*L.CELL_KEY)
    offers = stored(
        rows.where(route(0) == "regular").withColumn("features", F.concat_ws("|", "country", "region"))
        .select(*L.CELL_KEY, "campaign_id", F.greatest("forecast", F.lit(0)).alias("forecast"), ahead.alias("runs"))
        .where("runs != 0").repartition(*L.CELL_KEY)
        .groupBy(*L.CELL_KEY, "campaign_id", "forecast").agg(F.bit_or("runs").alias("runs"))
        .withColumn("alone", (F.min("campaign_id").over(cell) == F.max("campaign_id").over(cell))
                    & (F.min("forecast").over(cell) == F.max("forecast").over(cell))), "offers")
    alone = _sum_by_run(offers.where("alone"), "campaign_id", "forecast", "offered")
    spending = stored(budgets.join(alone, [*HOUR, "campaign_id"], "left")
                      .withColumn("spent", F.least("remaining", F.coalesce("offered", F.lit(0))))
                      .select(*HOUR, "campaign_id", "spent", (F.col("remaining") - F.col("spent")).alias("cap")), "spending")

    shared = offers.where("not alone").select(_each_run(), *L.CELL_KEY, "campaign_id", "forecast")
    cells = shared.groupBy(*HOUR, *L.CELL_KEY).agg(F.min("forecast").alias("cap"))
    campaigns = spending.where("cap > 0").select(*HOUR, "campaign_id", "cap")
    # A campaign buys as much in a cell as its budget and the cell's supply allow, whatever its banners.
    edges = shared.drop("forecast").distinct().join(campaigns.withColumnRenamed("cap", "bound"), [*HOUR, "campaign_id"])
    result = max_flow(spark, edges, campaigns, cells, [*HOUR, "campaign_id"], [*HOUR, *L.CELL_KEY], state_path)
    require_optimal(result)

    counts = [versions.groupBy("runs").agg(F.count(F.lit(1)).alias("n")).select(_each_run(), "n")
              .groupBy(*HOUR).agg(F.sum("n").alias("known_slices")),
              silent.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("silent_zones")),
              spending.groupBy(*HOUR).agg(F.sum("spent").alias("spent")),
              result.edges.where("flow > 0").groupBy(*HOUR).agg(F.sum("flow").alias("flow"))]
    out = spark.range(24).select(F.col("id").cast("int").alias("current_hour"))
    for part in counts:
        out = out.join(part, HOUR, "left")
    return out.na.fill(0).select(*HOUR, "known_slices", "silent_zones", (F.col("spent") + F.col("flow")).alias("optimum"))
