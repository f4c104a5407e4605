"""Audits of a published plan against its input.

The validation job scopes the hour-range input and the plan of one run,
runs seven checks that each return their offending rows, and reduces them
to a ``Passed`` / ``Warning`` / ``Failed`` report.  Other audits score a
published plan against the soft goals, KPI goals, budgets and supply.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions.epoch import outside_year, utc_hour
from impressa.operators import limits as L
from impressa.operators.prepare import campaign_rollup, kept_daily_rows, parse_slots
from impressa.plans.inputs import CURRENT_HOUR, prepared
from impressa.session import fresh_folder
from impressa.sources.tables import hourly_forecasts, published_plans, slot_forecasts
from impressa.sources.writers import write_report

log = logging.getLogger(__name__)

AUDIT_RUN = 1773652200          # the 09:10 UTC planning run of 2026-03-16
PLAN_YEAR = 2026


class PlanValidationFailed(RuntimeError):
    """Raised after the report is written when any check failed."""


def run_plan(plans: DataFrame, run_epoch: int) -> DataFrame:
    """The rows one run published (``slice_id`` ends with ``_<run epoch>``)."""
    return plans.where(F.col("slice_id").endswith(f"_{run_epoch}"))


def validation_scope(slots: DataFrame, plans: DataFrame, current_hour: int, run_epoch: int):
    """Real-zone input rows whose slot has not ended, and real-zone plan rows of the run."""
    inp = parse_slots(slots).where((F.col("zone_id") > 0) & (F.col("hour_last") >= current_hour))
    plan = run_plan(plans, run_epoch).where(F.col("zone_id") > 0)
    return inp, plan


def missing_campaigns(inp: DataFrame, plan: DataFrame) -> DataFrame:
    return inp.select("campaign_id").distinct().join(plan.select("campaign_id"), "campaign_id", "left_anti")


def missing_zones(inp: DataFrame, plan: DataFrame) -> DataFrame:
    return inp.select("zone_id").distinct().join(plan.select("zone_id"), "zone_id", "left_anti")


def unit_overruns(inp: DataFrame, plan: DataFrame, limit: float = 1.1) -> DataFrame:
    """Planned campaigns whose plan plus lifetime delivery exceeds ``limit`` times the units."""
    planned = plan.groupBy("campaign_id").agg(F.sum("buy_at_most").cast("bigint").alias("planned"))
    given = inp.groupBy("campaign_id").agg(F.max("lifetime_impressions").alias("lt"), F.min("units").alias("un"))
    out = (planned.join(given, "campaign_id", "left")
           .select("campaign_id", "planned", F.coalesce(F.col("lt"), F.lit(0)).cast("bigint").alias("lifetime_impressions"),
                   F.coalesce(F.col("un"), F.lit(0)).cast("bigint").alias("units")))
    return out.where((F.col("planned") + F.col("lifetime_impressions")).cast("double")
                     > F.lit(limit) * F.col("units").cast("double"))


def time_outliers(plan: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    bad = outside_year(F.col("start_time"), year) | outside_year(F.col("end_time"), year)
    return plan.where(bad).select("slice_id", "start_time", "end_time")


def zero_fill(plan: DataFrame) -> DataFrame:
    per = plan.groupBy("zone_id").agg(F.sum("buy_at_most").cast("bigint").alias("planned"),
                                      F.sum("forecast").cast("bigint").alias("forecast"))
    return per.where((F.col("forecast") > 0) & (F.col("planned") == 0))


def hour_covered(plan: DataFrame, current_hour: int) -> DataFrame:
    """One row: whether some plan row's UTC hour window holds the current hour."""
    start_h = utc_hour(F.col("start_time"))
    end_h = utc_hour(F.col("end_time"))
    return plan.agg(F.coalesce(F.bool_or((start_h <= current_hour) & (F.lit(current_hour) <= end_h)),
                               F.lit(False)).alias("covered"))


def validation_report(inp: DataFrame, plan: DataFrame, current_hour: int, year: int = PLAN_YEAR) -> DataFrame:
    """Seven ``(check, result)`` rows in a fixed order, each computed with Spark."""
    def verdict(name: str, order: int, bad: DataFrame, level: str) -> DataFrame:
        return bad.agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(order).alias("_order"), F.lit(name).alias("check"),
            F.when(F.col("_n") > 0, F.lit(level)).otherwise(F.lit("Passed")).alias("result"))

    checks = [
        verdict("campaign_presence", 1, missing_campaigns(inp, plan), "Warning"),
        verdict("campaign_unit_limit", 2, unit_overruns(inp, plan), "Failed"),
        verdict("time", 3, time_outliers(plan, year), "Failed"),
        verdict("zone_fill", 4, zero_fill(plan), "Warning"),
        verdict("zone_presence", 5, missing_zones(inp, plan), "Warning"),
        plan.agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(6).alias("_order"), F.lit("empty").alias("check"),
            F.when(F.col("_n") == 0, F.lit("Failed")).otherwise(F.lit("Passed")).alias("result")),
        hour_covered(plan, current_hour).select(
            F.lit(7).alias("_order"), F.lit("current_hour").alias("check"),
            F.when(F.col("covered"), F.lit("Passed")).otherwise(F.lit("Failed")).alias("result")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.orderBy("_order").select("check", "result")


def _scope(spark: SparkSession, data_dir: str, current_hour: int, run_epoch: int):
    return validation_scope(slot_forecasts(spark, data_dir), published_plans(spark, data_dir), current_hour,
                            run_epoch)


def plan_validation_report(spark: SparkSession, data_dir: str, output_path: str | None = None,
                           current_hour: int = CURRENT_HOUR, run_epoch: int = AUDIT_RUN, year: int = PLAN_YEAR,
                           raise_on_failure: bool = False) -> DataFrame:
    """Audit job: write the seven verdicts as TSV, then fail if any check failed.

    The job's outcome is the report; with ``raise_on_failure`` a ``Failed``
    verdict raises :class:`PlanValidationFailed` after the report is written,
    which is how a scheduler sees the job fail.
    """
    folder = output_path or fresh_folder(spark, "plan_validation_report")
    inp, plan = _scope(spark, data_dir, current_hour, run_epoch)
    path = write_report(validation_report(inp, plan, current_hour, year), folder)
    report = spark.read.option("header", True).option("sep", "\t").schema("check string, result string").csv(path)
    failed = [r["check"] for r in report.where(F.col("result") == "Failed").collect()]
    if failed:
        log.error("plan validation failed: %s", ", ".join(failed))
        if raise_on_failure:
            raise PlanValidationFailed(", ".join(failed))
    return report


def missing_plan_campaigns(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR,
                           run_epoch: int = AUDIT_RUN) -> DataFrame:
    """Campaigns with supply ahead in the input but no row in the plan."""
    return missing_campaigns(*_scope(spark, data_dir, current_hour, run_epoch))


def missing_plan_zones(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR,
                       run_epoch: int = AUDIT_RUN) -> DataFrame:
    """Zones with supply ahead that the plan never buys in."""
    return missing_zones(*_scope(spark, data_dir, current_hour, run_epoch))


def campaign_unit_overruns(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR,
                           run_epoch: int = AUDIT_RUN) -> DataFrame:
    """Planned campaigns that would exceed 110% of their ordered units."""
    return unit_overruns(*_scope(spark, data_dir, current_hour, run_epoch))


def plan_time_outliers(spark: SparkSession, data_dir: str, run_epoch: int = AUDIT_RUN,
                       year: int = PLAN_YEAR) -> DataFrame:
    """Plan rows whose start or end time lies outside the plan's year."""
    plan = run_plan(published_plans(spark, data_dir), run_epoch).where(F.col("zone_id") > 0)
    return time_outliers(plan, year)


def zero_fill_zones(spark: SparkSession, data_dir: str, run_epoch: int = AUDIT_RUN) -> DataFrame:
    """Zones the plan lists but buys nothing in although they have forecast supply."""
    plan = run_plan(published_plans(spark, data_dir), run_epoch).where(F.col("zone_id") > 0)
    return zero_fill(plan)


def _bought_plan(spark: SparkSession, data_dir: str, run_epoch: int) -> DataFrame:
    return run_plan(published_plans(spark, data_dir), run_epoch).where(F.col("buy_at_most") > 0)


def campaign_plan_coverage(spark: SparkSession, data_dir: str, run_epoch: int = AUDIT_RUN) -> DataFrame:
    """Per campaign, how much of today's remaining budget the plan covers."""
    rollup = campaign_rollup(kept_daily_rows(hourly_forecasts(spark, data_dir))).select("campaign_id", "remaining")
    plan = _bought_plan(spark, data_dir, run_epoch)
    per = plan.groupBy("campaign_id").agg(
        F.sum(F.when(F.col("zone_id") > 0, F.col("buy_at_most")).otherwise(0)).cast("bigint").alias("r"),
        F.sum(F.when(F.col("zone_id") == -1, F.col("buy_at_most")).otherwise(0)).cast("bigint").alias("d"))
    out = rollup.join(per, "campaign_id", "left").select(
        "campaign_id", "remaining", F.coalesce(F.col("r"), F.lit(0)).alias("planned_regular"),
        F.coalesce(F.col("d"), F.lit(0)).alias("planned_default"))
    return out.withColumn("coverage", F.when(F.col("remaining") != 0,
                                             (F.col("planned_regular") + F.col("planned_default"))
                                             / F.col("remaining")))


def unsold_cell_supply(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR,
                       run_epoch: int = AUDIT_RUN) -> DataFrame:
    """Per cell, supply the plan leaves unsold or oversells."""
    cells = L.cell_supply_caps(prepared(spark, data_dir, current_hour)).select(*L.CELL_KEY, "cap")
    plan = (_bought_plan(spark, data_dir, run_epoch).where(F.col("zone_id") > 0)
            .withColumn("features", F.concat_ws("|", F.col("country"), F.col("region")))
            .groupBy(*L.CELL_KEY).agg(F.sum("buy_at_most").cast("bigint").alias("p")))
    out = cells.join(plan, L.CELL_KEY, "left").withColumn("planned", F.coalesce(F.col("p"), F.lit(0)))
    return out.select(*L.CELL_KEY, "cap", "planned",
                      F.greatest(F.lit(0), F.col("cap") - F.col("planned")).alias("unsold"),
                      F.greatest(F.lit(0), F.col("planned") - F.col("cap")).alias("oversold"))


def plan_goal_shortfalls(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR,
                         run_epoch: int = AUDIT_RUN) -> DataFrame:
    """Each fill floor and pacing target, what the plan buys towards it and the cost of the gap."""
    prep = prepared(spark, data_dir, current_hour)
    weights = L.penalty_weights(prep)
    floors = L.zone_hour_fill_floors(L.zone_hour_supply_caps(prep), weights)
    rollup = campaign_rollup(kept_daily_rows(hourly_forecasts(spark, data_dir)))
    pacing = L.campaign_pacing_targets(L.campaign_budget_caps(L.allocation_candidates(prep)), rollup, weights)
    plan = _bought_plan(spark, data_dir, run_epoch).where(F.col("zone_id") > 0)
    by_zh = plan.groupBy("zone_id", "hour").agg(F.sum("buy_at_most").alias("p"))
    by_c = plan.groupBy("campaign_id").agg(F.sum("buy_at_most").alias("p"))
    fill = floors.join(by_zh, ["zone_id", "hour"], "left").select(
        F.lit("fill").alias("kind"), "zone_id", "hour", F.lit(None).cast("bigint").alias("campaign_id"),
        F.col("floor_target").alias("target"), F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("planned"),
        F.col("penalty").cast("double").alias("penalty"))
    pace = pacing.join(by_c, "campaign_id", "left").select(
        F.lit("pacing").alias("kind"), F.lit(None).cast("bigint").alias("zone_id"),
        F.lit(None).cast("int").alias("hour"), "campaign_id", "target",
        F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("planned"), F.col("penalty").cast("double").alias("penalty"))
    out = fill.unionByName(pace).withColumn("shortfall", F.greatest(F.lit(0), F.col("target") - F.col("planned")))
    return out.select("kind", "zone_id", "hour", "campaign_id", "target", "planned", "shortfall",
                      (F.col("shortfall") * F.col("penalty")).alias("cost"))


def plan_kpi_attainment(spark: SparkSession, data_dir: str, run_epoch: int = AUDIT_RUN) -> DataFrame:
    """How well the plan meets each KPI campaign's goal."""
    plan = _bought_plan(spark, data_dir, run_epoch).where(F.col("kpi_type").isin("CTR", "Interaction"))
    s = F.when(F.col("kpi_type") == "Interaction", F.col("kpi_score") * F.lit(0.01)).otherwise(F.col("kpi_score"))
    per = plan.groupBy("campaign_id").agg(
        F.max("kpi_type").alias("kpi_type"), F.sum("buy_at_most").cast("bigint").alias("planned"),
        F.sum(F.when(F.col("kpi_score").isNotNull(), s * F.col("buy_at_most"))).alias("_num"),
        F.sum(F.when(F.col("kpi_score").isNotNull(), F.col("buy_at_most"))).alias("_den"))
    goals = hourly_forecasts(spark, data_dir).groupBy("campaign_id").agg(F.max("kpi_goal").alias("kpi_goal"))
    out = per.join(goals, "campaign_id", "left").withColumn(
        "rate", F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")))
    return out.select("campaign_id", "kpi_type", "planned", "rate", "kpi_goal",
                      F.when((F.col("kpi_goal").isNotNull()) & (F.col("kpi_goal") != 0),
                             F.col("rate") / F.col("kpi_goal")).alias("attainment"))


# Reference SQL (DuckDB, over views named as the tables) for the audits of the 09:10 run at hour 9.
AUDIT_SCOPE_CTE = r"""
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(hour, '\s*([0-9]+)\s*(,\s*([0-9]+)\s*)?')
                 THEN CAST(coalesce(nullif(regexp_extract(hour, ',\s*([0-9]+)', 1), ''),
                                    regexp_extract(hour, '^\s*([0-9]+)', 1)) AS INTEGER) END AS hour_last
  FROM slot_forecasts),
inp AS (SELECT * FROM parsed WHERE zone_id > 0 AND hour_last >= 9),
plan AS (SELECT * FROM published_plans WHERE ends_with(slice_id, '_1773652200') AND zone_id > 0),
missing_c AS (SELECT DISTINCT campaign_id FROM inp WHERE campaign_id NOT IN (SELECT campaign_id FROM plan)),
missing_z AS (SELECT DISTINCT zone_id FROM inp WHERE zone_id NOT IN (SELECT zone_id FROM plan)),
overruns AS (
  SELECT p.campaign_id, p.planned, coalesce(g.lt, 0) AS lifetime_impressions, coalesce(g.un, 0) AS units
  FROM (SELECT campaign_id, sum(buy_at_most) AS planned FROM plan GROUP BY campaign_id) p
  LEFT JOIN (SELECT campaign_id, max(lifetime_impressions) AS lt, min(units) AS un FROM inp GROUP BY campaign_id) g
  USING (campaign_id)
  WHERE (p.planned + coalesce(g.lt, 0))::DOUBLE > 1.1::DOUBLE * coalesce(g.un, 0)),
outliers AS (
  SELECT slice_id, start_time, end_time FROM plan
  WHERE year(make_timestamp(start_time * 1000000)) <> 2026 OR year(make_timestamp(end_time * 1000000)) <> 2026),
zero_fill AS (
  SELECT zone_id, sum(buy_at_most) AS planned, sum(forecast) AS forecast FROM plan GROUP BY zone_id
  HAVING sum(forecast) > 0 AND sum(buy_at_most) = 0)
"""

MISSING_PLAN_CAMPAIGNS_SQL = AUDIT_SCOPE_CTE + "SELECT * FROM missing_c"

MISSING_PLAN_ZONES_SQL = AUDIT_SCOPE_CTE + "SELECT * FROM missing_z"

CAMPAIGN_UNIT_OVERRUNS_SQL = AUDIT_SCOPE_CTE + "SELECT * FROM overruns"

PLAN_TIME_OUTLIERS_SQL = AUDIT_SCOPE_CTE + "SELECT * FROM outliers"

ZERO_FILL_ZONES_SQL = AUDIT_SCOPE_CTE + "SELECT * FROM zero_fill"

PLAN_VALIDATION_REPORT_SQL = AUDIT_SCOPE_CTE + """
SELECT * FROM (VALUES
  ('campaign_presence', CASE WHEN (SELECT count(*) FROM missing_c) > 0 THEN 'Warning' ELSE 'Passed' END),
  ('campaign_unit_limit', CASE WHEN (SELECT count(*) FROM overruns) > 0 THEN 'Failed' ELSE 'Passed' END),
  ('time', CASE WHEN (SELECT count(*) FROM outliers) > 0 THEN 'Failed' ELSE 'Passed' END),
  ('zone_fill', CASE WHEN (SELECT count(*) FROM zero_fill) > 0 THEN 'Warning' ELSE 'Passed' END),
  ('zone_presence', CASE WHEN (SELECT count(*) FROM missing_z) > 0 THEN 'Warning' ELSE 'Passed' END),
  ('empty', CASE WHEN (SELECT count(*) FROM plan) = 0 THEN 'Failed' ELSE 'Passed' END),
  ('current_hour', CASE WHEN (SELECT count(*) FROM plan
                              WHERE hour(make_timestamp(start_time * 1000000)) <= 9
                                AND 9 <= hour(make_timestamp(end_time * 1000000))) > 0
                        THEN 'Passed' ELSE 'Failed' END)
) AS t("check", result)"""

PLAN_KPI_ATTAINMENT_SQL = """
WITH plan AS (SELECT * FROM published_plans WHERE ends_with(slice_id, '_1773652200') AND buy_at_most > 0
              AND kpi_type IN ('CTR', 'Interaction')),
per AS (SELECT campaign_id, max(kpi_type) AS kpi_type, sum(buy_at_most) AS planned,
               sum(CASE WHEN kpi_score IS NOT NULL THEN
                   (CASE WHEN kpi_type = 'Interaction' THEN kpi_score * 0.01::DOUBLE ELSE kpi_score END) * buy_at_most
                   END) AS num,
               sum(CASE WHEN kpi_score IS NOT NULL THEN buy_at_most END) AS den
        FROM plan GROUP BY campaign_id),
goals AS (SELECT campaign_id, max(kpi_goal) AS kpi_goal FROM hourly_forecasts GROUP BY campaign_id)
SELECT p.campaign_id, p.kpi_type, p.planned, CASE WHEN p.den > 0 THEN p.num / p.den END AS rate, g.kpi_goal,
       CASE WHEN g.kpi_goal IS NOT NULL AND g.kpi_goal <> 0 AND p.den > 0 THEN (p.num / p.den) / g.kpi_goal
       END AS attainment
FROM per p LEFT JOIN goals g USING (campaign_id)"""


def published_plan_regret(spark: SparkSession, data_dir: str, current_hour: int = CURRENT_HOUR,
                          run_epoch: int = AUDIT_RUN, state_path: str | None = None,
                          max_rounds: int | None = None) -> DataFrame:
    """Per campaign, what the published run buys in real zones against the maximal allocation.

    ``regret`` is the maximal allocation's impressions minus the plan's, so a
    positive value is supply the run left unsold for that campaign; the
    column total equals the maximum minus the plan's total.  Fails if the
    allocation is not proven maximal within ``max_rounds``.
    """
    from impressa.plans.allocation import allocate_candidates
    from impressa.plans.buying import require_optimal
    prep = prepared(spark, data_dir, current_hour)
    res = allocate_candidates(spark, prep, state_path or fresh_folder(spark, "published_plan_regret"), max_rounds)
    require_optimal(res)
    best = res.edges.groupBy("campaign_id").agg(F.sum("flow").cast("bigint").alias("maximal"))
    plan = (_bought_plan(spark, data_dir, run_epoch).where((F.col("zone_id") > 0) & (F.col("hour") >= current_hour))
            .groupBy("campaign_id").agg(F.sum("buy_at_most").cast("bigint").alias("published")))
    out = best.join(plan, "campaign_id", "full").select(
        "campaign_id", F.coalesce(F.col("published"), F.lit(0)).alias("published"),
        F.coalesce(F.col("maximal"), F.lit(0)).alias("maximal"))
    return out.withColumn("regret", F.col("maximal") - F.col("published"))


def main(argv: list[str] | None = None) -> int:
    """Command line of the validation job: writes the report, exits 1 on any ``Failed``."""
    import argparse

    from impressa.session import build_session
    p = argparse.ArgumentParser(description="Audit a published plan against its hour-range input.")
    p.add_argument("--input", required=True, help="folder holding slot_forecasts and published_plans")
    p.add_argument("--output", required=True, help="folder for the tab-separated report")
    p.add_argument("--hour", type=int, default=CURRENT_HOUR, help="current UTC hour")
    p.add_argument("--run-epoch", type=int, default=AUDIT_RUN, help="epoch seconds of the audited run")
    p.add_argument("--year", type=int, default=PLAN_YEAR, help="plan year")
    a = p.parse_args(argv)
    spark = build_session("plan_validation_report")
    try:
        plan_validation_report(spark, a.input, a.output, a.hour, a.run_epoch, a.year, raise_on_failure=True)
    except PlanValidationFailed:
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
