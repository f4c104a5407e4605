"""Validation checks: corrupting a good plan flips the verdict of exactly that check."""

from __future__ import annotations

from pyspark.sql import functions as F

from impressa.plans.audit import missing_campaigns, unit_overruns, validation_report

INPUT = "hour string, zone_id long, campaign_id long, lifetime_impressions long, units long"
PLAN = "slice_id string, zone_id long, campaign_id long, buy_at_most long, forecast long, start_time long, end_time long"
NINE = 1773651600          # 2026-03-16 09:00 UTC


def good(spark):
    # Made-up input and plan rows for the checks.
    inp = spark.createDataFrame([("8,11", 5, 1, 900, 1000)], INPUT).withColumn("hour_last", F.lit(11))
    plan = spark.createDataFrame([("0_1", 5, 1, 200, 300, NINE, NINE + 3599)], PLAN)
    return inp, plan


def verdicts(inp, plan):
    return {r["check"]: r["result"] for r in validation_report(inp, plan, 9).collect()}


def test_good_plan_passes(spark):
    assert set(verdicts(*good(spark)).values()) == {"Passed"}


def test_unit_limit_boundary(spark):
    inp, plan = good(spark)
    assert unit_overruns(inp, plan).count() == 0
    over = plan.withColumn("buy_at_most", F.lit(201))
    assert unit_overruns(inp, over).count() == 1
    assert verdicts(inp, over)["campaign_unit_limit"] == "Failed"


def test_each_corruption_changes_its_verdict(spark):
    inp, plan = good(spark)
    extra = inp.unionByName(spark.createDataFrame([("9,9", 6, 2, 0, 1000)], INPUT).withColumn("hour_last", F.lit(9)))
    v = verdicts(extra, plan)
    assert v["campaign_presence"] == "Warning" and v["zone_presence"] == "Warning"
    assert missing_campaigns(extra, plan).first()["campaign_id"] == 2
    assert verdicts(inp, plan.withColumn("start_time", F.lit(1735689599)))["time"] == "Failed"
    assert verdicts(inp, plan.withColumn("buy_at_most", F.lit(0)))["zone_fill"] == "Warning"
    assert verdicts(inp, plan.where(F.lit(False)))["empty"] == "Failed"
    late = plan.withColumn("start_time", F.lit(NINE + 7200)).withColumn("end_time", F.lit(NINE + 10799))
    assert verdicts(inp, late)["current_hour"] == "Failed"


def test_hours_and_years_do_not_depend_on_the_session_time_zone(spark):
    inp, plan = good(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert set(verdicts(inp, plan).values()) == {"Passed"}
        edge = plan.withColumn("end_time", F.lit(1798761599))
        assert verdicts(inp, edge)["time"] == "Passed"
        assert verdicts(inp, plan.withColumn("end_time", F.lit(1798761600)))["time"] == "Failed"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_validation_job_exits_with_failure_only_on_failed(spark, tmp_path):
    import os
    from conftest import data_dir
    from impressa.plans.audit import main
    code = main(["--input", data_dir("sf0.001"), "--output", str(tmp_path / "report")])
    report = [d for d in os.listdir(tmp_path / "report") if d.startswith("report-")]
    assert len(report) == 1
    rows = spark.read.option("header", True).option("sep", "\t").csv(str(tmp_path / "report" / report[0])).collect()
    failed = any(r["result"] == "Failed" for r in rows)
    assert code == (1 if failed else 0)
