"""Reports whose memory must not grow with the number of campaigns or with text keys."""

from __future__ import annotations

from impressa.operators import limits as L
from impressa.plans.quality import approx_campaign_cell_counts
from impressa.sources.tables import HOURLY_FORECASTS


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().sparkPlan().toString()


def forecasts(spark, folder, rows) -> str:
    fixed = {"banner_id": 1, "region": "CA", "forecast": 10, "needed_daily_quota": 100, "skip_daily_goal": False}
    spark.createDataFrame([tuple({**fixed, **row}.get(f.name) for f in HOURLY_FORECASTS.fields) for row in rows],
                          HOURLY_FORECASTS).write.parquet(f"{folder}/hourly_forecasts.parquet")
    return str(folder)


def test_campaigns_with_few_cells_are_counted_exactly(spark, tmp_path):
    """Their sketches hold the cells themselves, so they are both small and exact."""
    rows = [{"campaign_id": c, "zone_id": z, "hour": z % 24, "country": "US"} for c in range(1, 6) for z in range(1, 150 * c + 1)]
    found = approx_campaign_cell_counts(spark, forecasts(spark, tmp_path, rows * 2))
    assert {tuple(r) for r in found.collect()} == {(c, 150.0 * c) for c in range(1, 6)}


def test_feasibility_goes_by_the_greatest_type_of_a_candidate(spark):
    def row(campaign, zone, kpi_type, score, goal=0.3):
        return zone, 9, "US|CA", 1, campaign, kpi_type, score, goal, 10, "regular"

    rows = [row(1, 1, "CTR", 0.1), row(1, 2, "Pacing", 0.4), row(2, 1, "CTR", 0.5), row(2, 1, "Pacing", 0.1),
            row(3, 1, "CTR", 0.1), row(3, 1, "Interaction", 0.2), row(4, 1, "CTR", 0.5), row(4, 1, "Double", 0.5)]
    prepared = spark.createDataFrame(rows, "zone_id bigint, hour int, features string, banner_id bigint, campaign_id bigint, "
                                           "kpi_type string, kpi_score double, kpi_goal double, remaining bigint, route string")
    found = L.kpi_goal_feasibility(prepared)
    assert {(r.campaign_id, r.kpi_type, r.best_score, round(r.mean_score, 9), r.feasible) for r in found.collect()} == {
        (1, "Pacing", 0.4, 0.25, True), (3, "Interaction", 0.2, 0.2, False)}
    # Rows are not sorted by candidate: only the few types of each campaign are compared as text.
    assert not [line for line in plan(found).splitlines() if "SortAggregate" in line and "features" in line]
