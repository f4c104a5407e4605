"""Each job against its reference SQL in DuckDB, on the small and the odd data folders."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from impressa.plans import audit, calibration, history, inputs, quality
from impressa.sources import ingest
from impressa.streaming import jobs as streaming

CASES = {
    "prepared_slices": (inputs.prepared_slices, inputs.PREPARED_SLICES_SQL),
    "campaign_budget_rollup": (inputs.campaign_budget_rollup, inputs.CAMPAIGN_BUDGET_ROLLUP_SQL),
    "allocation_candidates": (inputs.allocation_candidates, inputs.ALLOCATION_CANDIDATES_SQL),
    "cell_supply_caps": (inputs.cell_supply_caps, inputs.CELL_SUPPLY_CAPS_SQL),
    "campaign_budget_caps": (inputs.campaign_budget_caps, inputs.CAMPAIGN_BUDGET_CAPS_SQL),
    "zone_hour_supply_caps": (inputs.zone_hour_supply_caps, inputs.ZONE_HOUR_SUPPLY_CAPS_SQL),
    "campaign_hour_caps": (inputs.campaign_hour_caps, inputs.CAMPAIGN_HOUR_CAPS_SQL),
    "penalty_weights": (inputs.penalty_weights, inputs.PENALTY_WEIGHTS_SQL),
    "zone_hour_fill_floors": (inputs.zone_hour_fill_floors, inputs.ZONE_HOUR_FILL_FLOORS_SQL),
    "campaign_pacing_targets": (inputs.campaign_pacing_targets, inputs.CAMPAIGN_PACING_TARGETS_SQL),
    "kpi_goal_inputs": (inputs.kpi_goal_inputs, inputs.KPI_GOAL_INPUTS_SQL),
    "kpi_tier_goals": (inputs.kpi_tier_goals, inputs.KPI_TIER_GOALS_SQL),
    "kpi_goal_feasibility": (inputs.kpi_goal_feasibility, inputs.KPI_GOAL_FEASIBILITY_SQL),
    "default_slice_budgets": (inputs.default_slice_budgets, inputs.DEFAULT_SLICE_BUDGETS_SQL),
    "default_slice_uniqueness": (inputs.default_slice_uniqueness, inputs.DEFAULT_SLICE_UNIQUENESS_SQL),
    "preparation_statistics": (inputs.preparation_statistics, inputs.PREPARATION_STATISTICS_SQL),
    "campaign_cell_reach": (inputs.campaign_cell_reach, inputs.CAMPAIGN_CELL_REACH_SQL),
    "zone_hour_supply_demand": (inputs.zone_hour_supply_demand, inputs.ZONE_HOUR_SUPPLY_DEMAND_SQL),
    "v3_prepared_slices": (inputs.v3_prepared_slices, inputs.V3_PREPARED_SLICES_SQL),
    "group_caps_and_goals": (inputs.group_caps_and_goals, inputs.GROUP_CAPS_AND_GOALS_SQL),
    "zone_fill_floors": (inputs.zone_fill_floors, inputs.ZONE_FILL_FLOORS_SQL),
    "prepared_slot_slices": (inputs.prepared_slot_slices, inputs.PREPARED_SLOT_SLICES_SQL),
    "current_plan_by_slice": (history.current_plan_by_slice, history.CURRENT_PLAN_BY_SLICE_SQL),
    "plan_run_changes": (history.plan_run_changes, history.PLAN_RUN_CHANGES_SQL),
    "slice_batches": (history.slice_batches, history.SLICE_BATCHES_SQL),
    "publish_latest_plan": (history.publish_latest_plan, history.PUBLISH_LATEST_PLAN_SQL),
    "plan_validation_report": (audit.plan_validation_report, audit.PLAN_VALIDATION_REPORT_SQL),
    "missing_plan_campaigns": (audit.missing_plan_campaigns, audit.MISSING_PLAN_CAMPAIGNS_SQL),
    "missing_plan_zones": (audit.missing_plan_zones, audit.MISSING_PLAN_ZONES_SQL),
    "campaign_unit_overruns": (audit.campaign_unit_overruns, audit.CAMPAIGN_UNIT_OVERRUNS_SQL),
    "plan_time_outliers": (audit.plan_time_outliers, audit.PLAN_TIME_OUTLIERS_SQL),
    "zero_fill_zones": (audit.zero_fill_zones, audit.ZERO_FILL_ZONES_SQL),
    "plan_kpi_attainment": (audit.plan_kpi_attainment, audit.PLAN_KPI_ATTAINMENT_SQL),
    "campaign_score_calibration": (calibration.campaign_score_calibration, calibration.CAMPAIGN_SCORE_CALIBRATION_SQL),
    "conflicting_slice_keys": (quality.conflicting_slice_keys, quality.CONFLICTING_SLICE_KEYS_SQL),
    "duplicate_slice_rows": (quality.duplicate_slice_rows, quality.DUPLICATE_SLICE_ROWS_SQL),
    "input_null_profile": (quality.input_null_profile, quality.INPUT_NULL_PROFILE_SQL),
    "late_arrival_profile": (quality.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL),
    "zone_request_reconciliation": (quality.zone_request_reconciliation, quality.ZONE_REQUEST_RECONCILIATION_SQL),
    "silent_zone_filter": (quality.silent_zone_filter, quality.SILENT_ZONE_FILTER_SQL),
    "default_hourly_fan_out": (quality.default_hourly_fan_out, quality.DEFAULT_HOURLY_FAN_OUT_SQL),
    "dynamic_ctr_goals": (quality.dynamic_ctr_goals, quality.DYNAMIC_CTR_GOALS_SQL),
    "kpi_ceiling_goals": (quality.kpi_ceiling_goals, quality.KPI_CEILING_GOALS_SQL),
    "ingest_hourly_forecasts": (ingest.ingest_hourly_forecasts, ingest.INGEST_HOURLY_FORECASTS_SQL),
    "ingest_slot_forecasts": (ingest.ingest_slot_forecasts, ingest.INGEST_SLOT_FORECASTS_SQL),
    "merge_forecast_resends": (ingest.merge_forecast_resends, ingest.MERGE_FORECAST_RESENDS_SQL),
    "stream_forecast_ingest": (streaming.stream_forecast_ingest, streaming.STREAM_FORECAST_INGEST_SQL),
    "stream_zone_hour_supply": (streaming.stream_zone_hour_supply, streaming.STREAM_ZONE_HOUR_SUPPLY_SQL),
    "stream_campaign_rollup": (streaming.stream_campaign_rollup, inputs.CAMPAIGN_BUDGET_ROLLUP_SQL),
    "stream_plan_audit": (streaming.stream_plan_audit, streaming.STREAM_PLAN_AUDIT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)
