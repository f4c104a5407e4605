"""Delivery per planning run and the replay of the planning day, against plain versions of both."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, data_dir, duck
from impressa.plans.delivery import PLAN_DELIVERY_BY_RUN_SQL, delivery_by_run, plan_delivery_by_run
from impressa.plans.quality import PLAN_DAY_START, silent_zones
from impressa.plans.replay import planning_day_replay, slice_versions
from impressa.sources.tables import HOURLY_FORECASTS, PUBLISHED_PLANS, SERVING_LOG


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_matches_reference_sql(spark, folder):
    assert_same_rows(plan_delivery_by_run(spark, data_dir(folder)), duck(data_dir(folder)), PLAN_DELIVERY_BY_RUN_SQL)


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime.fromtimestamp(PLAN_DAY_START + hour * 3600 + minute * 60, dt.timezone.utc)


def test_impressions_count_for_the_run_in_force(spark):
    def plan(run_hour, hour, buy):
        values = {"slice_id": f"1_{PLAN_DAY_START + run_hour * 3600}", "hour": hour, "zone_id": 5, "banner_id": 1,
                  "buy_at_most": buy}
        return tuple(values.get(f.name) for f in PUBLISHED_PLANS.fields)

    plans = spark.createDataFrame([plan(2, 2, 10), plan(2, 6, 99), plan(4, 5, 7), plan(4, 3, 50)], PUBLISHED_PLANS)
    served = [(1, 59, 100), (2, 0, 4), (3, 59, 3), (4, 0, 2), (5, 30, 9), (5, 31, None), (24, 0, 100)]
    log = spark.createDataFrame([(5, at(h, m), None, None, 1, n) for h, m, n in served] + [(5, at(5), None, None, None, 8)],
                                SERVING_LOG)
    got = {tuple(r)[2:] for r in delivery_by_run(plans, log, PLAN_DAY_START).collect()}
    # Run 2 planned 10 in hour 2 and served 4 there, 3 unplanned in hour 3; run 4 served 2 unplanned and 9 of 7.
    assert got == {(10, 7, 4, 3), (7, 11, 7, 4)}


def test_a_resend_replaces_a_slice_from_the_next_run_on(spark):
    def row(received, forecast):
        values = {"hour": 12, "zone_id": 5, "banner_id": 1, "campaign_id": 2, "forecast": forecast, "received_at": received}
        return tuple(values.get(f.name) for f in HOURLY_FORECASTS.fields)

    rows = [row(at(-5), 1), row(at(-1), 2), row(at(3), 3), row(at(3, 30), 4), row(at(23), 5)]
    got = slice_versions(spark.createDataFrame(rows, HOURLY_FORECASTS), PLAN_DAY_START)
    # What arrives as a run starts is known to the next one only; the last row comes too late for any.
    assert {tuple(r) for r in got.select("first_run", "last_run", "forecast").collect()} == {(0, 3, 2), (4, 23, 4)}
