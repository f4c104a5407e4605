"""The distributed max-flow allocator: exact optimum, caps, certificate and resume."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from conftest import data_dir
from impressa.plans.audit import published_plan_regret


def tiny_problems(count: int, seed: int = 11):
    """Random small problems with odd cases: zero caps, zero bounds, parallel edges, isolated nodes."""
    rng = random.Random(seed)
    problems = []
    for pid in range(count):
        camps = {c: rng.choice([0, 1, 2, 3, 5, 8]) for c in range(rng.randint(1, 3))}
        cells = {s: rng.choice([0, 1, 2, 4, 6]) for s in range(rng.randint(1, 3))}
        edges = []
        for c in camps:
            for s in cells:
                for _ in range(rng.choice([0, 1, 1, 2])):
                    edges.append((c, s, rng.choice([0, 1, 3, 9])))
        edges = edges[:5]
        problems.append((pid, camps, cells, edges))
    return problems


def worked_example(spark):
    """Ten slices at hour 10 with hand-derived outcomes (made up for the test)."""
    base = dict(domain=None, limitation="-1", priority="normal", experiment_precentage="0", weight=1.0,
                units=5000, lifetime_metric_numerator=0, today_metric_numerator=0, is_programmatic=False,
                skip_daily_goal=False, received_at=None)
    rows = [
        (10, 1, "US", "NY", 100, 0.02, 11, 1, 500, 20, 150, "CTR", 0.015),
        (10, 2, "US", "TX", 100, 0.01, 12, 1, 300, 30, 150, "CTR", 0.015),
        (10, 1, "US", "NY", 100, 0.005, 21, 2, 0, 0, 120, "Interaction", 0.004),
        (9, 1, "US", "NY", 80, 0.02, 11, 1, 500, 20, 150, "CTR", 0.015),
        (11, 2, "US", "TX", 0, 0.005, 21, 2, 0, 0, 120, "Interaction", 0.004),
        (0, -1, "-1", "-1", 1, 0.02, 11, 1, 500, 20, 150, "CTR", 0.015),
        (0, -1, "-1", "-1", 1, 0.01, 12, 1, 300, 30, 150, "CTR", 0.015),
        (10, 3, "US", "NY", 50, 0.0, 31, 3, 0, 0, 40, "-1", 0.0),
        (10, 1, "US", "NY", 100, 0.0, 41, 4, 900, 0, 70, "0", 0.0),
        (10, 0, "US", "NY", 60, 0.005, 21, 2, 0, 0, 120, "Interaction", 0.004),
    ]
    from impressa.sources.tables import HOURLY_FORECASTS
    out = []
    for i, (h, z, country, region, fc, score, b, c, life, today, ndq, kt, goal) in enumerate(rows):
        d = dict(base, hour=h, zone_id=z, country=country, region=region, forecast=fc, kpi_score=score,
                 banner_id=b, campaign_id=c, lifetime_impressions=life, today_impressions=today,
                 needed_daily_quota=ndq, kpi_type=kt, kpi_goal=goal)
        if i == 7:
            d["is_programmatic"] = True
        if i == 8:
            d["skip_daily_goal"] = True
        out.append(tuple(d[f.name] for f in HOURLY_FORECASTS.fields))
    return spark.createDataFrame(out, HOURLY_FORECASTS)


def test_no_unproven_allocation_is_reported_as_maximal(spark):
    with pytest.raises(RuntimeError, match="round limit"):
        published_plan_regret(spark, data_dir("sf0.001"), max_rounds=1)
