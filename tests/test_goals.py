"""The goal-aware allocation against every possible allocation of small problems made up for the test."""

from __future__ import annotations

import random
from itertools import product

from impressa.operators import limits as L
from impressa.plans.goals import allocate_with_floors, goal_costs

KEY = "zone_id bigint, hour int, features string, banner_id bigint, campaign_id bigint"


def worth(flows, edges, floors, penalty):
    sold = {}
    for flow, (_, cell, _) in zip(flows, edges):
        sold[cell[:2]] = sold.get(cell[:2], 0) + flow
    return sum(flows) - penalty * sum(max(0, floor - sold.get(place, 0)) for place, floor in floors.items())


def best(budgets, cells, edges, floors, penalty):
    """The largest worth of all allocations that keep every cap."""
    def kept(flows):
        return (all(sum(f for f, e in zip(flows, edges) if e[0] == c) <= cap for c, cap in budgets.items())
                and all(sum(f for f, e in zip(flows, edges) if e[1] == s) <= cap for s, cap in cells.items()))
    return max(worth(flows, edges, floors, penalty) for flows in product(*[range(e[2] + 1) for e in edges]) if kept(flows))


def test_no_allocation_is_worth_more(spark, tmp_path):
    rnd = random.Random(3)
    # Zones 10 * k and 10 * k + 1 are a problem of their own, so one run solves all of them.
    tables, problems = ([], [], [], []), []
    for k in range(30):
        budgets = {10 * k + c: rnd.randrange(5) for c in range(2)}
        cells = {(10 * k + z, 9, f): rnd.randrange(4) for z in range(2) for f in "ab"}
        edges = [(c, s, rnd.randrange(1, 4)) for c in budgets for s in cells if rnd.random() < 0.7][:6]
        floors = {(10 * k + z, 9): rnd.randrange(1, 4) for z in range(2)}
        problems.append((budgets, cells, edges, floors))
        tables[0].extend((*s, 0, c, bound) for c, s, bound in edges)
        tables[1].extend(budgets.items())
        tables[2].extend((*s, cap) for s, cap in cells.items())
        tables[3].extend((*place, floor, 2.5) for place, floor in floors.items())
    schemas = (f"{KEY}, bound bigint", "campaign_id bigint, cap bigint", "zone_id bigint, hour int, features string, cap bigint",
               "zone_id bigint, hour int, floor_target bigint, penalty double")
    frames = [spark.createDataFrame(rows, schema) for rows, schema in zip(tables, schemas)]
    result = allocate_with_floors(spark, *frames, str(tmp_path))
    assert result.optimal
    found = {(r.campaign_id, (r.zone_id, r.hour, r.features)): r.flow for r in result.edges.collect()}
    for budgets, cells, edges, floors in problems:
        flows = [found[c, s] for c, s, _ in edges]
        assert worth(flows, edges, floors, 2.5) == best(budgets, cells, edges, floors, 2.5)


def test_costs_of_missed_goals(spark):
    """Ten impressions at a rate of 0.01 and ten at 0.04, against a goal of 0.03."""
    key = [(1, 9, "a", 5, 7), (2, 9, "a", 5, 7)]
    allocation = spark.createDataFrame([(*k, 10) for k in key], f"{KEY}, buy_at_most bigint")
    inputs = spark.createDataFrame([(*key[0], True, 0.01), (*key[1], True, 0.04)], f"{KEY}, is_kpi boolean, kpi_score double")
    floors = spark.createDataFrame([(1, 9, 14, 2.0), (3, 9, 5, 2.0)], "zone_id bigint, hour int, floor_target bigint, penalty double")
    pacing = spark.createDataFrame([(7, 25, 3.0)], "campaign_id bigint, target bigint, penalty double")
    tiers = spark.createDataFrame([(7, t, 0.01 * t, 100) for t in (1, 2, 3)],
                                  "campaign_id bigint, tier int, threshold double, penalty bigint")
    found = {(r.goal, r.zone_id, r.tier): round(r.cost, 6) for r in goal_costs(allocation, floors, pacing, tiers, inputs).collect()}
    assert found == {("fill floor", 1, None): 8.0, ("fill floor", 3, None): 10.0, ("pacing", None, None): 15.0,
                     ("KPI tier", None, 1): 0.0, ("KPI tier", None, 2): 0.0, ("KPI tier", None, 3): 10.0}
    assert L.CANDIDATE_KEY == [c.split()[0] for c in KEY.split(", ")]


def test_cells_that_nobody_can_fill_are_not_searched_one_by_one(spark, tmp_path):
    """Fifty cells with ample supply are one edge of their campaign in the search for the largest total."""
    edges = [(z, 9, "a", 0, 7, 3) for z in range(50)]
    result = allocate_with_floors(
        spark, spark.createDataFrame(edges, f"{KEY}, bound bigint"), spark.createDataFrame([(7, 20)], "campaign_id bigint, cap bigint"),
        spark.createDataFrame([(z, 9, "a", 10) for z in range(50)], "zone_id bigint, hour int, features string, cap bigint"),
        spark.createDataFrame([(4, 9, 2, 1.0)], "zone_id bigint, hour int, floor_target bigint, penalty double"), str(tmp_path))
    assert spark.read.parquet(f"{result.state_path}/edges").count() == 1
    flows = {r.zone_id: r.flow for r in result.edges.collect()}
    assert (len(flows), sum(flows.values()), max(flows.values())) == (50, 20, 3)
    assert flows[4] >= 2
