"""Streaming jobs: the final result does not depend on batching, order or restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from conftest import assert_same_rows, data_dir, duck
from impressa.plans import inputs
from impressa.streaming import jobs


def split_table(table: str, parts: int, seed: int = 3) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` shuffled files of a new folder; returns the folder and file paths."""
    src = pq.read_table(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    import random
    order = list(range(src.num_rows))
    random.Random(seed).shuffle(order)
    folder = tempfile.mkdtemp(prefix="stream-in-")
    step = (len(order) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = src.take(order[i * step:(i + 1) * step])
        paths.append(os.path.join(folder, f"{table}_{i:02d}.parquet"))
        pq.write_table(chunk, paths[-1])
    return folder, paths


def test_ingest_is_independent_of_batching_and_restarts(spark):
    folder, paths = split_table("hourly_forecasts", 4)
    staged = tempfile.mkdtemp(prefix="stream-stage-")
    # Land two files, run, then land the rest and run again on the same checkpoint.
    for p in paths[:2]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    out = os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "ingest")
    jobs.stream_forecast_ingest(spark, staged, out, max_files=1)
    for p in paths[2:]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    result = jobs.stream_forecast_ingest(spark, staged, out, max_files=1)
    assert_same_rows(result, duck(data_dir("sf0.001")), jobs.STREAM_FORECAST_INGEST_SQL)


def test_boards_match_the_batch_results(spark):
    folder, _ = split_table("hourly_forecasts", 5)
    d = duck(data_dir("sf0.001"))
    supply = jobs.stream_zone_hour_supply(spark, folder, max_files=2)
    assert_same_rows(supply, d, jobs.STREAM_ZONE_HOUR_SUPPLY_SQL)
    rollup = jobs.stream_campaign_rollup(spark, folder, max_files=2)
    assert_same_rows(rollup, d, inputs.CAMPAIGN_BUDGET_ROLLUP_SQL)


def test_plan_audit_over_split_plans(spark):
    folder, _ = split_table("published_plans", 3)
    out = os.path.join(tempfile.mkdtemp(prefix="audit-"), "a")
    board = jobs.stream_plan_audit(spark, folder, out, max_files=1)
    assert_same_rows(board, duck(data_dir("sf0.001")), jobs.STREAM_PLAN_AUDIT_SQL)
    closed = jobs.read_batches(spark, os.path.join(out, "closed"), jobs.AUDIT_SCHEMA)
    assert closed.count() == closed.select("run_epoch").distinct().count()


def test_supply_board_survives_a_restart_without_double_counting(spark):
    _, paths = split_table("hourly_forecasts", 4, seed=9)
    staged = tempfile.mkdtemp(prefix="board-stage-")
    for p in paths[:1]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    out = os.path.join(tempfile.mkdtemp(prefix="board-out-"), "b")
    jobs.stream_zone_hour_supply(spark, staged, out, max_files=1)
    # Land the remaining files, then restart on the same checkpoint.
    for p in paths[1:]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    board = jobs.stream_zone_hour_supply(spark, staged, out, max_files=2)
    assert_same_rows(board, duck(data_dir("sf0.001")), jobs.STREAM_ZONE_HOUR_SUPPLY_SQL)
    again = jobs.stream_zone_hour_supply(spark, staged, out)
    assert again.exceptAll(board).count() == 0 and board.exceptAll(again).count() == 0
