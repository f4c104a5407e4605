"""Sinks round-trip; ingestion quarantines bad rows; the resend merge is idempotent."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from impressa.sources import ingest
from impressa.sources.tables import HOURLY_FORECASTS, hourly_forecasts


def test_ingest_quarantines_bad_rows(spark):
    d = tempfile.mkdtemp(prefix="ingest-")
    good = hourly_forecasts(spark, data_dir("sf0.001")).limit(20)
    # Deliberately broken rows, made up for the test.
    bad = (good.limit(3).withColumn("hour", F.lit(25))
           .unionByName(good.limit(2).withColumn("forecast", F.lit(-4).cast("long")))
           .unionByName(good.limit(1).withColumn("kpi_score", F.lit(1.5))))
    good.unionByName(bad).write.parquet(os.path.join(d, "hourly_forecasts.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-out-"), "o")
    accepted = ingest.ingest_hourly_forecasts(spark, d, out)
    from impressa.session import latest_attempt
    quarantine = spark.read.parquet(latest_attempt(spark, os.path.join(out, "quarantine")))
    assert accepted.count() == 20 and quarantine.count() == 6
    assert set(r["reason"] for r in quarantine.select("reason").distinct().collect()) == {
        "hour outside 0 to 23", "negative forecast", "kpi_score outside 0 to 1"}
    slices = latest_attempt(spark, os.path.join(out, "slices"))
    assert any(n.startswith("hour=") for n in os.listdir(slices))


def test_wrong_layout_fails_loudly(spark):
    d = tempfile.mkdtemp(prefix="layout-")
    hourly_forecasts(spark, data_dir("sf0.001")).drop("units").write.parquet(os.path.join(d, "hourly_forecasts.parquet"))
    try:
        ingest.ingest_hourly_forecasts(spark, d)
    except ValueError as e:
        assert "units" in str(e)
    else:
        raise AssertionError("a missing column must fail the job")


def test_resend_merge_is_idempotent_and_batch_independent(spark):
    rows = hourly_forecasts(spark, data_dir("sf0.001"))
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    once = ingest.merge_resends(spark, rows, table)
    twice = ingest.merge_resends(spark, rows, table)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    split = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    ingest.merge_resends(spark, rows.where(F.col("hour") < 12), split)
    both = ingest.merge_resends(spark, rows.where(F.col("hour") >= 12), split)
    assert both.exceptAll(once).count() == 0 and once.exceptAll(both).count() == 0
    assert [f.name for f in once.schema.fields] == [f.name for f in HOURLY_FORECASTS.fields]


def test_a_merge_rewrites_only_the_partitions_it_touches(spark):
    from impressa.sources.keyed_table import KeyedTable
    rows = hourly_forecasts(spark, data_dir("sf0.001"))
    table = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")
    ingest.merge_resends(spark, rows, table)
    keyed = KeyedTable(spark, table)
    before = {(r["part_hour"], r["part_bucket"]): r["version"] for r in keyed._manifest().collect()}
    ingest.merge_resends(spark, rows.where(F.col("hour") == 5), table)
    after = {(r["part_hour"], r["part_bucket"]): r["version"] for r in keyed._manifest().collect()}
    assert before.keys() == after.keys()
    changed = {k for k in after if after[k] != before[k]}
    assert changed and all(h == 5 for h, _ in changed)


def test_an_unreadable_file_fails_the_ingest(spark):
    d = tempfile.mkdtemp(prefix="corrupt-")
    hourly_forecasts(spark, data_dir("sf0.001")).limit(10).coalesce(1).write.parquet(os.path.join(d, "good"))
    folder = os.path.join(d, "good")
    # A made-up broken file among the good ones.
    with open(os.path.join(folder, "part-99999-broken.parquet"), "wb") as f:
        f.write(b"PAR1 this is not a parquet file PAR1")
    try:
        ingest.ingest_hourly(spark, folder, os.path.join(d, "out")).count()
    except Exception as e:
        assert "parquet" in str(e).lower() or "corrupt" in str(e).lower() or "footer" in str(e).lower()
    else:
        raise AssertionError("an unreadable file must fail the job")
