"""Header files, silent zones and learned scores as input of the current planner; layout of every ingested file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from impressa.plans import  quality
from impressa.sources import ingest
from impressa.sources.tables import hourly_forecasts


def test_silent_zones_leave_the_planning_input(spark):
    rows = hourly_forecasts(spark, data_dir("sf0.001"))
    large = quality.silent_zones(rows, spark.createDataFrame([], "zone_id bigint, requests bigint"), 9)
    gone = {r.zone_id for r in large.collect()}
    asked = spark.createDataFrame([(min(gone), 5)], "zone_id bigint, requests bigint")
    left = quality.drop_silent_zones(rows, asked, 9)
    assert left.columns == rows.columns and len(gone) > 1
    assert left.count() == rows.filter(~F.col("zone_id").isin(sorted(gone - {min(gone)}))).count()
    assert quality.drop_silent_zones(rows, asked, 7).count() == rows.count()


def test_every_ingested_file_must_have_the_declared_columns(spark, tmp_path):
    rows = hourly_forecasts(spark, data_dir("sf0.001")).limit(50)
    path = f"{tmp_path}/hourly_forecasts.parquet"
    rows.coalesce(1).write.parquet(path)
    assert ingest.ingest_hourly_forecasts(spark, str(tmp_path), f"{tmp_path}/out").count() == 50
    # One more file, deliberately without a column.
    rows.drop("units").coalesce(1).write.mode("append").parquet(path)
    for job in (ingest.ingest_hourly_forecasts, ingest.merge_forecast_resends):
        with pytest.raises(ValueError, match="units"):
            job(spark, str(tmp_path))
