"""Delimited tables keep text as it is, and streams read tables stored as folders."""

from __future__ import annotations

import os

import pytest
from impressa.streaming.jobs import stream_forecast_ingest
from conftest import data_dir


def test_a_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    table = spark.read.parquet(os.path.join(data_dir("sf0.001"), "hourly_forecasts.parquet"))
    table.repartition(3).write.parquet(f"{tmp_path}/hourly_forecasts.parquet")
    table.limit(5).write.parquet(f"{tmp_path}/hourly_forecasts_old.parquet")
    want = stream_forecast_ingest(spark, data_dir("sf0.001")).count()
    assert want > 0 and stream_forecast_ingest(spark, str(tmp_path)).count() == want
