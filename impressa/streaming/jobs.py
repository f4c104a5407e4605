"""Structured Streaming jobs over forecast files and published plans.

Every job reads its table as a file stream, keeps its progress and state in
a checkpoint folder, and writes each micro-batch's output into a new
attempt folder named by the batch id.  Readers take one finished attempt
per batch, so a batch that runs again after a failure never adds its rows
twice and nothing is overwritten: each row lands exactly once.
:func:`run_until_caught_up` processes what has landed and stops; the same
queries run continuously with another trigger.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.operators.prepare import COUNTERS, eligible_daily, fill_missing, supplied
from impressa.functions.budget import remaining_budget
from impressa.functions.epoch import outside_year
from impressa.plans.history import with_run
from impressa.session import attempt_path, finished_attempts, fresh_folder
from impressa.sources.ingest import HOURLY_COLUMNS, hourly_problem
from impressa.sources.tables import HOURLY_FORECASTS, PUBLISHED_PLANS

log = logging.getLogger(__name__)

PLAN_DAY_START = 1773619200     # 2026-03-16 00:00 UTC
PLAN_YEAR = 2026


def file_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the parquet files of one table as they land in ``folder``.

    The table is a file or a folder of part files named ``<table>.parquet``, or
    several of them numbered ``<table>_<number>.parquet``.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,_[0-9]*}}.parquet")


def run_until_caught_up(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                        output_mode: str = "append", name: str | None = None) -> None:
    """Process everything that has landed, batch by batch, then stop.

    A restart with the same checkpoint resumes after the last committed batch.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.foreachBatch(handle).trigger(availableNow=True).start()
    query.awaitTermination()


def late(received_at, hour, day_start: int = PLAN_DAY_START):
    """A real-zone row is late when it landed at or after the start of its hour."""
    return (F.col("zone_id") > 0) & (F.unix_seconds(received_at) >= F.lit(day_start) + hour * 3600)


# -- forecast intake -------------------------------------------------------------------
def stream_forecast_ingest(spark: SparkSession, data_dir: str, output_root: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Validate forecast rows as they land: invalid rows to quarantine, late rows set aside,
    the rest appended to the slice table exactly once.  Returns the slice table."""
    root = output_root or fresh_folder(spark, "stream_forecast_ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", hourly_problem()).withColumn(
            "is_late", late(F.col("received_at"), F.col("hour"))).persist()
        tagged.where(F.col("reason").isNotNull()).drop("is_late").write.parquet(batch_path(root, "quarantine",
                                                                                            batch_id))
        ok = tagged.where(F.col("reason").isNull()).drop("reason")
        ok.where(F.col("is_late")).drop("is_late").write.parquet(batch_path(root, "late", batch_id))
        ok.where(~F.col("is_late")).drop("is_late").write.parquet(batch_path(root, "slices", batch_id))
        tagged.unpersist()

    run_until_caught_up(file_stream(spark, data_dir, "hourly_forecasts", HOURLY_FORECASTS, max_files),
                        f"{root}/_checkpoint", handle)
    return read_batches(spark, f"{root}/slices", HOURLY_FORECASTS).select(*HOURLY_COLUMNS)


# -- live supply board -------------------------------------------------------------------
def stream_zone_hour_supply(spark: SparkSession, data_dir: str, output_root: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Distinct-cell supply per zone and hour, updated after every micro-batch.

    The state per cell (latest forecast and its row count) lives in the
    streaming checkpoint; the board is rebuilt from that state each batch.
    """
    root = output_root or fresh_folder(spark, "stream_zone_hour_supply")
    rows = file_stream(spark, data_dir, "hourly_forecasts", HOURLY_FORECASTS, max_files)
    rows = rows.where((F.col("zone_id") > 0) & F.col("forecast").isNotNull()
                      & ~late(F.col("received_at"), F.col("hour")))
    cells = rows.groupBy("zone_id", "hour", "country", "region").agg(
        F.max(F.struct("received_at", "forecast")).alias("latest"), F.count(F.lit(1)).alias("rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        board = batch.groupBy("zone_id", "hour").agg(
            F.sum("latest.forecast").cast("bigint").alias("supply"), F.count(F.lit(1)).alias("cells"),
            F.sum("rows").cast("bigint").alias("row_count"))
        board.write.parquet(batch_path(root, "board", batch_id))

    run_until_caught_up(cells, f"{root}/_checkpoint", handle, output_mode="complete")
    return latest_board(spark, root, "zone_id bigint, hour int, supply bigint, cells bigint, row_count bigint")


def batch_path(root: str, table: str, batch_id: int) -> str:
    """A new attempt folder for one micro-batch's output of ``table``."""
    return attempt_path(f"{root}/{table}", f"b{batch_id:012d}")


def batch_outputs(spark: SparkSession, base: str) -> dict[int, str]:
    """One finished attempt per micro-batch (the first), by batch id."""
    chosen: dict[int, str] = {}
    for path in finished_attempts(spark, base):
        batch = int(path.rsplit("/", 1)[-1].split("-")[0][1:])
        chosen.setdefault(batch, path)
    return chosen


def read_batches(spark: SparkSession, base: str, schema, exclude: int | None = None) -> DataFrame:
    """Every micro-batch's output of a table, each batch once."""
    paths = [p for b, p in sorted(batch_outputs(spark, base).items()) if b != exclude]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_board(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The board written by the last finished batch."""
    outputs = batch_outputs(spark, f"{root}/board")
    if not outputs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(outputs[max(outputs)])


# -- campaign roll-up -----------------------------------------------------------------------
def stream_campaign_rollup(spark: SparkSession, data_dir: str, output_root: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Each campaign's rolled-up delivery and remaining budget, kept current.

    State is one row per distinct (campaign, banner, counters) tuple, so a
    row read again in a later batch changes nothing.
    """
    root = output_root or fresh_folder(spark, "stream_campaign_rollup")
    rows = supplied(fill_missing(eligible_daily(file_stream(spark, data_dir, "hourly_forecasts", HOURLY_FORECASTS,
                                                            max_files))))
    tuples = rows.groupBy("campaign_id", "banner_id", *COUNTERS).agg(
        F.max("needed_daily_quota").alias("quota"), F.min("units").alias("units"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        per = batch.groupBy("campaign_id").agg(
            F.countDistinct("banner_id").alias("banners"),
            *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS],
            F.max("quota").alias("needed_daily_quota"), F.min("units").alias("units"))
        per = per.withColumn("remaining", remaining_budget(F.lit(False), F.col("needed_daily_quota"),
                                                           F.col("today_impressions"), F.col("units"),
                                                           F.col("lifetime_impressions")))
        per.write.parquet(batch_path(root, "board", batch_id))

    run_until_caught_up(tuples, f"{root}/_checkpoint", handle, output_mode="complete")
    return latest_board(spark, root, "campaign_id bigint, banners bigint, lifetime_impressions bigint, "
                                     "today_impressions bigint, lifetime_metric_numerator bigint, "
                                     "today_metric_numerator bigint, needed_daily_quota bigint, units bigint, "
                                     "remaining bigint")


# -- plan audit ---------------------------------------------------------------------------
AUDIT_COLUMNS = ["run_epoch", "row_count", "planned", "default_rows", "programmatic_rows", "zones", "campaigns",
                 "time_outliers", "over_forecast"]
AUDIT_SCHEMA = ("run_epoch bigint, row_count bigint, planned bigint, default_rows bigint, programmatic_rows bigint, "
                "zones bigint, campaigns bigint, time_outliers bigint, over_forecast bigint")


def stream_plan_audit(spark: SparkSession, data_dir: str, output_root: str | None = None,
                      max_files: int | None = None, closing_delay_seconds: int = 3600) -> DataFrame:
    """Size, spend, fallback share and obvious errors per planning run, as plans stream in.

    State is kept per (run, zone, campaign), which makes the distinct counts
    exact.  A run is final once its newest row is more than an hour older
    than the newest row seen; final runs are appended to ``closed/`` once.
    Returns the board of all runs seen.
    """
    root = output_root or fresh_folder(spark, "stream_plan_audit")
    p = with_run(file_stream(spark, data_dir, "published_plans", PUBLISHED_PLANS, max_files))

    def outside(c: str):
        return outside_year(F.col(c), PLAN_YEAR)

    parts = p.groupBy("run_epoch", "zone_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("buy_at_most") > 0, F.col("buy_at_most")).otherwise(0)).alias("planned"),
        F.count_if(F.col("zone_id") == -1).alias("default_rows"),
        F.count_if(F.col("buy_at_most") == -1).alias("programmatic_rows"),
        F.count_if(outside("start_time") | outside("end_time")).alias("time_outliers"),
        F.count_if((F.col("zone_id") > 0) & (F.col("buy_at_most") > F.col("forecast"))).alias("over_forecast"),
        F.max("published_at").alias("last_published"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        board = batch.groupBy("run_epoch").agg(
            F.sum("rows").cast("bigint").alias("row_count"), F.sum("planned").cast("bigint").alias("planned"),
            F.sum("default_rows").cast("bigint").alias("default_rows"),
            F.sum("programmatic_rows").cast("bigint").alias("programmatic_rows"),
            F.countDistinct(F.when(F.col("zone_id") > 0, F.col("zone_id"))).alias("zones"),
            F.countDistinct("campaign_id").alias("campaigns"),
            F.sum("time_outliers").cast("bigint").alias("time_outliers"),
            F.sum("over_forecast").cast("bigint").alias("over_forecast"),
            F.max("last_published").alias("last_published"))
        board_path = batch_path(root, "board", batch_id)
        board.write.parquet(board_path)
        saved = spark.read.parquet(board_path)
        newest = saved.agg(F.max("last_published")).first()[0]
        closed = saved.where(F.unix_seconds(F.col("last_published")) < F.unix_seconds(F.lit(newest))
                             - closing_delay_seconds)
        earlier = read_batches(spark, f"{root}/closed", AUDIT_SCHEMA, exclude=batch_id).select("run_epoch")
        closed = closed.join(earlier, "run_epoch", "left_anti")
        closed.select(*AUDIT_COLUMNS).write.parquet(batch_path(root, "closed", batch_id))

    run_until_caught_up(parts, f"{root}/_checkpoint", handle, output_mode="complete")
    board = latest_board(spark, root, "run_epoch bigint, row_count bigint, planned bigint, default_rows bigint, "
                                      "programmatic_rows bigint, zones bigint, campaigns bigint, "
                                      "time_outliers bigint, over_forecast bigint, last_published timestamp")
    return board.select(*AUDIT_COLUMNS)


# Reference SQL (DuckDB, over views named as the tables) for the final results of the jobs above.
STREAM_FORECAST_INGEST_SQL = f"""
SELECT {", ".join(HOURLY_COLUMNS)} FROM hourly_forecasts
WHERE hour BETWEEN 0 AND 23 AND coalesce(forecast >= 0, true) AND coalesce(kpi_score BETWEEN 0 AND 1, true)
  AND banner_id > 0 AND campaign_id > 0
  AND NOT (zone_id > 0 AND epoch_us(received_at) >= (1773619200::BIGINT + 3600 * hour) * 1000000)"""

STREAM_ZONE_HOUR_SUPPLY_SQL = """
WITH rows AS (
  SELECT * FROM hourly_forecasts
  WHERE zone_id > 0 AND forecast IS NOT NULL AND forecast >= 0 AND coalesce(kpi_score BETWEEN 0 AND 1, true)
    AND hour BETWEEN 0 AND 23 AND banner_id > 0 AND campaign_id > 0
    AND epoch_us(received_at) < (1773619200::BIGINT + 3600 * hour) * 1000000),
cells AS (SELECT zone_id, hour, country, region, arg_max(forecast, (received_at, forecast)) AS forecast,
                 count(*) AS n FROM rows GROUP BY ALL)
SELECT zone_id, hour, sum(forecast) AS supply, count(*) AS cells, sum(n) AS row_count FROM cells GROUP BY zone_id, hour"""

STREAM_PLAN_AUDIT_SQL = """
SELECT CAST(split_part(slice_id, '_', 2) AS BIGINT) AS run_epoch, count(*) AS row_count,
       coalesce(sum(CASE WHEN buy_at_most > 0 THEN buy_at_most ELSE 0 END), 0) AS planned,
       count(*) FILTER (WHERE zone_id = -1) AS default_rows, count(*) FILTER (WHERE buy_at_most = -1) AS programmatic_rows,
       count(DISTINCT CASE WHEN zone_id > 0 THEN zone_id END) AS zones, count(DISTINCT campaign_id) AS campaigns,
       count(*) FILTER (WHERE year(make_timestamp(start_time * 1000000)) <> 2026
                           OR year(make_timestamp(end_time * 1000000)) <> 2026) AS time_outliers,
       count(*) FILTER (WHERE zone_id > 0 AND buy_at_most > forecast) AS over_forecast
FROM published_plans GROUP BY 1"""
