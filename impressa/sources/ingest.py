"""Ingestion of raw forecast files: declared schema, validation, quarantine,
and the upsert of re-sent forecasts into a current-slices table."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.functions.slots import with_slot_columns
from impressa.session import attempt_path, fresh_folder
from impressa.sources.keyed_table import KeyedTable
from impressa.sources.tables import HOURLY_FORECASTS, SLOT_FORECASTS, table_path

HOURLY_COLUMNS = [f.name for f in HOURLY_FORECASTS.fields]
SLOT_COLUMNS = [f.name for f in SLOT_FORECASTS.fields]
#: Files whose layout is checked at the same time.
FOOTERS_AT_ONCE = 16
RESEND_KEY = ["zone_id", "banner_id", "campaign_id", "hour", "country", "region"]
#: Of several rows of a slice, the one that is greatest by these columns counts.
RESEND_ORDER = ["received_at", "forecast", "today_impressions", "kpi_score"]


def check_layout(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail loudly when a file lacks a declared column or stores it with another type."""
    have = {f.name: f.dataType for f in found.fields}
    wrong = [f"{f.name} ({'missing' if f.name not in have else have[f.name].simpleString()})"
             for f in declared.fields if have.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{name}: columns do not match the declared layout: {', '.join(wrong)}")


def read_declared(spark: SparkSession, path: str, declared: T.StructType, name: str) -> DataFrame:
    """Read all files of ``path`` and check each of them against the declared layout.

    An unreadable file fails the read (corrupt files are never skipped);
    empty files contribute no rows.  Only the footers are read for the check,
    several files at a time.
    """
    df = spark.read.option("ignoreCorruptFiles", "false").parquet(path)
    check_layout(df.schema, declared, name)

    def check_file(file: str) -> None:
        # Columns that the folders name are not in the files.
        inside = T.StructType([f for f in declared.fields if f"/{f.name}=" not in file])
        check_layout(spark.read.parquet(file).schema, inside, file)

    files = [unquote(f) for f in df.inputFiles()]
    if len(files) > 1:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            list(pool.map(check_file, files))
    return df.select(*[F.col(f.name) for f in declared.fields])


def hourly_problem() -> Column:
    """Why a per-hour row is rejected, or null when it is accepted."""
    return (F.when(F.col("hour").isNull() | (F.col("hour") < 0) | (F.col("hour") > 23), F.lit("hour outside 0 to 23"))
             .when(F.col("forecast") < 0, F.lit("negative forecast"))
             .when((F.col("kpi_score") < 0) | (F.col("kpi_score") > 1), F.lit("kpi_score outside 0 to 1"))
             .when(F.col("banner_id").isNull() | (F.col("banner_id") <= 0), F.lit("banner_id not positive"))
             .when(F.col("campaign_id").isNull() | (F.col("campaign_id") <= 0), F.lit("campaign_id not positive")))


def split_valid(df: DataFrame, problem: Column):
    tagged = df.withColumn("reason", problem)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def ingest_hourly(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Typed slice table partitioned by hour, plus a quarantine of rejected rows with a reason."""
    raw = read_declared(spark, source, HOURLY_FORECASTS, "hourly_forecasts")
    good, bad = split_valid(raw, hourly_problem())
    slices, quarantine = attempt_path(f"{output_root}/slices"), attempt_path(f"{output_root}/quarantine")
    good.write.partitionBy("hour").parquet(slices)
    bad.write.parquet(quarantine)
    return spark.read.parquet(slices).select(*HOURLY_COLUMNS)


def ingest_hourly_forecasts(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Validated per-hour slices from the data folder's forecast files."""
    return ingest_hourly(spark, table_path(data_dir, "hourly_forecasts"),
                         output_root or fresh_folder(spark, "ingest_hourly_forecasts"))


def ingest_slots(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Typed hour-range table with parsed slots, plus a quarantine of rows whose slot is unusable."""
    raw = read_declared(spark, source, SLOT_FORECASTS, "slot_forecasts")
    parsed = with_slot_columns(raw, "hour")
    good = parsed.where(F.col("slot_problem").isNull()).drop("slot_problem")
    bad = parsed.where(F.col("slot_problem").isNotNull()).withColumnRenamed("slot_problem", "reason")
    slots, quarantine = attempt_path(f"{output_root}/slots"), attempt_path(f"{output_root}/quarantine")
    good.write.parquet(slots)
    bad.write.parquet(quarantine)
    return spark.read.parquet(slots).select(*SLOT_COLUMNS, "hour_first", "hour_last", "hours")


def ingest_slot_forecasts(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Validated hour-range slices with first, last and listed hours."""
    return ingest_slots(spark, table_path(data_dir, "slot_forecasts"),
                        output_root or fresh_folder(spark, "ingest_slot_forecasts"))


def latest_resends(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per slice key, the row received last; ties go to the greatest forecast, then
    today's delivery, then score (nulls lowest), then the rest of the row.

    The choice is a ``max`` over a struct, a partial aggregate: merging in any
    order or in any batches gives the same rows.  ``by`` names further key columns.
    """
    rest = [c for c in HOURLY_COLUMNS if c not in RESEND_ORDER and c not in RESEND_KEY]
    best = rows.groupBy(*by, *RESEND_KEY).agg(F.max(F.struct(*RESEND_ORDER, *rest)).alias("_b"))
    return best.select(*by, *RESEND_KEY, "_b.*").select(*by, *HOURLY_COLUMNS)


def merge_resends(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Upsert rows into the current-slices table at ``table``.

    Only the (hour, zone bucket) partitions the rows touch are rewritten; a
    new manifest then points readers at them, so readers never see a
    half-written table.  Merging the same rows again leaves the content
    unchanged, in any order and any split into batches.
    """
    keyed = KeyedTable(spark, table)
    return keyed.merge(rows.select(*HOURLY_COLUMNS), latest_resends).select(*HOURLY_COLUMNS)


def merge_forecast_resends(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current slices after merging the data folder's forecast rows."""
    table = table or fresh_folder(spark, "current_slices")
    rows = read_declared(spark, table_path(data_dir, "hourly_forecasts"), HOURLY_FORECASTS, "hourly_forecasts")
    return merge_resends(spark, rows, table)


# Reference SQL (DuckDB, over views named as the tables) for the jobs above.
INGEST_HOURLY_FORECASTS_SQL = f"""
SELECT {", ".join(HOURLY_COLUMNS)} FROM hourly_forecasts
WHERE hour BETWEEN 0 AND 23 AND coalesce(forecast >= 0, true) AND coalesce(kpi_score BETWEEN 0 AND 1, true)
  AND banner_id > 0 AND campaign_id > 0"""

INGEST_SLOT_FORECASTS_SQL = r"""
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(hour, '\s*([0-9]+)\s*(,\s*([0-9]+)\s*)?')
                 THEN CAST(regexp_extract(hour, '^\s*([0-9]+)', 1) AS INTEGER) END AS hour_first,
            CASE WHEN regexp_full_match(hour, '\s*([0-9]+)\s*(,\s*([0-9]+)\s*)?')
                 THEN CAST(coalesce(nullif(regexp_extract(hour, ',\s*([0-9]+)', 1), ''),
                                    regexp_extract(hour, '^\s*([0-9]+)', 1)) AS INTEGER) END AS hour_last
  FROM slot_forecasts)
SELECT *, array_to_string(range(hour_first, hour_last + 1), ',') AS hours FROM parsed
WHERE hour_first IS NOT NULL AND hour_last IS NOT NULL AND hour_first <= hour_last AND hour_last <= 23
  AND hour_first >= 0"""

MERGE_FORECAST_RESENDS_SQL = f"""
SELECT {", ".join(HOURLY_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY zone_id, banner_id, campaign_id, hour, country, region
      ORDER BY received_at DESC NULLS LAST, forecast DESC NULLS LAST, today_impressions DESC NULLS LAST,
               kpi_score DESC NULLS LAST, {", ".join(c + " DESC NULLS LAST" for c in HOURLY_COLUMNS
                                                     if c not in RESEND_KEY + ["received_at", "forecast",
                                                                               "today_impressions", "kpi_score"])}
      ) AS rk
  FROM hourly_forecasts)
WHERE rk = 1"""
