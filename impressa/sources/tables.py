"""Declared layouts of the planner's tables and how to load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Per-hour slice layout: one row per banner that may run in a cell.
HOURLY_FORECASTS = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("forecast", T.LongType()),
    T.StructField("kpi_score", T.DoubleType()),
    T.StructField("banner_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("limitation", T.StringType()),
    T.StructField("lifetime_impressions", T.LongType()),
    T.StructField("today_impressions", T.LongType()),
    T.StructField("needed_daily_quota", T.LongType()),
    T.StructField("skip_daily_goal", T.BooleanType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("priority", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("experiment_precentage", T.StringType()),
    T.StructField("lifetime_metric_numerator", T.LongType()),
    T.StructField("today_metric_numerator", T.LongType()),
    T.StructField("kpi_type", T.StringType()),
    T.StructField("kpi_goal", T.DoubleType()),
    T.StructField("is_programmatic", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

# Hour-range slice layout of the older planners (25 columns).
SLOT_FORECASTS = T.StructType([
    T.StructField("hour", T.StringType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("dma", T.StringType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
    T.StructField("forecast", T.LongType()),
    T.StructField("kpi_forecast", T.DoubleType()),
    T.StructField("banner_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("limitation", T.StringType()),
    T.StructField("lifetime_impressions", T.LongType()),
    T.StructField("today_impressions", T.LongType()),
    T.StructField("needed_daily_quota", T.LongType()),
    T.StructField("skip_daily_goal", T.BooleanType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("priority", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("experiment_precentage", T.StringType()),
    T.StructField("lifetime_numerator_metric", T.LongType()),
    T.StructField("today_numerator_metric", T.LongType()),
    T.StructField("kpi_type", T.StringType()),
    T.StructField("kpi_goal", T.DoubleType()),
    T.StructField("is_programmatic", T.BooleanType()),
])

ZONE_REQUESTS = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("requests", T.LongType()),
])

# Wide rows of published buying plans, kept for audit.
PUBLISHED_PLANS = T.StructType([
    T.StructField("slice_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("banner_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("forecast", T.LongType()),
    T.StructField("buy_at_most", T.LongType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("kpi_type", T.StringType()),
    T.StructField("kpi_score", T.DoubleType()),
    T.StructField("is_programmatic", T.BooleanType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
])

# Ad requests by minute; ``banner_id`` is null when a request got no ad.
SERVING_LOG = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("seen_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("banner_id", T.LongType()),
    T.StructField("requests", T.LongType()),
])

SCHEMAS = {
    "hourly_forecasts": HOURLY_FORECASTS,
    "slot_forecasts": SLOT_FORECASTS,
    "zone_requests": ZONE_REQUESTS,
    "published_plans": PUBLISHED_PLANS,
    "serving_log": SERVING_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, columns in the declared order and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "hourly_forecasts")


def slot_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "slot_forecasts")


def zone_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "zone_requests")


def published_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "published_plans")


def serving_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "serving_log")


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "boolean": T.BooleanType()}


def _layout(spec: str) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t]) for n, t in
                         (item.strip().split(" ") for item in spec.split(","))])


# Positional layouts of headerless tab-separated slice files, in column order.
PACING19 = _layout(
    "hour string, zone_id bigint, region string, country string, dma string, start_time bigint, "
    "end_time bigint, forecast bigint, banner_id bigint, campaign_id bigint, limitation string, "
    "lifetime_impressions bigint, today_impressions bigint, needed_daily_quota bigint, skip_daily_goal int, "
    "weight double, priority string, units bigint, experiment_precentage string")
CTR24 = _layout(
    "hour string, zone_id bigint, region string, country string, dma string, start_time bigint, "
    "end_time bigint, forecast bigint, kpi_forecast double, banner_id bigint, campaign_id bigint, "
    "limitation string, lifetime_impressions bigint, today_impressions bigint, needed_daily_quota bigint, "
    "skip_daily_goal boolean, weight double, priority string, units bigint, experiment_precentage string, "
    "lifetime_clicks bigint, today_clicks bigint, kpi_type string, kpi_goal double")
VALIDATION25 = SLOT_FORECASTS
V3_23 = _layout(
    "hour int, zone_id bigint, region string, country string, domain string, forecast bigint, "
    "kpi_forecast double, banner_id bigint, campaign_id bigint, limitation string, lifetime_impressions bigint, "
    "today_impressions bigint, needed_daily_quota bigint, skip_daily_goal boolean, weight double, "
    "priority string, units bigint, experiment_precentage string, lifetime_metric_numerator bigint, "
    "today_metric_numerator bigint, kpi_type string, kpi_goal double, is_programmatic boolean")
LAYOUTS = {"pacing19": PACING19, "ctr24": CTR24, "validation25": VALIDATION25, "v3_23": V3_23}
