"""Preparation of forecast slices for planning.

Per-hour slices (current planner): eligibility, null filling, zero supply,
campaign roll-up of delivery counters, remaining budget, KPI types, routing
into regular and fallback rows.  Hour-range slices (older planners):
eligibility, elapsed slots, listed hours, prorated forecast, geography key
and budget with headroom.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.functions.budget import pacing_kpi_type, remaining_budget, zero_goal_kpi_type
from impressa.functions.slots import prorated_forecast, with_slot_columns

COUNTERS = ["lifetime_impressions", "today_impressions", "lifetime_metric_numerator", "today_metric_numerator"]


def eligible_daily(df: DataFrame) -> DataFrame:
    """Current planner: a row needs a daily quota (a missing quota passes) and
    must not skip its daily goal (a missing flag fails)."""
    quota = F.col("needed_daily_quota")
    return df.where((quota.isNull() | (quota != 0)) & F.col("skip_daily_goal").eqNullSafe(False))


def eligible_either(df: DataFrame) -> DataFrame:
    """Older planners: keep a row with a quota or a skip flag; a null passes either test."""
    quota = F.col("needed_daily_quota")
    skip = F.col("skip_daily_goal")
    return df.where(F.coalesce(quota != 0, F.lit(True)) | F.coalesce(skip != F.lit(False), F.lit(True)))


def fill_missing(df: DataFrame) -> DataFrame:
    """Nulls become 0 in numbers, ``'0'`` in text and false in flags."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit("0")).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            out.append(F.coalesce(c, F.lit(False)).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            out.append(c)
    return df.select(out)


def supplied(df: DataFrame) -> DataFrame:
    """Rows with forecast supply (a missing forecast is kept, as it is not 0)."""
    return df.where(F.coalesce(F.col("forecast") != 0, F.lit(True)))


def campaign_rollup(rows: DataFrame, headroom: float = 1.0, by: Sequence[str] = ()) -> DataFrame:
    """Per campaign, delivery summed over its distinct banner counter tuples.

    ``by`` names further keys of rows that belong to separate plans.

    A banner whose rows disagree counts once per variant, as the counters are
    summed over distinct ``(banner, counters)`` tuples.  The quota is the
    largest over the campaign's rows and the units the least.
    """
    keys = [*by, "campaign_id"]
    tuples = rows.select(*keys, "banner_id", *COUNTERS).distinct()
    sums = tuples.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
    other = rows.groupBy(*keys).agg(
        F.countDistinct("banner_id").alias("banners"),
        F.max("needed_daily_quota").alias("needed_daily_quota"),
        F.min("units").alias("units"),
        F.max("skip_daily_goal").alias("skip_daily_goal"))
    out = other.join(sums, keys)
    out = out.withColumn("remaining", remaining_budget(
        F.col("skip_daily_goal"), F.col("needed_daily_quota"), F.col("today_impressions"),
        F.col("units"), F.col("lifetime_impressions"), headroom))
    return out.select(*keys, "banners", *COUNTERS, "needed_daily_quota", "units", "remaining")


def kept_daily_rows(hourly: DataFrame) -> DataFrame:
    """Eligible, filled rows with supply: the rows every campaign counter sees."""
    return supplied(fill_missing(eligible_daily(hourly)))


def route(current_hour: int) -> F.Column:
    """``fallback`` for default rows and programmatic campaigns, ``regular`` for
    real zones in hours still ahead, ``dropped`` otherwise."""
    return (F.when((F.col("zone_id") < 0) | F.col("is_programmatic"), F.lit("fallback"))
             .when((F.col("zone_id") > 0) & (F.col("hour") >= current_hour), F.lit("regular"))
             .otherwise(F.lit("dropped")))


def prepare_hourly(hourly: DataFrame, current_hour: int) -> DataFrame:
    """Prepared per-hour slices with every input column kept.

    Counters and ``remaining`` are the campaign's (rolled up before routing,
    so elapsed and fallback rows count), ``features`` is ``country|region``,
    KPI types ``-1`` and ``0`` become ``Pacing`` and ``route`` tells where the
    row goes.
    """
    rows = kept_daily_rows(hourly)
    rollup = campaign_rollup(rows).select("campaign_id", *COUNTERS, "remaining")
    # The roll-up has one row per campaign, so hashing it spares a sort of all slices.
    out = rows.drop(*COUNTERS).join(rollup.hint("shuffle_hash"), "campaign_id")
    return (out.withColumn("features", F.concat_ws("|", F.col("country"), F.col("region")))
               .withColumn("kpi_type", pacing_kpi_type(F.col("kpi_type")))
               .withColumn("route", route(current_hour)))


PREPARED_COLUMNS = ["hour", "zone_id", "features", "banner_id", "campaign_id", "forecast", "kpi_score",
                    "kpi_type", "kpi_goal", "weight", "is_programmatic", "lifetime_impressions",
                    "today_impressions", "needed_daily_quota", "remaining", "route"]


def prepare_v3(hourly: DataFrame, current_hour: int) -> DataFrame:
    """Preparation of the class-based planner: no null filling, zero goals mark pacing.

    Counters are summed over distinct banner tuples (nulls equal in the
    tuple, skipped in the sum); ``remaining`` is null when the quota is.
    """
    rows = supplied(eligible_daily(hourly))
    tuples = rows.select("campaign_id", "banner_id", *COUNTERS).distinct()
    sums = tuples.groupBy("campaign_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
    quota = rows.groupBy("campaign_id").agg(F.max("needed_daily_quota").alias("_quota"))
    out = rows.drop(*COUNTERS).join(sums, "campaign_id").join(quota, "campaign_id")
    remaining = F.when(F.col("_quota").isNotNull(),
                       F.floor(F.greatest(F.lit(0.0), (F.col("_quota") - F.coalesce(F.col("today_impressions"), F.lit(0)))
                                          .cast("double"))).cast("bigint"))
    programmatic = F.col("is_programmatic").eqNullSafe(True)
    v3_route = (F.when((F.col("zone_id") < 0) | programmatic, F.lit("fallback"))
                 .when((F.col("zone_id") > 0) & F.col("is_programmatic").eqNullSafe(False)
                       & (F.col("hour") >= current_hour), F.lit("regular"))
                 .otherwise(F.lit("dropped")))
    return (out.withColumn("features", F.concat_ws("|", F.coalesce(F.col("country"), F.lit("nan")),
                                                   F.coalesce(F.col("region"), F.lit("nan"))))
               .withColumn("remaining", remaining)
               .withColumn("kpi_type", zero_goal_kpi_type(F.col("kpi_type"), F.col("kpi_goal")))
               .withColumn("route", v3_route)
               .drop("_quota"))


V3_COLUMNS = ["hour", "zone_id", "features", "banner_id", "campaign_id", "forecast", "kpi_type", "kpi_goal",
              "is_programmatic", "lifetime_impressions", "today_impressions", "remaining", "route"]


def parse_slots(slots: DataFrame) -> DataFrame:
    """Add ``hour_first``, ``hour_last``, ``hours`` and ``slot_problem`` to hour-range rows."""
    return with_slot_columns(slots, "hour")


def prepare_slots(slots: DataFrame, current_hour: int, headroom: float = 1.1) -> DataFrame:
    """Prepared hour-range slices with every input column kept.

    Rows need a quota or a skip flag, slots must end at or after the current
    hour, the slot in progress keeps its share of forecast, ``features`` is
    ``dma|country|region`` (a null written ``nan``) and ``remaining`` carries
    the headroom.  Rows whose slot does not parse or is reversed are left out
    here; the ingestion job quarantines them with a reason.
    """
    rows = parse_slots(eligible_either(slots))
    kept = rows.where(F.col("slot_problem").isNull() & (F.col("hour_last") >= current_hour))
    gap_remaining = remaining_budget(F.col("skip_daily_goal"), F.col("needed_daily_quota"),
                                     F.col("today_impressions"), F.col("units"),
                                     F.col("lifetime_impressions"), headroom)
    return (kept.withColumn("raw_forecast", F.col("forecast"))
                .withColumn("forecast", prorated_forecast(F.col("forecast"), F.col("hour_first"),
                                                          F.col("hour_last"), current_hour))
                .withColumn("features", F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("nan"))
                                                         for c in ("dma", "country", "region")]))
                .withColumn("remaining", F.coalesce(gap_remaining, F.lit(0).cast("bigint"))))


SLOT_COLUMNS = ["hours", "zone_id", "features", "banner_id", "campaign_id", "start_time", "end_time",
                "forecast", "remaining"]


def preparation_statistics(hourly: DataFrame, current_hour: int) -> DataFrame:
    """Row and key counts after each preparation step, for the run log (one row)."""
    quota = F.col("needed_daily_quota")
    eligible = (quota.isNull() | (quota != 0)) & F.col("skip_daily_goal").eqNullSafe(False)
    supplied_row = eligible & (F.coalesce(F.col("forecast"), F.lit(0)) != 0)
    zone, prog = F.col("zone_id"), F.coalesce(F.col("is_programmatic"), F.lit(False))
    fallback = supplied_row & ((zone < 0) | prog)
    regular = supplied_row & ~((zone < 0) | prog) & (zone > 0) & (F.col("hour") >= current_hour)
    counts = hourly.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(eligible).alias("eligible_rows"),
        F.count_if(supplied_row).alias("supplied_rows"),
        F.countDistinct(F.when(supplied_row, F.col("campaign_id"))).alias("campaigns"),
        F.count_if(fallback).alias("fallback_rows"),
        F.count_if(fallback & prog).alias("programmatic_rows"),
        F.count_if(regular).alias("regular_rows"),
        F.count_if(supplied_row & ~((zone < 0) | prog) & ~((zone > 0) & (F.col("hour") >= current_hour)))
         .alias("dropped_rows"),
        F.countDistinct(F.when(regular, zone)).alias("zones"))
    return counts
