"""Whether forecast KPI scores can be trusted: forecast rates against delivered rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.sources.tables import hourly_forecasts, load_table

SLICE = ["zone_id", "hour", "country", "region", "banner_id"]


def score_calibration(forecasts: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per campaign, the forecast rate of its slices weighted by delivery, and the rate they delivered.

    Only slices with a forecast score and a delivery count; null geography
    equals null.  A positive ``bias`` means that the plan expects more than was
    delivered.  Rates are null for a campaign without any delivered impression.
    """
    expected = (forecasts.where("zone_id > 0 AND kpi_score IS NOT NULL")
                .groupBy("campaign_id", *SLICE).agg(F.avg("kpi_score").alias("score")))
    served = (delivery.where("kpi_events IS NOT NULL").groupBy(*SLICE)
              .agg(F.sum("impressions").alias("served"), F.sum("kpi_events").alias("events")))
    same = [expected[c].eqNullSafe(served[c]) for c in SLICE]
    both = expected.join(served, same).select("campaign_id", "score", "served", "events")
    total = F.sum("served")
    rates = both.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("slices"), total.cast("bigint").alias("impressions"),
        F.when(total != 0, F.sum(F.col("score") * F.col("served")) / total).alias("forecast_rate"),
        F.when(total != 0, F.sum("events") / total).alias("observed_rate"))
    return rates.withColumn("bias", F.col("forecast_rate") - F.col("observed_rate"))


def campaign_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast against delivered KPI rate of every campaign with delivery history."""
    return score_calibration(hourly_forecasts(spark, data_dir), load_table(spark, data_dir, "delivery_history"))


CAMPAIGN_SCORE_CALIBRATION_SQL = """
WITH expected AS (
    SELECT campaign_id, zone_id, hour, country, region, banner_id, avg(kpi_score) AS score
    FROM hourly_forecasts WHERE zone_id > 0 AND kpi_score IS NOT NULL GROUP BY ALL),
served AS (
    SELECT zone_id, hour, country, region, banner_id, sum(impressions) AS served, sum(kpi_events) AS events
    FROM delivery_history WHERE kpi_events IS NOT NULL GROUP BY ALL),
rates AS (
    SELECT e.campaign_id, count(*) AS slices, sum(s.served)::BIGINT AS impressions,
           sum(e.score * s.served) / nullif(sum(s.served), 0) AS forecast_rate,
           sum(s.events) / nullif(sum(s.served), 0) AS observed_rate
    FROM expected e JOIN served s ON e.zone_id = s.zone_id AND e.hour = s.hour AND e.banner_id = s.banner_id
        AND e.country IS NOT DISTINCT FROM s.country AND e.region IS NOT DISTINCT FROM s.region
    GROUP BY e.campaign_id)
SELECT *, forecast_rate - observed_rate AS bias FROM rates
"""
