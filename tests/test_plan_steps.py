"""Steps shared by the buying planners: candidates, what was bought of them, and stored results."""

from pyspark.sql import functions as F
from impressa.operators import limits as L

ROWS = "zone_id bigint, hour int, country string, region string, banner_id bigint, campaign_id bigint, kpi_type string"


def slices(spark, rows):
    return spark.createDataFrame(rows, ROWS).withColumn("features", F.concat_ws("|", "country", "region"))


def test_candidates_keep_their_geography_without_sorting_rows(spark):
    rows = [(1, 9, "US", "NY", 5, 7, "CTR"), (1, 9, "US", "NY", 5, 7, "CTR"), (1, 9, "Î", "", 6, 7, "CTR"),
            (2, 9, "A|B", "C", 5, 7, "CTR"), (2, 9, "A", "B|C", 5, 7, "CTR")]
    prepared = slices(spark, rows).selectExpr("*", "10L AS remaining", "3L AS forecast", "'regular' AS route")
    candidates = L.allocation_candidates(prepared)
    assert "SortAggregate" not in candidates._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["country"], r["region"], r["row_count"]) for r in candidates.collect()) == [
        ("A", "B|C", 2), ("US", "NY", 2), ("Î", "", 1)]
