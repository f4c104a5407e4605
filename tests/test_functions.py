"""Column expressions: targeting predicates, hour slots, batches, budgets and scores."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from impressa.functions.budget import published_kpi_score, remaining_budget
from impressa.functions.targeting import targeting_predicate


def predicate_of(spark, token, column="dma"):
    df = spark.createDataFrame([(token,)], f"{column} string")
    return json.loads(df.select(targeting_predicate([(F.col(column), column)]).alias("p")).first()["p"])


@pytest.mark.parametrize("token, term", [
    ("-1", None),
    ("501", {"==": ["body.features.dma", 501]}),
    ("!803,807", {"!": [{"in": ["body.features.dma", [803, 807]]}]}),
    (" 501 , 623", {"in": ["body.features.dma", [501, 623]]}),
    ("!803", {"!": [{"==": ["body.features.dma", 803]}]}),
])
def test_dma_tokens(spark, token, term):
    assert predicate_of(spark, token) == {"AND": [] if term is None else [term]}


@pytest.mark.parametrize("token, term", [
    ("NY,7", {"in": ["body.features.region", ["NY", "7"]]}),
    ("!NY,!TX", {"!": [{"in": ["body.features.region", ["NY", "!TX"]]}]}),
    ("NY,!TX", {"!": [{"in": ["body.features.region", ["NY", "!TX"]]}]}),
    ("ny", {"==": ["body.features.region", "ny"]}),
    ("Zürich", {"==": ["body.features.region", "Zürich"]}),
    ("a\"b", {"==": ["body.features.region", "a\"b"]}),
    (None, {"==": ["body.features.region", "nan"]}),
])
def test_region_tokens(spark, token, term):
    assert predicate_of(spark, token, "region") == {"AND": [term]}


def test_predicate_keeps_column_order(spark):
    df = spark.createDataFrame([(7, "-1", "US", "!ON")], "zone_id long, dma string, country string, region string")
    p = df.select(targeting_predicate([(F.col("zone_id").cast("string"), "zone_id"), (F.col("dma"), "dma"),
                                       (F.col("country"), "country"), (F.col("region"), "region")]).alias("p"))
    assert json.loads(p.first()["p"]) == {"AND": [{"==": ["body.features.zone_id", 7]},
                                                  {"==": ["body.features.country", "US"]},
                                                  {"!": [{"==": ["body.features.region", "ON"]}]}]}


def test_remaining_budget_and_scores(spark):
    df = spark.createDataFrame([(False, 100, 45, 0, 0), (False, 100, 120, 0, 0), (True, 0, 0, 1000, 400)],
                               "skip boolean, q long, t long, u long, l long")
    got = [r[0] for r in df.select(remaining_budget(F.col("skip"), F.col("q"), F.col("t"), F.col("u"),
                                                    F.col("l"), 1.1)).collect()]
    assert got == [60, 0, 660]
    s = spark.createDataFrame([("CTR", 1.5), ("Interaction", 0.005), ("Pacing", 0.3)], "t string, s double")
    assert [r[0] for r in s.select(published_kpi_score(F.col("t"), F.col("s"))).collect()] == [0.99, 0.5, 0.3]
