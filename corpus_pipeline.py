"""From raw documents to shuffled shards of a training corpus.

Every stage takes the documents that the stage before kept.  Their result is
written and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.decontamination import benchmark_overlaps
from impressa.llm.languages import UNDETERMINED, identify, learn
from impressa.llm.mixture import source_cuts, take, weights_in_turn, word_count
from impressa.llm.near_duplicates import near_duplicates
from impressa.llm.sharding import shard_rows
from impressa.llm.tables import load, small_side, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and name the language where it is missing."""
    found = identify(docs, learn(docs.select("doc_id", "text", "lang")))
    kept = found.filter(F.col("lang_pred") != UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates.

    Documents are told apart by id and text together, so two texts under one id
    are two documents, and rows that repeat both are one.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    extra = stored(classes.filter("class_id != doc_id").select(F.col("doc_id").alias("_key")), "pipeline")
    left = keyed.join(small_side(extra), "_key", "left_anti")
    twice = stored(keyed.groupBy("_key").count().filter("count > 1").select("_key"), "pipeline")
    if not twice.isEmpty():
        once = left.join(small_side(twice), "_key", "left_semi").dropDuplicates(["_key"])
        left = left.join(small_side(twice), "_key", "left_anti").unionByName(once)
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = stored(benchmark_overlaps(docs, load(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "pipeline")
    return docs.join(small_side(leaks), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the target weights of the sources ask for."""
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    taken = take(docs, source_cuts(sizes, weights_in_turn(docs))).filter("copies > 0")
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's shard and slot in a reproducible shuffle."""
    return shard_rows(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
