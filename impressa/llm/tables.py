"""Helpers shared by the corpus operators: loading, cutting lineage and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.session import fresh_folder

#: Most rows of a narrow table that one executor may be asked to hold.
BROADCAST_ROWS = 500_000


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared work folder and read it back.

    Later steps then start from files that every executor can reach, and the
    steps before are not repeated.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow, stored table for broadcast if it has at most ``rows`` rows.

    A larger one is returned as it is and is joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
