"""Reproducible shuffles and shards from a permutation that can be computed.

Rows are numbered from 0 by ``doc_id``.  A keyed Feistel network permutes the
numbers, and numbers that fall outside the table walk on through the network
until they fall inside.  A row's shard and slot follow from its permuted number
alone, so any slot can be traced back to its row without a stored order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.tables import load
from impressa.operators.ordering import row_position

SHARDS = 24
ROUNDS = 6
#: Rows that one numbering task should hold.
BUCKET_ROWS = 20_000


def _round_values(half: np.ndarray, key: int, step: int) -> np.ndarray:
    """Pseudo-random 64-bit values of one network round."""
    x = half + np.uint64((key * 0x9E3779B97F4A7C15 + step * 0xD1B54A32D192ED03) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, rows: int, key: int, inverse: bool = False) -> np.ndarray:
    """Permute row numbers within ``0 .. rows - 1``; ``inverse`` undoes it."""
    bits = max(1, (max(rows - 1, 1).bit_length() + 1) // 2)
    width, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> width, out[walking] & mask
        for step in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ (_round_values(left, key, step) & mask), left
            else:
                left, right = right, left ^ (_round_values(right, key, step) & mask)
        out[walking] = (left << width) | right
        walking = out >= np.uint64(rows)
    return out.astype(np.int64)


def permuted(number: Column, rows: int, key: int) -> Column:
    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), rows, key))

    return place(number)


def shard_rows(docs: DataFrame, shards: int = SHARDS, key: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: the row's place in a shuffle of the whole table.

    Shards differ by one row at most, and slots run from 0 without gaps.  The
    same rows, key and number of shards give the same places however the table
    is stored; rows equal in ``doc_id`` and ``text`` may trade places.  Null ids
    and texts are ordered first.  Columns named ``shard`` or ``slot`` are
    replaced.  An empty table gives an empty result.
    """
    rows = docs.count()
    buckets = max(64, rows // BUCKET_ROWS)
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    order = ["doc_id", "text"] if "text" in docs.columns else ["doc_id"]
    numbered = row_position(docs.select(*[F.col(f"`{c}`") for c in names]), [], order, "_row", buckets)
    placed = numbered.withColumn("_place", permuted(F.col("_row"), rows, key))
    return placed.select(*[F.col(f"`{c}`") for c in names], (F.col("_place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("_place") / shards).cast("bigint").alias("slot"))


def row_of_slot(shard: int, slot: int, rows: int, shards: int = SHARDS, key: int = 0) -> int:
    """Number of the row that lies in a slot; the way back from :func:`shard_rows`."""
    return int(permute(np.array([slot * shards + shard]), rows, key, inverse=True)[0])


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document among 24 shards with equal numbers of rows.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; the
    size is the text's UTF-8 bytes plus 8, and a null text has none.
    """
    docs = load(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
