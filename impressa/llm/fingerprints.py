"""Document fingerprints that can be added and subtracted.

A text is the multiset of its sentences and lines.  Each of them is hashed to a
wide vector of ones and minus ones, and the fingerprint is their sum, lane by
lane, modulo 2 ** 16.  The order does not matter, a sentence can be inserted or
deleted without reading the rest, and two fingerprints are as alike as the
texts share sentences.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.tables import load, small_side, stored
from impressa.llm.words import mixed, span_hashes, text_bytes

LANES = 128
#: Documents that are put in order together.
BLOCK_ROWS = 2_000
#: Characters whose sentences are held at once.
TEXT_AT_ONCE = 2_000_000


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprint of every whole text: one row of LANES 16-bit sums each; 0 for empty and null texts."""
    data, offsets = text_bytes(texts)
    blank = data <= 32
    stop = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    ends = data == ord("\n")
    ends[1:] |= blank[1:] & stop[:-1]
    # A sentence begins at the first other byte after an end, and ends before the next end.
    cuts = np.unique(np.concatenate([np.flatnonzero(ends), offsets[:-1], offsets[1:]]))
    starts, stops = cuts[:-1] + ends[cuts[:-1]], cuts[1:]
    full = stops > starts
    starts, stops = starts[full], stops[full]
    hashes = span_hashes(data, starts, stops)
    out = np.zeros((len(texts), LANES), dtype=np.uint16)
    begins = np.searchsorted(starts, offsets)
    held = np.flatnonzero(np.diff(begins))
    if len(held):
        bits = np.stack([mixed(hashes, k + 20) for k in range(LANES // 64)], axis=1).view(np.uint8)
        ones = np.add.reduceat(np.unpackbits(bits, axis=1), begins[held], axis=0, dtype=np.uint16)
        out[held] = 2 * ones - np.diff(begins)[held].astype(np.uint16)[:, None]
    return out


def likeness(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated share of sentences that two texts have in common, from their fingerprints; 1 if they are equal."""
    a, b = ones.astype(np.int16).astype(np.float64), others.astype(np.int16).astype(np.float64)
    longest = np.maximum((a * a).sum(axis=1), (b * b).sum(axis=1))
    alike = np.clip((a * b).sum(axis=1) / np.maximum(longest, 1), 0, 1)
    return np.where((ones == others).all(axis=1), 1.0, alike)


def encoded(prints: np.ndarray) -> list[str]:
    return [base64.b64encode(row.astype("<u2").tobytes()).decode() for row in prints]


def _beside_next(docs: DataFrame) -> DataFrame:
    """Deal ``(doc_id, text)`` into blocks in descending order of ids, each followed by the next block's first row."""
    ids = docs.select("doc_id")
    blocks = max(1, ids.count() // BLOCK_ROWS)
    shares = [k / blocks for k in range(1, blocks)]
    borders = ids.agg(F.percentile_approx("doc_id", shares, 10 * blocks)).first()[0] if shares else []
    block = F.size(F.filter(F.lit(sorted(set(borders or []), reverse=True)).cast("array<bigint>"),
                            lambda border: F.col("doc_id") < border))
    firsts = sorted((r[0], r[1]) for r in ids.groupBy(block.alias("block")).agg(F.max("doc_id")).collect())
    after = [(doc_id, firsts[k - 1][0]) for k, (_, doc_id) in enumerate(firsts)]  # the last block is followed by the first
    heads = docs.sparkSession.createDataFrame(after, "_first bigint, _before int")
    placed = docs.join(small_side(heads), F.col("doc_id") == F.col("_first"), "left")
    copies = F.filter(F.array(F.struct(block.alias("block"), F.lit(False).alias("extra")),
                              F.struct(F.col("_before").alias("block"), F.lit(True).alias("extra"))),
                      lambda c: c["block"].isNotNull())
    return (placed.select("doc_id", "text", F.explode(copies).alias("_c")).select("_c.*", "doc_id", "text")
            .repartition("block").sortWithinPartitions("block", "extra", F.desc("doc_id"), F.xxhash64("text")))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last third replaced by the next document's beginning.

    The next document is the one with the next smaller ``doc_id``; the first
    follows the last.  Null texts count as empty and null ids as the smallest.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        """Result for all rows but the last; an extra row is only the next of the row before it."""
        texts = [r[3] for r in rows]
        own = fingerprints(pa.array(texts, pa.string()))
        keep = [k for k in range(len(rows) - 1) if not rows[k][1]]
        edited = [texts[k][:len(texts[k]) - len(texts[k]) // 3] + texts[k + 1][:len(texts[k]) // 3] for k in keep]
        changed = fingerprints(pa.array(edited, pa.string()))
        here, following = own[keep], own[[k + 1 for k in keep]]
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[k][2] for k in keep], pa.int64()), pa.array([len(texts[k]) for k in keep], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
             pa.array(encoded(here), pa.string()), pa.array(encoded(changed), pa.string()),
             pa.array(likeness(here, changed)), pa.array(likeness(here, following))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("block", "extra", "doc_id", "text")]):
                rows.append(row[:3] + (row[3] or "",))
                size += len(rows[-1][3])
                if size > TEXT_AT_ONCE and len(rows) > 1:
                    yield finished(rows)
                    rows, size = rows[-1:], len(rows[-1][3])
        if len(rows) > 1:
            yield finished(rows)

    least = F.lit(-2 ** 63)
    known = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), least).alias("doc_id"), "text")
    return _beside_next(known).mapInArrow(printed, schema).withColumn("doc_id", F.nullif("doc_id", least))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_fingerprints(load(spark, data_dir, "documents"))
