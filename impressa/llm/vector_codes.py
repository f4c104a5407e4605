"""Compressing vectors to one byte per part, with codebooks learned from all of them.

Vectors are cut into parts, and each part is replaced by the nearest entry of its
codebook.  The codebooks are k-means centres in whole numbers, so every run gives
the same codes, on any number of machines.

Most parts keep their entry from round to round, and bounds prove it without
measuring: a part remembers the distance to its own entry and to the second
nearest, each with the round in which it was measured.  All earlier codebooks
are kept, so such a bound is corrected by how far the entry has moved since then
in a straight line.  That is never more, and mostly less, than the sum of its
steps.  Only parts whose bounds overlap are measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.llm.tables import load, stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Largest size of a component for which whole-number distances are exact.
LARGEST = 1 << 15
#: Bounds closer than this share are measured again, whatever rounding did to them.
SLACK = 1e-5
#: What is known of one part: its entry, and two distances with the rounds in which they were measured.
BOUNDS = np.dtype([("own", "<f4"), ("second", "<f4"), ("own_round", "u1"), ("second_round", "u1"), ("entry", "u1")])


def _column(rows: np.ndarray) -> pa.Array:
    """A binary value per row."""
    width = rows.dtype.itemsize * int(np.prod(rows.shape[1:]))
    packed = pa.py_buffer(np.ascontiguousarray(rows).tobytes())
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, packed]).cast(pa.binary())


def _rows(column: pa.Array, dtype: np.dtype | str, *shape: int) -> np.ndarray:
    """The inverse of :func:`_column`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), *shape)


def assign(vectors: np.ndarray, bounds: np.ndarray, history: np.ndarray) -> np.ndarray:
    """Nearest entry of the newest codebooks for every part, ties to the lower index.

    ``vectors`` are whole numbers by row, part and position; ``history`` holds all
    codebooks so far by round, part, entry and position.  Returns the new bounds;
    ones of zero measure everything.
    """
    bounds = bounds.copy()
    now, newest = history[-1], len(history) - 1
    moved = np.sqrt(((history - now) ** 2).sum(axis=3).astype(np.float64))
    # How far the farthest-moved of the other entries went.
    ranked = np.sort(moved, axis=2)
    most, next_most = ranked[:, :, -1:], ranked[:, :, -2:-1] if moved.shape[2] > 1 else ranked[:, :, -1:]
    others = np.where(np.arange(moved.shape[2]) == moved.argmax(axis=2)[:, :, None], next_most, most)

    part = np.arange(bounds.shape[1])
    own = bounds["own"] + moved[bounds["own_round"], part, bounds["entry"]]
    second = bounds["second"] - others[bounds["second_round"], part, bounds["entry"]]
    row, part = np.nonzero(own * (1 + SLACK) >= second * (1 - SLACK))
    near = np.sqrt(((vectors[row, part] - now[part, bounds["entry"][row, part]]) ** 2).sum(axis=1))
    bounds["own"][row, part] = near
    bounds["own_round"][row, part] = newest
    still = near * (1 + SLACK) >= second[row, part] * (1 - SLACK)
    row, part = row[still], part[still]
    for p in range(bounds.shape[1]):
        mine = row[part == p]
        distance = np.stack([((vectors[mine, p] - entry) ** 2).sum(axis=1) for entry in now[p]], axis=1)
        best = distance.argmin(axis=1)
        bounds["entry"][mine, p] = best
        bounds["own"][mine, p] = np.sqrt(distance[np.arange(len(mine)), best])
        distance[np.arange(len(mine)), best] = np.iinfo(np.int64).max
        bounds["second"][mine, p] = np.sqrt(distance.min(axis=1))
        bounds["own_round"][mine, p] = bounds["second_round"][mine, p] = newest
    return bounds


def _prepared(vectors: DataFrame, width: int, parts: int) -> DataFrame:
    """Whole-number vectors with bounds that know nothing yet."""

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embedding = batch.column("embedding")
            if not pc.all(pc.equal(pc.list_value_length(embedding), width), min_count=0).as_py():
                raise ValueError(f"all vectors must have {width} components, as the first one has")
            values = embedding.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            if (np.abs(values) >= LARGEST).any():
                raise ValueError(f"components must be smaller than {LARGEST} in size")
            numbers = np.floor(values * SCALE).astype("<i4").reshape(-1, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), _column(numbers),
                 _column(np.zeros((len(numbers), parts), dtype=BOUNDS))], ["vec_id", "label", "vector", "bounds"])

    kept = vectors.schema["vec_id"], vectors.schema["label"]
    schema = T.StructType([*kept, T.StructField("vector", T.BinaryType()), T.StructField("bounds", T.BinaryType())])
    return vectors.select("vec_id", "label", "embedding").mapInArrow(rounded, schema)


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """One more round of :func:`assign` over all rows."""
    _, parts, _, size = history.shape

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rows(batch.column("vector"), "<i4", parts, size).astype(np.int64)
            new = assign(vectors, _rows(batch.column("bounds"), BOUNDS, parts), history)
            yield batch.set_column(batch.schema.get_field_index("bounds"), "bounds", _column(new))

    return state.mapInArrow(found, state.schema)


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, entries, size = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, size + 1), dtype=np.int64)
        for batch in batches:
            vectors = _rows(batch.column("vector"), "<i4", parts, size)
            chosen = _rows(batch.column("bounds"), BOUNDS, parts)["entry"]
            for p in range(parts):
                uses = (chosen[:, p] == np.arange(entries)[:, None]).astype(np.float64)
                sums[p, :, :size] += (uses @ vectors[:, p]).astype(np.int64)
                sums[p, :, size] += uses.sum(axis=1).astype(np.int64)
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    # As many rows as the codebooks have numbers, whatever the number of vectors.
    totals = np.zeros(parts * entries * (size + 1), dtype=np.int64)
    for place, total in state.mapInArrow(summed, "place bigint, total bigint").groupBy("place").sum("total").collect():
        totals[place] = total
    totals = totals.reshape(parts, entries, size + 1)
    used = totals[:, :, size:]
    return np.where(used > 0, totals[:, :, :size] // np.maximum(used, 1), codebooks)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``(vec_id, embedding, label)`` and the codebooks they refer to.

    Vectors that are null or hold a null or non-finite component are left out.
    The codebooks start from the vectors with the least ``vec_id`` (fewer than
    ``entries`` if there are not as many).  Returns ``vec_id, label, code, error``:
    an entry number per part, as bytes, and the squared distance in all; and the
    codebooks by part, entry and position.  Rows that repeat an id each get their
    code; other columns are left out.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    kept = vectors.filter("embedding IS NOT NULL").filter(F.expr(finite))
    first = kept.filter("vec_id IS NOT NULL").orderBy("vec_id", "embedding").select("embedding").limit(entries).collect()
    schema = T.StructType([kept.schema["vec_id"], kept.schema["label"], T.StructField("code", T.BinaryType()),
                           T.StructField("error", T.LongType())])
    if not first:
        return kept.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), dtype=np.int64)
    width = len(first[0][0])
    if width == 0 or width % parts or any(len(row[0]) != width for row in first):
        raise ValueError(f"vectors must have one length that can be cut into {parts} equal parts")
    start = np.floor(np.array([row[0] for row in first], dtype=np.float64) * SCALE).astype(np.int64)
    history = start.reshape(1, len(first), parts, -1).transpose(0, 2, 1, 3)

    # A lost part of the state is made again from the vectors; the codebooks of each round are known by then.
    state = _prepared(kept, width, parts)
    for _ in range(rounds):
        before, state = state, _assigned(state, history).persist(StorageLevel.MEMORY_AND_DISK)
        history = np.concatenate([history, _means(state, history[-1])[None]])
        before.unpersist()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _rows(batch.column("vector"), "<i4", parts, width // parts)
            entry = _rows(batch.column("bounds"), BOUNDS, parts)["entry"]
            error = ((numbers - history[-1][np.arange(parts), entry]) ** 2).sum(axis=(1, 2))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), _column(entry),
                                              pa.array(error)], ["vec_id", "label", "code", "error"])

    codes = stored(_assigned(state, history).mapInArrow(coded, schema), "vector_codes")
    state.unpersist()
    return codes, history[-1]


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors alone and by label, and a checksum of the codebooks."""
    codes, codebooks = compress(load(spark, data_dir, "embeddings"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
