"""Removing long passages that already occurred earlier in the corpus.

Every string of LENGTH bytes has an anchor: of the short grams inside it, the one
with the least hash.  Equal strings have equal anchors, so all copies of a string
meet under one gram.  Neighbouring strings mostly share an anchor and form a span:

* a gram that occurs once has no copy and is dropped at once;
* a span that equals an earlier span is a copy as a whole;
* only where copies begin, end or differ do spans of one gram differ, and just
  those few are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.tables import load, small_side, stored
from impressa.llm.words import mixed, powers, text_bytes

LENGTH = 100
GRAM = 32
#: Bytes of text looked at together.
BLOCK = 1 << 19
#: Repeated grams that may be broadcast, at 8 bytes each.
BROADCAST_GRAMS = 4_000_000
#: Different spans of one gram that one task compares.  More are dealt out by the hash of their strings.
SPANS_PER_TASK = 200_000


def _least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Least of every ``reach`` neighbouring values."""
    rows = -(-len(values) // reach)
    padded = np.full(rows * reach, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(rows, reach)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:len(values) - reach + 1], up[reach - 1:len(values)])


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any part of ``data`` follows, and the powers that shift it to the start."""
    power, inverse = powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return sums, inverse


def _spans(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Spans of strings with one anchor: text, start of the first and the last string, gram and hash of the span."""
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        piece = data[at:at + BLOCK + LENGTH - 1]
        sums, inverse = _prefix_sums(piece)
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(piece) - GRAM + 1])
        place = np.arange(len(grams), dtype=np.uint64)
        anchor = _least_in_reach((grams & np.uint64(0xFFFFFFFF00000000)) | place, LENGTH - GRAM + 1)
        anchor = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)
        within = np.ones(len(anchor), dtype=bool)
        cuts = np.unique(offsets[np.searchsorted(offsets, at, side="right"):
                                 np.searchsorted(offsets, at + len(piece), side="left")]) - at
        crossing = (cuts[:, None] - np.arange(1, LENGTH)).ravel()
        within[crossing[(crossing >= 0) & (crossing < len(within))]] = False
        start = np.flatnonzero(within)
        if not len(start):
            continue
        new = np.concatenate([[True], (anchor[start[1:]] != anchor[start[:-1]]) | (start[1:] != start[:-1] + 1)])
        first, last = start[new], start[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)]
        span = mixed((sums[last + LENGTH] - sums[first]) * inverse[first], 3)
        text = np.searchsorted(offsets, first + at, side="right") - 1
        yield text, first + at - offsets[text], last + at - offsets[text], grams[anchor[first]], span


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      list(columns))


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed text, for joins: a shuffle writes every text to disk."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_buffer() if text.is_valid else None for text in batch.column("text")]
            yield _batch(doc_id=batch.column("doc_id"), size=pa.array([t.size if t else 0 for t in texts], pa.int64()),
                         packed=pa.array([pa.compress(t, "zstd", asbytes=True) if t else None for t in texts], pa.binary()))

    return docs.select("doc_id", "text").mapInArrow(packed, "doc_id bigint, size bigint, packed binary")


def _unpacked(size: pa.Scalar, packed: pa.Scalar) -> bytes:
    """The bytes of a text; none if it is null or empty."""
    return pa.decompress(packed.as_buffer(), size.as_py(), "zstd", asbytes=True) if size.as_py() else b""


def _repeated_grams(texts: DataFrame) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, gram, _ in _spans(*text_bytes(batch.column("text"))):
                yield _batch(gram=gram.astype(np.int64))

    return texts.select("text").mapInArrow(found, "gram bigint").groupBy("gram").count().filter("count > 1")


def _repeated_spans(texts: DataFrame, grams: DataFrame) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for text, first, last, gram, span in _spans(*text_bytes(batch.column("text"))):
                yield _batch(gram=gram.astype(np.int64), span=span.astype(np.int64), doc_id=ids[text],
                             first=first, last=last)

    spans = texts.mapInArrow(found, "gram bigint, span bigint, doc_id bigint, first bigint, last bigint")
    return spans.join(small_side(grams.select("gram"), BROADCAST_GRAMS), "gram")


def _compared(texts: DataFrame, differing: DataFrame) -> DataFrame:
    """Strings of ``differing`` spans that occur in an earlier span of the same gram, as ``doc_id, first, last``."""
    by_doc = stored(differing.groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "parts", "first", "last")).alias("spans")), "repeated_text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, size, packed, spans in zip(*[batch.column(k) for k in range(4)]):
                data, spans = _unpacked(size, packed), spans.values.flatten()
                first, last = spans[2].to_numpy(), spans[3].to_numpy()
                parts = pa.array([data[a:b + LENGTH] for a, b in zip(first, last)], pa.binary())
                yield _batch(gram=spans[0], parts=spans[1], doc_id=np.full(len(first), doc_id.as_py()), first=first,
                             content=parts)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, current = np.empty(0, dtype=np.uint64), None  # strings of the gram that goes on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = text_bytes(batch.column("content").cast(pa.large_binary()).view(pa.large_string()))
            sums, inverse = _prefix_sums(data)
            counts = np.diff(offsets) - LENGTH + 1
            row = np.repeat(np.arange(len(counts)), counts)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = offsets[row] + inside
            string = mixed((sums[start + LENGTH] - sums[start]) * inverse[start], 4)
            parts, part = (batch.column(c).to_numpy() for c in ("parts", "part"))
            mine = string % parts[row].astype(np.uint64) == part[row].astype(np.uint64)
            row, inside, string = row[mine], inside[mine], string[mine]
            group = list(zip(batch.column("gram").to_pylist(), part.tolist()))
            if group[0] != current:
                seen = np.empty(0, dtype=np.uint64)
            again = np.ones(len(string), dtype=bool)
            again[np.unique(string, return_index=True)[1]] = False
            again |= np.isin(string, seen)
            current = group[-1]
            begins = next((k + 1 for k in range(len(group) - 1, -1, -1) if group[k] != current), 0)
            seen = np.unique(np.concatenate([seen if begins == 0 else seen[:0], string[row >= begins]]))
            row, at = row[again], inside[again] + batch.column("first").to_numpy()[row[again]]
            new = np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)]) if len(row) else again[:0]
            ends = np.append(np.flatnonzero(new)[1:] - 1, len(row) - 1) if len(row) else np.empty(0, int)
            yield _batch(doc_id=batch.column("doc_id").to_numpy()[row[new]], first=at[new], last=at[ends])

    pieces = (_packed(texts).join(by_doc, "doc_id").select("doc_id", "size", "packed", "spans")
              .mapInArrow(cut, "gram bigint, parts int, doc_id bigint, first bigint, content binary"))
    dealt = pieces.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (dealt.repartition("gram", "part").sortWithinPartitions("gram", "part", "doc_id", "first")
            .mapInArrow(marked, "doc_id bigint, first bigint, last bigint"))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Starts of all strings of LENGTH bytes that also start earlier, as runs ``doc_id, first, last``.

    Earlier means in a document with a smaller id, or before in the same one.
    ``doc_id`` must be unique; rows with a null id or text have no strings.
    """
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    grams = stored(_repeated_grams(texts), "repeated_text")
    spans = stored(_repeated_spans(texts, grams), "repeated_text")
    # The first of all equal spans; later ones are copies as a whole.
    firsts = stored(spans.groupBy("gram", "span").agg(F.min(F.struct("doc_id", "first", "last")).alias("_one"),
                                                      F.count(F.lit(1)).alias("_n")), "repeated_text")
    copied = firsts.filter("_n > 1").select("span", F.col("_one.doc_id").alias("_doc"), F.col("_one.first").alias("_at"))
    whole = (spans.select("span", "doc_id", "first", "last").join(copied, "span")
             .filter("doc_id != _doc OR first != _at").select("doc_id", "first", "last"))
    mixed_grams = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("_kinds")).filter("_kinds > 1")
    differing = firsts.join(mixed_grams, "gram").select(
        "gram", F.ceil(F.col("_kinds") / SPANS_PER_TASK).cast("int").alias("parts"), "_one.*")
    return whole.union(_compared(texts, differing))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without the bytes that an earlier copy of LENGTH bytes or more covers.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, where ``kept`` is binary, as a
    cut may fall inside a character.  Null texts count as empty.
    """
    runs = stored(repeated_strings(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs")),
                  "repeated_text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for size, packed, runs in zip(*[batch.column(c) for c in ("size", "packed", "runs")]):
                data, removed, spans = _unpacked(size, packed), 0, 0
                if runs.is_valid and len(runs):
                    first, last = (c.to_numpy() for c in runs.values.flatten())
                    change = np.zeros(len(data) + 1, dtype=np.int32)
                    np.add.at(change, first, 1)
                    np.add.at(change, last + LENGTH, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    data = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                rows.append((len(data) + removed, removed, spans, data))
            n_bytes, n_removed, n_spans, rest = zip(*rows) if rows else ((), (), (), ())
            yield _batch(doc_id=batch.column("doc_id"), n_bytes=pa.array(n_bytes, pa.int64()),
                         n_removed=pa.array(n_removed, pa.int64()), n_spans=pa.array(n_spans, pa.int64()),
                         kept=pa.array(rest, pa.binary()))

    every = _packed(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")).join(runs, "doc_id", "left")
    return every.mapInArrow(kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    cleaned = remove_repeats(load(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
