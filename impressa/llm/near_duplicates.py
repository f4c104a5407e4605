"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is the weighted set of its five-word shingles: how often each occurs,
times how rare it is among all documents, so boilerplate that everyone quotes
counts for little.  Improved consistent weighted sampling draws samples that two
documents share with the probability of their weighted Jaccard similarity.
Documents that share a band of samples are compared exactly.

Within a band every document is first compared with one hub document; the bands
draw different hubs, which joins most of each class.  Then all pairs of a band
that are not yet in one class are checked: a bound from folded shingle weights,
never below the similarity, rules out most of them, and the others are compared
exactly, for each document the most promising one first.  So two documents that share a band and are alike always end in one
class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.tables import load, small_side, stored
from impressa.llm.words import mixed, shingles, text_bytes, text_parts, words
from impressa.operators.components import connected_components

SIMILARITY = 0.8
BANDS, ROWS = 12, 3
#: Document frequencies are counted per hashed shingle, in as many buckets as Spark's own HashingTF has.
BUCKETS = 1 << 18
#: One of so many documents holds a shingle that begins to count as common; and the least weight of a shingle.
COMMON, LEAST_WEIGHT = 20, 0.6
#: Documents of one band that are paired in one place; and rows of such places handled at once.
TILE, TILE_ROWS = 512, 1 << 12
#: Sums that a document's shingle weights are folded into, to bound similarities from above.
FOLDS = 512
#: Shingles sampled at once, so that the working arrays stay in the processor's cache.
BLOCK = 1 << 13


def _gamma_quantiles(count: int) -> np.ndarray:
    """Evenly spaced quantiles of the Gamma(2, 1) distribution, by bisection of 1 - (1 + x) exp(-x)."""
    share = (np.arange(count) + 0.5) / count
    low, high = np.zeros(count), np.full(count, 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


#: Random values of the sampling, looked up by 16 random bits each.
_GAMMA = _gamma_quantiles(1 << 16).astype(np.float32)
_INVERSE_GAMMA, _LOG_GAMMA = 1 / _GAMMA, np.log(_GAMMA)
_UNIFORM = ((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def _weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: text number, hash and count; and a hash of each text's words in order."""
    data, offsets = text_bytes(texts, lower=True)
    hashes, begins = words(data, offsets)
    # Texts with the same words in the same order have the same key.
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(begins[:-1], np.diff(begins)).astype(np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes ^ mixed(place, 7), 8), dtype=np.uint64)])
    key = sums[begins[1:]] - sums[begins[:-1]]
    shingle, text = shingles(hashes, begins)
    tagged = np.sort((text.astype(np.uint64) << np.uint64(46)) | (shingle >> np.uint64(18)))
    first = np.flatnonzero(np.concatenate([[True], tagged[1:] != tagged[:-1]])) if len(tagged) else np.empty(0, int)
    counts = np.diff(np.append(first, len(tagged)))
    tagged = tagged[first]
    return ((tagged >> np.uint64(46)).astype(np.int64), tagged & np.uint64((1 << 46) - 1), counts, key)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of every shingle bucket: its inverse document frequency on a logarithmic scale.

    A shingle in less than one of COMMON documents has weight 1, and none has less
    than LEAST_WEIGHT: the text of a large group of near copies is itself common, and
    its copies must not seem unlike because only their differences are rare.

    All documents count.  The result has a fixed size, whatever the corpus.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for part in text_parts(batch):
                text, shingle, _, _ = _weighted_shingles(part.column("text"))
                totals += np.bincount((shingle % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
                rows += part.num_rows
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(totals[held], rows))],
                                         ["bucket", "documents"])

    table = (docs.select("text").mapInArrow(counted, "bucket bigint, documents bigint")
             .groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow())
    bucket, documents = table.column("bucket").to_numpy(), table.column("documents").to_numpy()
    total = int(documents[bucket < 0].sum())
    frequency = np.ones(BUCKETS)
    frequency[bucket[bucket >= 0]] = documents[bucket >= 0]
    rarity = np.log(total / np.minimum(frequency, max(total, 1)) + 1e-9) / np.log(COMMON)
    return np.clip(rarity, LEAST_WEIGHT, 1).astype(np.float32)


def _samples(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Consistent weighted samples of every text: ``texts`` rows of BANDS * ROWS hashes."""
    begins = np.searchsorted(text, np.arange(texts + 1))
    out = np.zeros((texts, BANDS * ROWS), dtype=np.uint64)
    full = np.flatnonzero(np.diff(begins))
    log_weight = np.log(weight.astype(np.float32))
    cost, draw = np.empty(len(shingle), dtype=np.float32), np.empty(len(shingle), dtype=np.float32)
    for sample in range(BANDS * ROWS):
        seed = np.uint64((2 * sample + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        for at in range(0, len(shingle), BLOCK):
            part = slice(at, at + BLOCK)
            bits = shingle[part] * seed
            bits ^= bits >> np.uint64(32)
            bits *= np.uint64(0xD6E8FEB86659FD93)
            bits ^= bits >> np.uint64(32)
            one, two, three = (bits.view(np.uint16)[k::4].astype(np.intp) for k in range(3))
            r, beta = _GAMMA[one], _UNIFORM[two]
            step = np.floor(log_weight[part] * _INVERSE_GAMMA[one] + beta)
            cost[part] = _LOG_GAMMA[three] - r * (step - beta + np.float32(1))
            draw[part] = step
        least = np.repeat(np.minimum.reduceat(cost, begins[full]), np.diff(begins)[full])
        chosen = np.flatnonzero(cost == least)
        chosen = chosen[np.searchsorted(text[chosen], full)]
        out[full, sample] = mixed(shingle[chosen] ^ mixed(draw[chosen].astype(np.int64).astype(np.uint64), 5), sample)
    return out


def sketches(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, key, bands)``: a hash of the text's words, and a hash of every band of its samples."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                text, shingle, count, key = _weighted_shingles(part.column("text"))
                weight = weights[(shingle % np.uint64(BUCKETS)).astype(np.int64)] * count
                samples = _samples(text, shingle, weight, part.num_rows).reshape(-1, BANDS, ROWS)
                band = np.zeros(samples.shape[:2], dtype=np.uint64)
                for k in range(ROWS):
                    band = mixed(band ^ samples[:, :, k], k)
                band = mixed(band + np.arange(BANDS, dtype=np.uint64), 11).astype(np.int64)
                bands = pa.FixedSizeListArray.from_arrays(pa.array(band.ravel()), BANDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(key.astype(np.int64)), bands],
                                                 ["doc_id", "key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketched, "doc_id bigint, key bigint, bands array<bigint>")


def _similarities(ones: pa.Array, others: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every pair of texts."""
    sides = []
    for texts in (ones, others):
        text, shingle, count, _ = _weighted_shingles(texts)
        sides.append(((text.astype(np.uint64) << np.uint64(46)) | shingle,
                      weights[(shingle % np.uint64(BUCKETS)).astype(np.int64)] * count))
    (a, in_a), (b, in_b) = sides
    total = (np.bincount((a >> np.uint64(46)).astype(np.int64), in_a, len(ones))
             + np.bincount((b >> np.uint64(46)).astype(np.int64), in_b, len(ones)))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount((a[at_a] >> np.uint64(46)).astype(np.int64), np.minimum(in_a[at_a], in_b[at_b]), len(ones))
    return shared / np.maximum(total - shared, 1e-9)


def _compared(pairs: DataFrame, texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the similarity of the two documents to ``(hub, member)``."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in text_parts(batch, "one"):
                for part in text_parts(half, "other"):
                    found = _similarities(part.column("one"), part.column("other"), weights)
                    yield pa.RecordBatch.from_arrays([part.column("hub"), part.column("member"), pa.array(found)],
                                                     ["hub", "member", "similarity"])

    needed = stored(pairs.select(F.explode(F.array("hub", "member")).alias("doc_id")).distinct(), "near_duplicates")
    used = stored(texts.join(small_side(needed), "doc_id"), "near_duplicates")
    full = (pairs.join(used.select(F.col("doc_id").alias("member"), F.col("text").alias("other")), "member")
            .join(used.select(F.col("doc_id").alias("hub"), F.col("text").alias("one")), "hub"))
    return full.select("hub", "member", "one", "other").mapInArrow(
        measured, "hub bigint, member bigint, similarity double")


def _folded(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, total, folds)``: the sum of a text's shingle weights, in all and in FOLDS parts, rounded up."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                text, shingle, count, _ = _weighted_shingles(part.column("text"))
                weight = weights[(shingle % np.uint64(BUCKETS)).astype(np.int64)] * count
                fold = text * FOLDS + (mixed(shingle, 13) % np.uint64(FOLDS)).astype(np.int64)
                sums = np.bincount(fold, weight, part.num_rows * FOLDS).reshape(-1, FOLDS)
                with np.errstate(over="ignore"):  # an infinite sum is still a bound
                    folds = (sums * (1 + 2 ** -10)).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sums.sum(axis=1)), pa.array([f.tobytes() for f in folds], pa.binary())],
                    ["doc_id", "total", "folds"])

    return docs.select("doc_id", "text").mapInArrow(summed, "doc_id bigint, total double, folds binary")


def _possible_pairs(tile: np.ndarray, side: np.ndarray, group: np.ndarray, total: np.ndarray, folds: np.ndarray,
                    similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of all pairs within a tile, of two classes, whose similarity may reach ``similarity``; and its bound.

    Rows are ordered by tile.  A tile with two sides pairs only rows of different sides.
    """
    begins = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
    two_sided = np.repeat(np.minimum.reduceat(side, begins) != np.maximum.reduceat(side, begins),
                          np.diff(np.append(begins, len(tile))))
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for apart in range(1, len(tile)):
        one = np.flatnonzero(tile[apart:] == tile[:-apart])
        if not len(one):
            break
        other = one + apart
        least, most = np.minimum(total[one], total[other]), np.maximum(total[one], total[other])
        fit = ((group[one] != group[other]) & (least >= similarity * most * (1 - 1e-6))
               & (~two_sided[one] | (side[one] != side[other])))
        one, other = one[fit], other[fit]
        shared = np.minimum(folds[one], folds[other]).sum(axis=1)
        fit = shared * (1 + similarity) >= similarity * (total[one] + total[other]) * (1 - 1e-6)
        bound = shared[fit] / np.maximum(total[one[fit]] + total[other[fit]] - shared[fit], 1e-9)
        found.append((one[fit], other[fit], bound))
    one, other, bound = (np.concatenate(column) for column in zip(*found))
    return one, other, bound


def _unsettled_pairs(banded: DataFrame, links: DataFrame, texts: DataFrame, weights: np.ndarray,
                     similarity: float, nearest: bool) -> DataFrame:
    """``(hub, member)``: all pairs that share a band, are in different classes so far and may be alike.

    With ``nearest``, only the most promising pair of every document in each place.
    """
    classes = stored(connected_components(banded.sparkSession, links, "hub", "member"), "near_duplicates")
    grouped = stored(banded.select("doc_id", "band")
                     .join(small_side(classes.withColumnRenamed("node", "doc_id")), "doc_id", "left")
                     .select("doc_id", "band", F.coalesce("component", "doc_id").alias("group")), "near_duplicates")
    # The only pair of a band of two has been compared.
    split = (grouped.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("group").alias("_a"),
                                         F.max("group").alias("_b")).filter("size > 2 AND _a != _b")
             .select("band", F.ceil(F.col("size") / TILE).cast("int").alias("sides")))
    rows = stored(grouped.join(split, "band"), "near_duplicates")
    needed = stored(rows.select("doc_id").distinct(), "near_duplicates")
    folded = stored(_folded(texts.join(small_side(needed), "doc_id").dropDuplicates(["doc_id"]), weights),
                    "near_duplicates")
    side = F.pmod(F.xxhash64("doc_id"), F.col("sides")).cast("int")
    tiled = (rows.withColumn("side", side)
             .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
             .withColumn("tile", F.xxhash64("band", F.least("side", "facing"), F.greatest("side", "facing"))))
    places = max(1, tiled.count() // TILE_ROWS)

    def paired(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        tile, side, group, total, doc = (table.column(c).to_numpy() for c in ("tile", "side", "group", "total", "doc_id"))
        folds = np.frombuffer(b"".join(table.column("folds").to_pylist()), dtype=np.float16).reshape(-1, FOLDS)
        one, other, bound = _possible_pairs(tile, side, group, total, folds.astype(np.float32), similarity)
        if nearest:
            order = np.argsort(-bound, kind="stable")
            ends = doc[np.concatenate([one[order], other[order]])]
            best = np.lexsort((np.tile(np.arange(len(order)), 2), ends))
            best = best[np.unique(ends[best], return_index=True)[1]] % max(len(order), 1)
            chosen = order[np.unique(best)]
            one, other = one[chosen], other[chosen]
        return pa.table({"hub": np.minimum(doc[one], doc[other]), "member": np.maximum(doc[one], doc[other])})

    return (tiled.select("doc_id", "group", "side", "tile").join(folded, "doc_id")
            .groupBy(F.pmod("tile", F.lit(places)).alias("place")).applyInArrow(paired, "hub bigint, member bigint")
            .distinct())


def near_duplicate_links(docs: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Links between near-duplicate texts, and the text that stands for each document.

    Returns ``(hub, member, similarity)`` between representatives of distinct
    texts, and ``(doc_id, first_id)`` for all documents with an id, where
    ``first_id`` is the least id among documents with the same words.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    weights = shingle_weights(texts)
    marks = stored(sketches(texts, weights), "near_duplicates")
    firsts = marks.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    members = stored(marks.select("doc_id", "key").distinct().join(firsts, "key").select("doc_id", "first_id"),
                     "near_duplicates")
    filled = marks.filter("key != 0").join(firsts.select(F.col("first_id").alias("doc_id"), "key", "copies"),
                                             ["doc_id", "key"])
    banded = stored(filled.dropDuplicates(["doc_id"]).select("doc_id", "copies", F.explode("bands").alias("band")),
                    "near_duplicates")
    # The hub is the text with the most copies, then the one with the least hash in one of four orders.
    first = F.min(F.struct(-F.col("copies"), F.xxhash64("doc_id", F.pmod("band", F.lit(4))), "doc_id"))
    hubs = (banded.groupBy("band").agg(first.alias("first"), F.count(F.lit(1)).alias("size")).filter("size > 1")
            .select("band", F.col("first.doc_id").alias("hub")))
    pairs = (banded.join(hubs, "band").filter("hub != doc_id")
             .select(F.least("hub", "doc_id").alias("hub"), F.greatest("hub", "doc_id").alias("member")).distinct())
    judged = stored(_compared(stored(pairs, "near_duplicates"), texts, weights), "near_duplicates")
    links = judged.filter(F.col("similarity") >= similarity)
    for nearest in (True, False):
        rest = _unsettled_pairs(banded, links, texts, weights, similarity, nearest)
        rest = stored(rest.join(judged, ["hub", "member"], "left_anti"), "near_duplicates")
        judged = judged.unionByName(stored(_compared(rest, texts, weights), "near_duplicates"))
        links = judged.filter(F.col("similarity") >= similarity)
    return links, members


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near duplicates of every document: ``doc_id, class_id, links``.

    ``class_id`` is the least id of the class, ``links`` the number of other
    distinct texts found to be at least ``similarity`` alike.  Texts with the same
    words are one text, whatever their case, spaces and punctuation.  Texts
    without words, null ones included, are one class.  Rows without an id are
    left out, and rows that repeat an id get one row.
    """
    links, members = near_duplicate_links(docs, similarity)
    ends = links.select(F.explode(F.array("hub", "member")).alias("first_id"))
    counts = ends.groupBy("first_id").agg(F.count(F.lit(1)).alias("links"))
    classes = connected_components(docs.sparkSession, links, "hub", "member").withColumnRenamed("node", "first_id")
    return (members.join(classes, "first_id", "left").join(counts, "first_id", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("component", "first_id")).alias("class_id"),
                                   F.max(F.coalesce("links", F.lit(0))).alias("links")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(load(spark, data_dir, "documents"))
