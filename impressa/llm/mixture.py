"""Mixing sources to target weights without sorting the documents.

Every document has a fixed hash.  A source that must give a share of its words
takes the documents whose hash lies under a threshold.  The threshold is found
from histograms: words are summed per source and range of hashes, the range in
which the budget runs out is split again, and so on until it holds one
document.  A source that must give more than it has takes all its documents a
whole number of times, and the rest by threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impressa.llm.tables import load, small_side, stored

#: Bits of the hash that each histogram resolves: 4,096 ranges a source.
RANGE_BITS = 12
#: A document is taken at most this many times.
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    ``sizes`` has ``(source, source_size)`` and ``weights`` ``(source, weight)``,
    one row per source each; a null source is a source.  Targets follow the
    weights but stop at ``most_copies`` times the source's size, and what is
    cut off goes to the other sources by weight.  Both tables hold one row per
    source, so the windows below run over that list only.
    """
    known = (sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
             .drop("_source").withColumn("_most", F.col("source_size") * F.lit(float(most_copies))))
    filling = Window.orderBy(F.col("_most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # Sources fill up in the order of _most / weight.  The level is what one unit of
    # weight gets once the sources before this one are full.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (known.withColumn("_level", level)
            .withColumn("_open", F.col("_level") * F.col("weight") <= F.col("_most"))
            .withColumn("_level", F.min(F.when(F.col("_open"), F.struct(F.col("_most") / F.col("weight"), "_level")))
                        .over(everything)["_level"])
            .select("source", "source_size",
                    F.least(F.col("_most"), F.col("_level") * F.col("weight")).alias("target")))


def source_cuts(sizes: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """What each source gives: whole passes, and the hash range in which its last pass ends.

    ``sizes`` has ``(doc_id, source, size)``; ``weights`` has ``(source, weight)``
    with weights above 0, one row for each source to mix.  Null or negative
    sizes count as 0.  The result has one row per source for :func:`take`.
    """
    docs = stored(sizes.select(_hash(seed).alias("_hash"), "source",
                               F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("bigint").alias("size")),
                  "mixture")
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = stored(source_targets(totals, weights, most_copies)
                  .withColumn("_whole", whole.cast("bigint"))
                  .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
                  .withColumn("_range", F.lit(None).cast("bigint")), "mixture")
    shift, shared = 64, 2
    while shift > 0 and shared > 1:
        finer = max(0, shift - RANGE_BITS)
        cuts, shared = _refine(docs, cuts, shift, finer)
        shift = finer
    return cuts.withColumn("_shift", F.lit(shift))


def take(docs: DataFrame, cuts: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how many times the mix takes each row.

    The words taken from a source miss its target by half a document at most.
    Rows that repeat a ``doc_id`` within a source are taken together.  A source
    without words gives none; rows of a source without a weight are dropped.
    Columns of ``docs`` with those three names are replaced.
    """
    place = F.expr("shiftright(_place, _shift)")
    last_pass = F.col("_range").isNull() | (place < F.col("_range")) | ((place == F.col("_range")) & F.col("_closer"))
    copies = F.when(F.col("source_size") > 0, F.col("_whole") + last_pass.cast("bigint")).otherwise(F.lit(0))
    kept = docs.drop("source_size", "target", "copies")
    return (kept.withColumn("_place", _hash(seed))
            .join(small_side(cuts.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source")))
            .select(*[F.col(f"`{c}`") for c in kept.columns], "source_size", "target", copies.alias("copies")))


def _hash(seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed))


def _refine(docs: DataFrame, cuts: DataFrame, shift: int, finer: int) -> tuple[DataFrame, int]:
    """Find the finer range in which each source's budget runs out; also the most rows in such a range."""
    inside = docs.join(small_side(cuts.select(F.col("source").alias("_source"), "_range")),
                       F.col("source").eqNullSafe(F.col("_source")))
    if shift < 64:
        inside = inside.filter(F.shiftright("_hash", shift) == F.col("_range"))
    histogram = (inside.groupBy("source", F.shiftright("_hash", finer).alias("_range"))
                 .agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_docs")))
    running = Window.partitionBy("source").orderBy("_range")
    rest = cuts.select(F.col("source").alias("_source"), "_rest", F.col("_range").alias("_was"))
    over = (histogram.withColumn("_sum", F.sum("_words").over(running))
            .join(small_side(rest), F.col("source").eqNullSafe(F.col("_source")))
            .filter(F.col("_sum") >= F.col("_rest"))
            .groupBy("source").agg(F.min(F.struct("_range", "_words", "_sum", "_docs")).alias("_cut"))
            .withColumnRenamed("source", "_source"))
    before = F.col("_cut._sum") - F.col("_cut._words")
    found = stored(cuts.drop("_range", "_closer", "_docs")
                   .join(over, F.col("source").eqNullSafe(F.col("_source")), "left")
                   .withColumn("_range", F.col("_cut._range"))
                   .withColumn("_closer", F.col("_cut._sum") - F.col("_rest") < F.col("_rest") - before)
                   .withColumn("_docs", F.col("_cut._docs"))
                   .withColumn("_rest", F.when(F.col("_cut").isNotNull(), F.col("_rest") - before)
                               .otherwise(F.col("_rest"))).drop("_source", "_cut"), "mixture")
    return found, found.agg(F.max("_docs")).first()[0] or 0


def weights_in_turn(docs: DataFrame, turns: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for every source: sources in order of their names, null last, take turns."""
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(turns)))
    return docs.select("source").distinct().select(
        "source", F.array(*map(F.lit, turns))[turn.cast("int")].alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document.

    Sources in order of their names, null last, weigh 5, 2, 1 and so on again.
    Returns ``doc_id, size, source_size, target, taken``.
    """
    docs = load(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    mixed = take(sizes, source_cuts(sizes, weights_in_turn(docs)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
