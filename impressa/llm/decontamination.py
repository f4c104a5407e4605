"""Finding benchmark passages in training documents, also with words replaced.

Texts are cut into words.  A spaced seed hashes some words of a short window and
leaves the others open, so a replaced word breaks only the seeds that look at
it.  Seeds shared by a document and a benchmark item line the two up; the words
around the hit are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.tables import load, small_side, stored

#: Word offsets that each seed compares, within windows of SPAN words.
MASKS = ((0, 1, 3, 5, 7, 8), (0, 2, 3, 4, 7, 8), (0, 1, 2, 5, 6, 8))
SPAN = 9
#: Items with fewer words than a window, but at least so many, are looked for with all their words in a row.
SHORTEST = 5
#: The compared stretch in words, and the share of them that must be equal.
STRETCH = 20
SIMILARITY = 0.8
#: Words by which the two texts may slip against each other within a stretch.
SLIP = 2


def words(text: str) -> Column:
    """Lower-case runs of letters and digits, with an empty word where the text begins or ends otherwise."""
    return F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+")


def _seeds(texts: DataFrame, short: list[int], *keys: str) -> DataFrame:
    """One row per seed of ``_words``: the keys, the first word it looks at and its hash.

    Besides the spaced seeds there is one for every run of words as long as one of ``short``.
    """
    hashed = texts.select(*keys, F.transform("_words", lambda w: F.xxhash64(w)).alias("_words"))

    def placed(span: int, masks: list[tuple[int, ...]]) -> DataFrame:
        last = F.size("_words") - span
        starts = hashed.select(*keys, "_words", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("_at"))
        seeds = F.array(*[F.xxhash64(F.lit(n), *[F.col("_words")[F.col("_at") + k] for k in mask])
                          for n, mask in enumerate(masks, span - SPAN)])
        return starts.select(*keys, "_at", F.explode(seeds).alias("_seed")).filter("_at IS NOT NULL")

    seeds = placed(SPAN, list(MASKS))
    for words_in_row in short:
        seeds = seeds.unionByName(placed(words_in_row, [tuple(range(words_in_row))]))
    return seeds


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    Returns ``doc_id, item_id, start_word, similarity``: where the item would
    begin in the document, and the largest share of equal words in a stretch of
    20 words (the whole item if it is shorter).  Pairs of 0.8 or more are
    returned, once each.  Items of five to eight words are found where all their
    words follow each other.  Case and punctuation do not count.  Null texts and
    items under five words, which any text may hold, match nothing; rows with a
    null id are left out.
    """
    items = stored(benchmark.filter("item_id IS NOT NULL")
                   .select("item_id", F.filter(words("text"), lambda w: w != "").alias("_words"))
                   .filter(F.size("_words") >= SHORTEST), "overlaps")
    lengths = items.select(F.size("_words").alias("n")).filter(F.col("n") < SPAN).distinct().collect()
    short = sorted(row["n"] for row in lengths)
    item_seeds = _seeds(items.withColumn("_length", F.size("_words")), short, "item_id", "_length")
    seeds = stored(item_seeds.withColumnRenamed("_at", "_item_at").distinct(), "overlaps")
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    hits = (_seeds(texts.select("doc_id", words("text").alias("_words")), short, "doc_id")
            .join(small_side(seeds), "_seed")
            .select("doc_id", "item_id", "_length", (F.col("_at") - F.col("_item_at")).alias("_start")).distinct())
    by_doc = stored(hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "_length", "_start"))
                                               .alias("_hits")), "overlaps")
    windows = F.expr(f"""transform(_hits, h -> struct(h.item_id, h._start, slice(_words,
        greatest(h._start - {SLIP}, 0) + 1,
        greatest(h._length + 2 * {SLIP} + least(h._start - {SLIP}, 0), 0)) AS _window))""")
    lined_up = (texts.join(by_doc, "doc_id").select("doc_id", words("text").alias("_words"), "_hits")
                .select("doc_id", F.explode(windows).alias("_hit")).select("doc_id", "_hit.*"))
    compared = (lined_up.join(small_side(items), "item_id")
                .select("doc_id", "item_id", "_start", _similarity().alias("similarity")))
    best = F.max(F.struct("similarity", (-F.col("_start")).alias("_first"))).alias("_best")
    return (compared.filter(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("_best._first")).alias("start_word"), "_best.similarity"))


def _similarity() -> Column:
    """Largest share of equal words in a stretch of the item and the document's window beside it."""
    before = f"least(_start - {SLIP}, 0)"  # words that the window lacks because the document begins later
    beside = f"slice(_window, greatest(k + {before}, 0) + 1, greatest({2 * SLIP + 1} + least(k + {before}, 0), 0))"
    stretch = f"least({STRETCH}, size(_words))"
    return F.expr(f"""
        array_max(transform(sequence(0, size(_words) - {stretch}), first -> aggregate(
            slice(transform(_words, (word, k) -> int(array_contains({beside}, word))), first + 1, {stretch}),
            0, (n, equal) -> n + equal))) / {stretch}""")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per such document: ``doc_id``, how many items it shares a
    passage with, and the closest match.
    """
    pairs = benchmark_overlaps(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return pairs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("items"), F.max("similarity").alias("similarity"))
