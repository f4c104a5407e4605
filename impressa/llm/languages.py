"""Language identification in two steps: the family of languages, then the language within it.

Both steps compare every two candidates with a linear support vector machine
over frequencies of three-byte sequences, and the candidate with the best
record wins.  Close relatives are thus told apart by machines that saw nothing
but the two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.tables import load, stored
from impressa.llm.words import text_bytes, text_parts

#: Buckets for the frequencies of three-byte sequences.
BUCKETS = 4096
#: About so many texts of each language are learned from, chosen by hash.
TEXTS_PER_LANGUAGE = 800
#: Texts, and bytes of text, whose frequencies are counted at once.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 256, 1 << 20
UNDETERMINED = "und"
#: Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

#: Bytes as the frequencies see them: lower-case letters, 0 for all other ASCII, the rest as they are.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[:128] = 0
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(1, 27)


def letter_frequencies(texts: pa.Array) -> np.ndarray:
    """Frequencies of hashed three-byte sequences, one row per text, over the whole text."""
    data, offsets = text_bytes(texts)
    code = _LETTER[data]
    before = np.concatenate([np.zeros(2, dtype=np.uint32), code])
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    bucket = ((before[:-2] * 40503 + before[1:-1] * 1009 + code) * np.uint32(2654435761)) >> np.uint32(20)
    counted = (code | before[1:-1]) > 0
    out = np.bincount(text[counted] * BUCKETS + bucket[counted], minlength=len(texts) * BUCKETS)
    out = out.reshape(len(texts), BUCKETS)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1) * 100


def _family(language: str) -> str:
    return _FAMILY_OF.get(language, language)


def learn(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict:
    """Fit the machines on ``(doc_id, text, lang)``.

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of ``doc_id``; rows without a text or a language are not.  Returns the
    languages and, for every pair of families and of languages within a family,
    the weights and the intercept.
    """
    labelled = labelled.filter("lang IS NOT NULL AND length(text) > 0")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    every = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max(1, n // texts_per_language))]) \
        if counts else F.lit(None)
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), every[F.col("lang")]) == 0) if counts else labelled.limit(0)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch, size=BYTES_AT_ONCE, rows=TEXTS_AT_ONCE):
                rows = pa.array(list(letter_frequencies(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("lang"), rows], ["lang", "frequencies"])

    sample = stored(chosen.select("text", "lang").mapInArrow(measured, "lang string, frequencies array<double>"),
                    "languages").select("lang", array_to_vector("frequencies").alias("features")).coalesce(4).cache()
    languages = sorted(counts)
    families = sorted({_family(x) for x in languages})
    rivals = [([x for x in languages if _family(x) == a], [x for x in languages if _family(x) == b], a, b)
              for a, b in combinations(families, 2)]
    rivals += [([a], [b], a, b) for a, b in combinations(languages, 2) if _family(a) == _family(b)]
    machines = {}
    for ones, others, a, b in rivals:
        pair = sample.filter(F.col("lang").isin(ones + others)).withColumn(
            "label", F.col("lang").isin(ones).cast("double"))
        fitted = LinearSVC(maxIter=15, regParam=0.01, standardization=False).fit(pair)
        machines[a, b] = fitted.coefficients.toArray().astype(np.float32), float(fitted.intercept)
    sample.unpersist()
    return {"languages": languages, "families": families, "machines": machines}


def _contest(names: list[str], margins: dict, rows: int) -> np.ndarray:
    """Share of won comparisons of every name: margins as odds, averaged over its rivals."""
    won = np.ones((rows, len(names)))
    for i, a in enumerate(names):
        rivals = [1 / (1 + np.exp(-4 * (margins[a, b] if (a, b) in margins else -margins[b, a])))
                  for b in names if b != a]
        if rivals:
            won[:, i] = np.mean(rivals, axis=0)
    return won


def predict(texts: pa.Array, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence of every text; undetermined if no language was learned."""
    if not model["languages"]:
        return np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
    names, scores = [], []
    for part in text_parts(pa.RecordBatch.from_arrays([texts], ["text"]), size=BYTES_AT_ONCE, rows=TEXTS_AT_ONCE):
        rows = letter_frequencies(part.column("text")).astype(np.float32)
        margins = {pair: rows @ weights + intercept for pair, (weights, intercept) in model["machines"].items()}
        of_family = _contest(model["families"], margins, len(rows))
        best = of_family.argmax(axis=1)
        name, score = np.full(len(rows), UNDETERMINED, dtype=object), np.zeros(len(rows))
        for i, family in enumerate(model["families"]):
            inside = [x for x in model["languages"] if _family(x) == family]
            record = _contest(inside, margins, len(rows))
            mine = best == i
            name[mine] = np.array(inside, dtype=object)[record.argmax(axis=1)][mine]
            score[mine] = (of_family[:, i] * record.max(axis=1))[mine]
        names.append(name)
        scores.append(score)
    return np.concatenate(names or [np.empty(0, object)]), np.concatenate(scores or [np.empty(0)])


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), judged from the whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned.  Columns with those names are replaced.
    """
    kept = docs.drop("lang_pred", "lang_score")

    @F.pandas_udf("struct<name string, score double>")
    def judged(texts):
        import pandas as pd

        name, score = predict(pa.array(texts, pa.string(), from_pandas=True), model)
        return pd.DataFrame({"name": name, "score": score})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = kept.withColumn("_guess", judged("text"))
    return guess.withColumn("lang_pred", F.when(lettered, F.col("_guess.name")).otherwise(UNDETERMINED)).withColumn(
        "lang_score", F.when(lettered, F.col("_guess.score")).otherwise(0.0)).drop("_guess")


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(held_out("doc_id", 4, 2), F.lit(False)))
    found = identify(docs.drop("lang"), learn(docs.filter("NOT held_out").select("doc_id", "text", "lang")))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
