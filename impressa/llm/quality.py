"""Text quality from a short list of readable rules.

Small decision trees over statistics of the text propose rules: every path from
a root to a node is a conjunction of comparisons.  A logistic regression with a
lasso penalty gives most rules no weight, and those left become one Spark column
expression, which can be read, stored and run without a model server.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.languages import held_out
from impressa.llm.tables import load, small_side, stored

#: About so many labelled texts are learned from, chosen by hash.
LABELLED_TEXTS = 6000
TREES, DEPTH = 20, 3
PENALTY = 0.002

Rule = tuple[tuple[int, str, float], ...]


def statistics(text: str) -> dict[str, Column]:
    """Statistics of a whole text; those of an empty or null text are 0."""
    body = F.coalesce(F.col(text), F.lit(""))
    words, lines = F.split(body, " "), F.split(body, "\n")
    size, count = F.greatest(F.length(body), F.lit(1)), F.size(words)
    marks = F.length(F.translate(body, "#&$%*<>{}[]|\\~^=_@+/", ""))
    return {
        "log_length": F.log1p(F.length(body)),
        "word_length": F.length(body) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.log1p(F.length(body) / F.size(lines)),
        "symbols": 1 - marks / size,
        "digits": 1 - F.length(F.translate(body, "0123456789", "")) / size,
        "stops": 1 - F.length(F.translate(body, ".,", "")) / size,
        "shouts": 1 - F.length(F.translate(body, "!?", "")) / size,
        "capitals": 1 - F.length(F.translate(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "")) / size,
    }


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by an array of its statistics, ``_statistics``."""
    found = F.array(*[c.cast("double") for c in statistics(text).values()])
    return docs.withColumn("_statistics", found).drop(text)


def tree_rules(described: str) -> list[Rule]:
    """All paths of a forest, from Spark's description of it."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, str, float]]] = []
    for line in described.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(found[2]), found[3], float(found[4])))]
            rules[tuple(sorted(p[1] for p in path))] = None
    return list(rules)


def rule_holds(rule: Rule) -> Column:
    value = lambda k: F.col("_statistics")[k]
    return reduce(Column.__and__, [value(k) <= x if sign == "<=" else value(k) > x for k, sign, x in rule])


def learn_rules(labelled: DataFrame, texts: int = LABELLED_TEXTS) -> tuple[float, list[tuple[Rule, float]]]:
    """Fit the rules on ``(doc_id, text, label)``: the intercept, and each rule with its weight.

    About ``texts`` rows are used, chosen by a hash of ``doc_id``.  Rows without a
    label are not.  If only one label occurs, or none, there are no rules.
    """
    labelled = labelled.filter("label IS NOT NULL")
    every = max(1, labelled.count() // texts)
    sample = stored(measure(labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0))
                    .select(F.col("label").cast("double").alias("label"), "_statistics"), "quality").coalesce(4).cache()
    ones, rows = sample.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not rows or ones in (0, rows):
        sample.unpersist()
        return (4.0 if ones else -4.0) if rows else 0.0, []
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, minInstancesPerNode=5).fit(
        sample.select("label", array_to_vector("_statistics").alias("features")))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        sample.unpersist()
        return 0.0, []
    held = F.array(*[rule_holds(r).cast("double") for r in rules])
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(
        sample.select("label", array_to_vector(held).alias("features")))
    sample.unpersist()
    weights = fitted.coefficients.toArray()
    return float(fitted.intercept), [(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6]


def score(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """The rules as one expression over ``_statistics``, between 0 and 1."""
    total = reduce(Column.__add__, [F.when(rule_holds(r), w).otherwise(0.0) for r, w in rules], F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from learning.

    Returns ``doc_id, held_out, score, predicted``.
    """
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    apart = F.coalesce(held_out("doc_id", 3, 1), F.lit(False))
    labels = stored(load(spark, data_dir, "labels").filter(~apart).select("doc_id", F.col("quality").alias("label")),
                    "quality")
    rules = learn_rules(docs.join(small_side(labels), "doc_id"))
    scored = measure(docs.withColumn("held_out", apart)).select("doc_id", "held_out", score(*rules).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
