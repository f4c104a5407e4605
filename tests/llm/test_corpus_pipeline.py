"""The stages of the corpus pipeline, on small documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LETTERS = {"en": "theandiswr", "fr": "leauxoique"}


def sentence(rnd, lang="en", words=60):
    return " ".join("".join(rnd.choice(LETTERS[lang]) for _ in range(rnd.randrange(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with nulls, empty, repeated and long texts, two texts under one id, and a benchmark."""
    rnd = random.Random(6)
    path = str(tmp_path_factory.mktemp("corpus"))
    item = sentence(rnd, words=25)
    rows = [(k, sentence(rnd, lang), lang, f"s{k % 3}") for k, lang in enumerate(["en", "fr"] * 30)]
    rows += [(100, None, "en", "s1"), (101, "", None, "s1"), (102, "12 ##", None, None), (103, rows[0][1], None, "s2"),
             (104, rows[1][1] + " end", "fr", None), (0, sentence(rnd), "en", "s0"), rows[5], (None, sentence(rnd), None, "s0"),
             (105, sentence(rnd, words=30_000), "en", "s1"), (106, sentence(rnd) + " " + item, "en", "s1")]
    table = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCUMENTS)
    table.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts(df):
    return sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in df.collect())


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    every = texts(docs)
    assert texts(known) == [r for r in every if r[0] not in (100, 101, 102)]
    assert known.filter("lang IS NULL").count() == 0

    single = corpus_pipeline.keep_one_of_near_duplicates(spark, known, folder)
    left = texts(single)
    assert len(left) == len(set(left)) == known.count() - 3  # two near copies and a repeated row
    assert [k for k, _ in left].count(0) + [k for k, _ in left].count(103) == 2
    assert (-1, ) in {r[:1] for r in left}

    clean = corpus_pipeline.drop_benchmark_passages(spark, single, folder)
    assert texts(clean) == [r for r in left if r[0] != 106]

    mixed = corpus_pipeline.mix_sources(spark, clean, folder)
    assert set(texts(mixed)) <= set(texts(clean)) and mixed.columns == docs.columns

    placed = corpus_pipeline.place_in_shards(spark, mixed, folder)
    assert texts(placed) == texts(mixed) and {"shard", "slot"} <= set(placed.columns)


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.count() == 0
        docs = result if stage is corpus_pipeline.place_in_shards else result.select(docs.columns)
