"""Corpus operators against plain versions of the same job, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from impressa.llm import (archives, decontamination, fingerprints, languages, main_text, mixture, near_duplicates,
                          quality, repeated_text, sharding)

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rnd, words=40, letters="abcdefghij"):
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randrange(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Long, short, empty, missing, repeated and slightly changed texts."""
    rnd = random.Random(11)
    base = [sentence(rnd, rnd.choice([3, 40, 200])) for _ in range(30)]
    changed = base[1].split()
    changed[len(changed) // 2] = "replaced"
    passage = sentence(rnd, 60)
    return base + [base[0], base[0], " ".join(changed), base[2] + " " + passage, passage + " " + base[3], "", None,
                   "é" * 130, "é" * 131, "par " * 400]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k * 3, t, "en", f"s{k % 4}" if k % 7 else None, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_repeated_strings_match_a_plain_search(docs, texts, nothing):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[k * 3] = bytes(b for b, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(docs).collect()} == want
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_copies_and_near_copies_share_a_class(docs, nothing):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert len(found) == docs.count()
    assert found[90] == found[93] == found[0] == 0
    assert found[105] == found[108]  # an empty and a missing text
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_chains_of_near_copies_are_one_class(spark):
    rnd = random.Random(5)
    rows, shingles = [], []
    for chain in range(8):
        words = sentence(rnd, 200).split()
        for step in range(25):
            rows.append((len(rows), " ".join(words)))
            shingles.append({tuple(words[k:k + 5]) for k in range(196)})
            at = rnd.randrange(0, 190)
            words[at:at + 10] = sentence(rnd, 10).split()
    expected = list(range(len(rows)))
    for b in range(len(rows)):
        for a in range(b):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if e == high else e for e in expected]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(expected))


def test_every_pair_of_a_band_that_may_be_alike_is_kept():
    rnd = np.random.default_rng(3)
    folds = rnd.integers(0, 3, (60, 4)).astype(np.float32)
    total, group = folds.sum(axis=1), rnd.integers(0, 20, 60)
    tile, side = np.repeat([1, 2, 3], 20), np.repeat([0, 0, 0, 1, 2, 2], 10)
    one, other, _ = near_duplicates._possible_pairs(tile, side, group, total, folds, 0.8)
    expected = {(a, b) for b in range(60) for a in range(b) if tile[a] == tile[b] and group[a] != group[b]
                and (tile[a] != 2 or side[a] != side[b])
                and np.minimum(folds[a], folds[b]).sum() >= 0.8 * np.maximum(folds[a], folds[b]).sum() - 1e-6}
    assert set(zip(one.tolist(), other.tolist())) == expected


def test_samples_agree_as_often_as_texts_are_alike():
    words = [f"w{k}" for k in range(400)]
    other = [f"x{k}" if k % 40 == 0 else w for k, w in enumerate(words)]
    pair = pa.array([" ".join(words), " ".join(other)])
    weights = np.ones(near_duplicates.BUCKETS, dtype=np.float32)
    text, shingle, count, _ = near_duplicates._weighted_shingles(pair)
    samples = near_duplicates._samples(text, shingle, count.astype(np.float32), 2)
    exact = near_duplicates._similarities(pair.slice(0, 1), pair.slice(1, 1), weights)[0]
    shingles = [{tuple(t[k:k + 5]) for k in range(396)} for t in (words, other)]
    assert exact == pytest.approx(len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1]))
    assert abs((samples[0] == samples[1]).mean() - exact) < 0.25


def test_benchmark_passages_are_found_with_words_replaced(spark, nothing):
    rnd = random.Random(4)
    item = sentence(rnd, 30).split()
    swapped = [w if k % 9 else "other" for k, w in enumerate(item)]
    rows = [(1, sentence(rnd) + " " + " ".join(item) + "."), (2, " ".join(swapped).upper() + " " + sentence(rnd)),
            (3, sentence(rnd, 90)), (4, None), (5, ""), (6, " ".join(item[:6])),
            (10, sentence(rnd) + "; Who wrote the very first novel? " + sentence(rnd)), (11, "Who wrote the first very novel")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (12, "who wrote the very first novel?")],
                                  "item_id bigint, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(rows, "doc_id bigint, text string"), items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7), (10, 12)}
    assert decontamination.benchmark_overlaps(nothing, items).count() == 0


def test_mix_meets_its_targets(spark, nothing):
    rnd = random.Random(2)
    rows = [(k, rnd.choice(["a", "a", "a", "b", None]), rnd.randrange(0, 50)) for k in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    cuts = mixture.source_cuts(sizes, mixture.weights_in_turn(sizes))
    taken = mixture.take(sizes.withColumn("target", F.lit("clash")), cuts)
    per = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("words"), F.max("copies"),
                                      F.first("target").alias("target"), F.first("source_size").alias("own")).collect()
    assert sum(r.target for r in per) == pytest.approx(sum(r[2] for r in rows))
    assert all(abs(r.words - r.target) <= 50 and r.target <= 3 * r.own and r[2] <= 3 for r in per)
    empty = nothing.select("doc_id", "source", F.lit(0).alias("size"))
    assert mixture.take(empty, mixture.source_cuts(empty, mixture.weights_in_turn(empty))).count() == 0


def test_shards_are_even_and_can_be_traced_back(docs, nothing):
    placed = sharding.shard_rows(docs.withColumn("slot", F.lit("clash")), shards=7, key=5).collect()
    ids = sorted(r.doc_id for r in placed)
    assert {(r.shard, r.slot) for r in placed} == {(k % 7, k // 7) for k in range(len(ids))}
    numbers = [sharding.row_of_slot(r.shard, r.slot, len(ids), shards=7, key=5) for r in placed]
    assert sorted(numbers) == list(range(len(ids)))
    assert sharding.shard_rows(nothing).count() == 0


def test_fingerprints_add_up_and_edits_follow_the_next_document(docs, texts, nothing):
    one, two, both, turned = fingerprints.fingerprints(pa.array(["a b.\n", "c d.\n", "a b.\nc d.\n", "c d.\na b."]))
    assert ((one + two) == both).all() and (both == turned).all() and (one != two).any()
    order = [t or "" for t in reversed(texts)]
    want = []
    for k, text in enumerate(order):
        third = len(text) // 3
        edited = text[:len(text) - third] + order[(k + 1) % len(order)][:third]
        want.append((3 * (len(order) - 1 - k), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = fingerprints.edit_fingerprints(docs)
    assert {tuple(r)[:3] for r in found.collect()} == set(want)
    assert fingerprints.edit_fingerprints(nothing).count() == 0


def test_archives_come_back_whole(spark, tmp_path):
    long = "<p>" + "text " * 300
    rows = [(1, "http://a", long), (2, None, long), (3, "http://c d", "short"), (4, "x", "short"), (5, "y", None),
            (6, "z", "é" * 5000)]
    archives.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_path}/out")
    found = {r.record_id.split(":")[-1]: r for r in archives.read_archives(spark, f"{tmp_path}/out").collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        record, payload = found[str(page_id)], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record.record_type == ("revisit" if page_id == 1 else "response")
        assert record.payload is None if page_id == 1 else bytes(record.payload) == payload
    assert found["1"].refers_to.endswith(":2")


def test_damaged_archives_are_refused():
    import zstandard

    good = archives._record(1, "http://a", hashlib.sha1(b"x").hexdigest(), 1, None, b"x", "1970-01-01T00:00:00Z")
    assert len(list(archives._records(zstandard.compress(good)))) == 1
    for bad in (good[:-1], good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"WARC-Day")):
        with pytest.raises(ValueError):
            list(archives._records(zstandard.compress(bad)))


def test_main_text_leaves_out_what_surrounds_the_article():
    story = "A long sentence of the story that goes on for a while, as stories do. " * 4
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><div class="content"><h1>Title &amp; more</h1><p>{story}
      <p>Short.</p><form><input>Sign up</form><p>{story}</p></div><aside>Also read</aside>
      <div id="comments"><p>{story}</p></div><footer>&copy; us</footer>"""
    line = " ".join(story.split())
    assert main_text.main_text(page) == f"Title & more\n{line}\nShort.\n{line}"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>menu</nav>") == ""


def test_main_text_keeps_all_parts_of_an_article():
    long, short = "A long sentence of the story goes on. " * 20, "A short part ends the story here. " * 4
    expected = f"Title\n{long.strip()}\n{short.strip()}"
    parts = f"<h1>Title</h1><section><p>{long}</p></section><section><p>{short}</p></section>"
    assert main_text.main_text(f"<body><div>Site</div><article>{parts}</article></body>") == expected
    lead = f"<body><div class=story><p>{short}</p><div class=body><p>{long}</p></div></div></body>"
    assert main_text.main_text(lead) == f"{short.strip()}\n{long.strip()}"


def test_main_text_is_kept_inside_elements_with_misleading_names():
    long, short = "A long sentence of the story goes on. " * 20, "A short part ends the story here. " * 4
    for name in ("content no-sidebar", "has-comments", "search-results"):
        comments = f"<div id=comments><p>{short}</p></div>"
        for tag in ("article", "div"):
            page = f"<body><div class='{name}'><{tag}><h1>Title</h1><p>{long}</p></{tag}>{comments}</div></body>"
            assert main_text.main_text(page) == f"Title\n{long.strip()}"


def test_main_text_keeps_parts_named_after_their_headings():
    long, short = "A long sentence of the story goes on. " * 20, "A short part ends the story here. " * 4
    parts = f"""<h1>Title</h1><p>{long}</p><h2 id="related-work">Related work</h2><p class="share-price">{short}</p>
        <section id="social-effects"><h2>Social effects</h2><p>{short}</p></section>"""
    comments = f"<div class='comment-list'><p>{short}</p></div><div class=related-posts><p>{short}</p></div>"
    expected = f"Title\n{long.strip()}\nRelated work\n{short.strip()}\nSocial effects\n{short.strip()}"
    assert main_text.main_text(f"<body><article>{parts}{comments}</article></body>") == expected
    for name in ("discussion", "responses"):
        page = f"<body><div class=story>{parts}</div><div id={name}><p>{short}</p></div></body>"
        assert main_text.main_text(page) == expected


def test_languages_are_told_apart_on_held_out_texts(spark):
    rnd = random.Random(8)
    letters = {"en": "theandiswr", "de": "schungeitd", "fr": "leauxoique", "es": "ciondelosa"}
    rows = [(k, sentence(rnd, 30, letters[lang]), lang) for k, lang in enumerate(list(letters) * 60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = languages.learn(table.filter("doc_id < 160"))
    found = languages.identify(table.filter("doc_id >= 160"), model)
    assert found.filter("lang = lang_pred").count() >= 0.95 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ## 4")], "doc_id bigint, text string")
    assert {(r.lang_pred, r.lang_score) for r in languages.identify(odd, model).collect()} == {("und", 0.0)}
    unknown = languages.learn(table.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.lang_score) for r in languages.identify(table, unknown).collect()} == {("und", 0.0)}
    assert languages.identify(table.filter("false"), model).count() == 0
    long = "".join(rnd.choice(letters["fr"] + " ") for _ in range(3_000_000))
    assert languages.predict(pa.array([long, "", long]), model)[0].tolist()[::2] == ["fr", "fr"]


def test_quality_rules_hold_on_held_out_texts(spark):
    rnd = random.Random(9)
    rows = [(k, sentence(rnd) if k % 2 else sentence(rnd).replace(" ", "### "), k % 2) for k in range(400)]
    table = spark.createDataFrame(rows + [(900, None, None)], "doc_id bigint, text string, label int")
    rules = quality.learn_rules(table.filter("doc_id < 300"))
    scored = quality.measure(table).select("doc_id", "label", quality.score(*rules).alias("score"))
    late = scored.filter("doc_id BETWEEN 300 AND 399")
    assert late.filter("(score >= 0.5) = (label = 1)").count() >= 95
    assert scored.filter("score BETWEEN 0 AND 1").count() == 401


def test_texts_are_compressed_for_joins(spark):
    from impressa.llm.repeated_text import _packed, _unpacked

    texts = ["a long line, " * 50, "", None, "Île-de-France"]
    rows = _packed(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert len(rows[0]["packed"]) < 100
    assert [_unpacked(pa.scalar(r["size"]), pa.scalar(r["packed"], pa.binary())).decode() for r in rows] == [t or "" for t in texts]
