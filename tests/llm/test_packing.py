"""Packing: every token in one place, and no padding."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from impressa.llm import packing


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("count,longest", [(0, 9), (1, 3000), (4, 5), (60, 2048), (3000, 900), (500, 9000)])
def test_places_cover_texts_and_fill_sequences(count, longest):
    lengths = np.random.default_rng(count).integers(1, longest, count)
    text, start, length, sequence, offset = packing.places(lengths)
    assert (length > 0).all()
    for group, at, whole in ((text, start, lengths), (sequence, offset, None)):
        order = np.lexsort((at, group))
        group, ends = group[order], (at + length)[order]
        follows = np.append(False, group[1:] == group[:-1])[:len(group)]
        assert (at[order] == np.where(follows, np.append(0, ends[:-1])[:len(ends)], 0)).all()
        totals = np.bincount(group, length[order], minlength=count if whole is not None else 0).astype(int)
        if whole is not None:
            assert (totals == whole).all()
        else:
            assert all(t == 2048 or t & (t - 1) == 0 for t in totals if t) and totals.sum() == lengths.sum()
    if count == 3000:
        assert len(text) <= count + 1.1 * (sequence.max() + 1)  # about one text is cut for every sequence


def test_word_by_word_ids_equal_those_of_whole_texts(definition):
    rnd = random.Random(3)
    signs = [32, 10, 39, 44, 45, 48, 65, 74, 115, 116, 0x130, 0x301, 0x30c, 0x3a3, 0x85, 0x2028, 0xc9, 0xdf, 0xac00, 0xfb1d]
    texts = ["", None, "  It's  WE'LL, end. ", "<|endoftext|> a<|startoftext|>b", "Élan ß. ǰ J̌"]
    texts += ["".join(chr(rnd.choice(signs)) for _ in range(40)) for _ in range(500)]
    encoder = packing.WordTokenizer(definition)
    ids, counts = encoder.encode(pa.array(texts))
    expected = [e.ids for e in encoder.full.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [k for e in expected for k in e]
    assert encoder.encode(pa.array([None, ""], pa.string()))[1].tolist() == [0, 0]


def test_documents_can_be_put_together_again(spark, definition):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice(["word", "Other,", "ünder", "x1"]) for _ in range(rnd.choice([0, 5, 300, 4000])))
             for _ in range(60)] + [None, "same", "same"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    pieces = packing.packed_documents(docs.repartition(3), definition).collect()
    encoder = packing.WordTokenizer(definition).full
    for k, text in enumerate(texts):
        mine = sorted((r for r in pieces if r.doc_id == k), key=lambda r: r.start)
        expected = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist() == expected
        assert {r.doc_tokens for r in mine} == {len(expected)}
        assert [r.start for r in mine] == [sum(len(q.ids) // 4 for q in mine[:n]) for n in range(len(mine))]
    totals = {}
    for r in pieces:
        totals[r.sequence_id] = totals.get(r.sequence_id, 0) + r.length
    assert all(t == 2048 or t & (t - 1) == 0 for t in totals.values())
    assert packing.packed_documents(docs.filter("false"), definition).count() == 0
