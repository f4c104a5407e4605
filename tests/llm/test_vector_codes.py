"""Vector codes against plain k-means, on small vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from impressa.llm import vector_codes

VECTORS = "vec_id bigint, embedding array<double>, label int, code string"


def plain(rows, parts=8, entries=16, rounds=6):
    """Every part measured against every entry in every round."""
    kept = sorted((r[0], [math.floor(4096 * x) for x in r[1]]) for r in rows
                  if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    size = len(kept[0][1]) // parts
    cut = [(k, [tuple(v[p * size:(p + 1) * size]) for p in range(parts)]) for k, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(v):
        return [min(range(len(books[p])), key=lambda e: (distance(v[p], books[p][e]), e)) for p in range(parts)]

    for _ in range(rounds):
        chosen = [nearest(v) for _, v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for (_, v), c in zip(cut, chosen) if c[p] == e]
                if mine:
                    books[p][e] = tuple(sum(column) // len(mine) for column in zip(*mine))
    codes = {k: bytes(nearest(v)) for k, v in cut}
    errors = {k: sum(distance(v[p], books[p][codes[k][p]]) for p in range(parts)) for k, v in cut}
    return codes, errors, books


@pytest.mark.parametrize("count", [5, 400])
def test_codes_match_plain_k_means(spark, count):
    rnd = np.random.default_rng(count)
    centres = rnd.normal(size=(12, 16)) / 3
    rows = [(3 * k, (centres[k % 12] + rnd.normal(size=16) / 9).round(2).tolist(), k % 3 or None, "x") for k in range(count)]
    rows += [(7000, rows[0][1], 1, "x"), (7001, None, 1, "x"), (7002, [None] * 16, 1, "x"),
             (7003, [math.nan] + [0.0] * 15, 1, "x"), (7004, [-math.inf] + [0.0] * 15, 1, "x")]
    codes, errors, books = plain(rows)
    found, codebooks = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(3))
    found = found.collect()
    assert {r.vec_id: bytes(r.code) for r in found} == codes
    assert {r.vec_id: r.error for r in found} == errors
    assert codebooks.tolist() == [[list(e) for e in book] for book in books]


def test_bounds_spare_most_distances():
    rnd = np.random.default_rng(1)
    vectors = rnd.integers(-2000, 2000, (500, 2, 4))
    history = rnd.integers(-2000, 2000, (1, 2, 16, 4))
    first = vector_codes.assign(vectors, np.zeros((500, 2), vector_codes.BOUNDS), history)
    history = np.concatenate([history, history + 1])
    second = vector_codes.assign(vectors, first, history)
    assert (second["own_round"] == 0).mean() > 0.9
    measured = vector_codes.assign(vectors, np.zeros((500, 2), vector_codes.BOUNDS), history)
    assert (measured["entry"] == second["entry"]).all()


def test_no_vectors_and_vectors_of_two_lengths(spark):
    found, codebooks = vector_codes.compress(spark.createDataFrame([(1, None, 2, "x")], VECTORS))
    assert found.count() == 0 and codebooks.size == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 8, 2, "x"), (2, [0.5] * 16, 2, "x")], VECTORS))
