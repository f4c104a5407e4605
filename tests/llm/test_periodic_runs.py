"""Runs of words against a search of every period, on small texts made up for the tests."""

from __future__ import annotations

import random

from impressa.llm import periodic_runs


def plain(words, shortest=12):
    """Every maximal stretch of every period that has no smaller one."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(shortest, 2 * period) and not any(
                    all(words[k] == words[k - less] for k in range(start + less, end)) for less in range(1, period)):
                found.append((start, length, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def odd_texts():
    rnd = random.Random(7)
    texts = [[rnd.choice("ab") for _ in range(rnd.randrange(60))] for _ in range(150)]
    texts += [[rnd.choice("abcdefgh") for _ in range(9)] * rnd.randrange(1, 5) + [rnd.choice("abc") for _ in range(20)]
              for _ in range(60)]
    words = ["a", "ab"]
    while len(words[-1]) < 200:  # Fibonacci words hold as many runs as any
        words.append(words[-1] + words[-2])
    return texts + [list(words[-1]), ["x"] * 300, (["x"] * 9 + ["y"]) * 12, list("abcabcabcabd")]


def test_all_runs_of_a_stretch_are_found():
    for words in odd_texts():
        ids = [ord(w) for w in words]
        assert sorted(periodic_runs.stretch_runs(ids, 2), key=lambda r: (r[0], r[2])) == plain(words, 2)


def test_texts_are_cut_down_to_one_period(spark):
    texts = [" \n".join(words) for words in odd_texts()] + [None, "", " \t", "é b " * 30, " lead " + "c d " * 9]
    rows = [(k, text, "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(3, texts[3], "again")], "doc_id bigint, text string, runs string")
    found = periodic_runs.find_runs(docs.repartition(2)).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = plain(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert row.n_words == len(words)
    assert periodic_runs.find_runs(docs.filter("false")).count() == 0
