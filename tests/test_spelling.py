"""Spelling variants against trying out every edit of every word."""

from __future__ import annotations

import random

from tallyfold.operators.spelling import spelling_variants


def expected(counts, min_length, ratio):
    n = {w: c for w, c in counts.items() if len(w) >= min_length}
    letters = {c for w in n for c in w}
    out = {}
    for w, c in n.items():
        near = {w[:i] + w[i + 1:] for i in range(len(w))}
        near |= {w[:i] + x + w[i:] for i in range(len(w) + 1) for x in letters}
        near |= {w[:i] + x + w[i + 1:] for i in range(len(w)) for x in letters}
        near |= {w[:i] + w[i + 1] + w[i] + w[i + 2:] for i in range(len(w) - 1)}
        found = [v for v in near if v in n and n[v] >= ratio * c]
        if found:
            best = min(found, key=lambda v: (-n[v], v.encode()))
            out[w] = (c, best, n[best])
    return out


def found(spark, counts, *args):
    rows = spark.createDataFrame(list(counts.items()), "word STRING, count BIGINT")
    return {r[0]: tuple(r)[1:] for r in spelling_variants(rows, *args).collect()}


def test_random_words(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé𝒶") for _ in range(rng.randrange(1, 8))): rng.choice([1, 2, 5, 20, 60, 500]) for _ in range(900)}
    for min_length, ratio in ((1, 2), (4, 10)):
        assert found(spark, counts, min_length, ratio) == expected(counts, min_length, ratio)


def test_swaps_ties_and_lengths(spark):
    counts = {"thier": 2, "their": 40, "thiers": 40, "abcde": 1, "abcdz": 10, "abcdé": 10, "word": 1, "words": 99, "wrods": 9, "x" * 9_000: 50, "x" * 8_999: 5}
    got = found(spark, counts, 5, 10)
    assert got["thier"] == (2, "their", 40)
    assert got["abcde"] == (1, "abcdz", 10)
    assert got["wrods"] == (9, "words", 99)
    assert got["x" * 8_999][2] == 50
    assert "word" not in got and len(got) == 4


def test_no_words(spark):
    assert found(spark, {"": 5}, 5, 10) == {}
