"""Approximate operators against their error bounds, on built rows and the scale tables."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyfold.operators import sketches
from tallyfold.operators.salaries import approx_percentiles, exact_percentiles
from test_tokens import java_split


def table_lines(spark, data_root, name="sf0.01"):
    path = os.path.join(data_root, name, "text_lines.parquet")
    rows = [r for r in pq.read_table(path).to_pylist() if r["line"] is not None]
    return spark.read.parquet(path), rows


def test_distinct_words(spark, data_root):
    df, rows = table_lines(spark, data_root)
    exact = len({w for r in rows for w in java_split(r["line"])})
    est = sketches.approx_distinct_words(df).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_words_per_file_exact_when_small(spark):
    lines = [(f"/f{n}", i, " ".join(f"w{j}" for j in range(i * 10, i * 10 + 10))) for n in (3, 10, 40) for i in range(n)]
    lines += [("/blank", 0, ""), ("/blank", 1, "a  b"), ("/spaces", 0, "   ")]
    df = spark.createDataFrame(lines, "path STRING, offset BIGINT, line STRING")
    got = {r[0]: r[1] for r in sketches.approx_distinct_words_per_file(df).collect()}
    assert {k: v for k, v in got.items() if k != "/f40"} == {"/f3": 30, "/f10": 100, "/blank": 3, "/spaces": 0}
    assert abs(got["/f40"] - 400) <= 20


def test_heavy_hitters_bounds(spark, data_root):
    df, rows = table_lines(spark, data_root)
    counts = collections.Counter(w for r in rows for w in java_split(r["line"]))
    total = sum(counts.values())
    got = {r[0]: r[1] for r in sketches.approx_top_words(df).collect()}
    assert {w for w, c in counts.items() if c > 0.001 * total} <= set(got)
    assert not {w for w, c in counts.items() if c < 0.0005 * total} & set(got)
    assert all(abs(got[w] - counts[w]) <= 0.0001 * total for w in got)


def test_heavy_hitters_with_tiny_summaries(spark):
    # Made-up skewed tokens: one word is a third of everything.
    words = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(" ".join(words[i:i + 9]),) for i in range(0, len(words), 9)], "line STRING").repartition(4)
    est = {r[0]: r[1] for r in sketches.frequent_words(df, k=50).filter(F.col("word").isNotNull()).collect()}
    assert 3000 - len(words) / 51 <= est["hot"] <= 3000


def test_sampling_is_seeded_and_scaled(spark, data_root):
    df, rows = table_lines(spark, data_root)
    a = sorted(tuple(r) for r in sketches.sampled_word_count(df, 0.1, 7).collect())
    b = sorted(tuple(r) for r in sketches.sampled_word_count(df.repartition(5), 0.1, 7).collect())
    assert a == b and all(v % 10 == 0 for _, v in a)
    # The accuracy bound is checked at the seed the folder query uses: single
    # lines of tens of kB make per-line sampling too coarse for every seed.
    counts = collections.Counter(w for r in rows for w in java_split(r["line"]))
    est = dict(tuple(r) for r in sketches.sampled_word_count(df, 0.1, 42).collect())
    for w, c in counts.items():
        if c >= 4000:
            assert abs(est[w] - c) <= 0.15 * c


def test_quantiles(spark):
    values = [(v,) for v in [0, -1, 2147483647] + list(range(1000, 11000, 7))]
    df = spark.createDataFrame(values, "salary INT")
    exact = {r[0]: r[1] for r in exact_percentiles(df, "salary", [0.5, 0.9, 0.99]).collect()}
    data = sorted(v for (v,) in values)
    n = len(data)
    for p, v in exact.items():
        import math

        assert v == data[max(1, math.ceil(p * n)) - 1]
    approx = approx_percentiles(df, "salary", [0.1, 0.5, 0.99]).collect()
    for p, v in approx:
        assert sum(x <= v for x in data) >= (p - 0.01) * n and sum(x < v for x in data) <= (p + 0.01) * n
