"""Counts and vocabulary summaries per folder, at every level."""

from __future__ import annotations

import collections
import random

from conftest import rows
from tallyfold.operators.words import path_folders, word_count_by_folder_level
from tallyfold.plans.vocabularies import add_vocabularies, distinct_words_by

PATHS = ["/a/b/c.txt", "/a/b/d.txt", "/a/e.txt", "/f.txt", "g.txt", "a/g.txt", "a//h.txt", "/A/b/c.txt", "/é x/i.txt"]


def folders(path):
    return {"", *(path[:i] for i, c in enumerate(path) if c == "/")}


def lines(n=400, words=60):
    r = random.Random(2)
    return [(r.choice(PATHS), " ".join(r.choice(["", *(f"w{i}" for i in range(words))]) for _ in range(r.randrange(5)))) for _ in range(n)] + [("/empty/x.txt", "  ")]


def tokens(line):
    stripped = line.rstrip(" ")
    return stripped.split(" ") if stripped else [""] if line == "" else []


def test_counts_per_level(spark):
    made = lines()
    expected = collections.Counter((f, w) for p, line in made for f in folders(p) for w in tokens(line))
    got = word_count_by_folder_level(spark.createDataFrame(made, "path STRING, line STRING"))
    assert {(r["folder"], r["word"]): r["count"] for r in got.collect()} == expected


def test_summaries_answer_without_the_text(spark, scratch):
    made = lines(3_000, 5_000)
    stored = f"{scratch}/vocabularies"
    df = spark.createDataFrame(made, "path STRING, line STRING")
    add_vocabularies(df.filter("path < '/a/c'"), stored)
    before = spark.read.parquet(stored).count()
    # Files stored earlier are neither read again nor stored twice.
    add_vocabularies(df.withColumn("line", df.line), stored)
    assert 0 < before < spark.read.parquet(stored).count() == len(PATHS) + 1
    got = {r["folder"]: (r["files"], r["distinct_words"]) for r in distinct_words_by(spark, stored, path_folders(), "folder").collect()}
    names = {f for p, _ in made for f in folders(p)}
    assert set(got) == names
    for f in names:
        inside = [(p, line) for p, line in made if f in folders(p)]
        exact = len({w for _, line in inside for w in tokens(line)})
        assert got[f][0] == len({p for p, _ in inside})
        assert abs(got[f][1] - exact) <= 0.05 * exact
    assert got["/empty"] == (1, 0)
    assert rows(spark.read.parquet(stored).groupBy("path").count().filter("count > 1")) == []
