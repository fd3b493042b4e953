"""Pairs found by rare shingles against all pairs, on invented texts around one shared passage."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyfold.llm.rare_shingles import pairs_between_groups


def shingles(text):
    w = text.split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_every_alike_pair_between_groups_is_found(spark):
    r = random.Random(8)
    fresh = lambda n: " ".join(str(r.random()) for _ in range(n))
    passage = fresh(60)
    rows = [(i, f"{passage} {fresh(40)}") for i in range(80)]
    # Copies of some with more and more of their own words at the end, from nearly equal to unlike.
    rows += [(100 + i, f"{rows[i][1]} {fresh(2 * i)}") for i in range(30)]
    rows += [(200, ""), (201, "one two"), (202, "one two"), (203, None)]
    group = {i: i - i % 2 if i < 80 else i for i, _ in rows}
    sets = {i: shingles(t or "") for i, t in rows}
    alike = {
        (a, b) for a in sets for b in sets
        if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    }
    texts = spark.createDataFrame(rows, "node BIGINT, text STRING").repartition(3)
    groups = spark.createDataFrame(list(group.items()), "node BIGINT, group BIGINT")
    found = {(p["a"], p["b"]) for p in pairs_between_groups(texts, groups, 75).collect()}
    assert len(alike) > 10 and alike <= found
    # The passage alone, three fifths of most texts, pairs none of them.
    assert len(found) < 40
    assert pairs_between_groups(texts.filter(F.lit(False)), groups, 75).count() == 0
