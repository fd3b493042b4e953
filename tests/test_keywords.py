"""Monthly keywords against a plain computation of every word's score."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

from tallyfold.operators.keywords import monthly_keywords


def expected(lines, n):
    counts = collections.defaultdict(collections.Counter)
    for month, line in lines:
        stripped = line.rstrip(" ")
        counts[month].update(stripped.split(" ") if stripped else [""] if line == "" else [])
    total, size = sum(counts.values(), collections.Counter()), sum(c.total() for c in counts.values())
    out = []
    for month, own in counts.items():
        c, d, scored = own.total(), size - own.total(), []
        for word, a in own.items():
            b = total[word] - a
            if a * d > b * c:
                e, f = (a + b) * c / (c + d), (a + b) * d / (c + d)
                scored.append((-2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)), word.encode(), a))
        out += [(month, rank, w.decode(), a, -s) for rank, (s, w, a) in enumerate(sorted(scored)[:n], 1)]
    return sorted(out)


def random_lines():
    r = random.Random(8)
    months = [dt.date(2026, m, 1) for m in (1, 2, 5)]
    return [(r.choice(months), " ".join(r.choice(["", "the", "Of"] + [f"w{i}" for i in range(r.randrange(1, 90))]) for _ in range(r.randrange(9)))) for _ in range(900)]


def test_scores_ranks_and_ties(spark):
    lines = random_lines()
    got = sorted(tuple(r) for r in monthly_keywords(spark.createDataFrame(lines, "month DATE, line STRING").repartition(5), 20).collect())
    want = expected(lines, 20)
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert all(math.isclose(g[4], w[4], rel_tol=1e-9) for g, w in zip(got, want))


def test_one_month_has_no_others_to_differ_from(spark):
    lines = spark.createDataFrame([(dt.date(2026, 1, 1), "a b")], "month DATE, line STRING")
    assert monthly_keywords(lines).collect() == [] and monthly_keywords(lines.limit(0)).collect() == []


def test_each_task_keeps_only_its_best_words(spark):
    plan = monthly_keywords(spark.createDataFrame(random_lines(), "month DATE, line STRING"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
