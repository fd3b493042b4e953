"""Exact copies, near-duplicate files and file families, against brute force on built rows."""

from __future__ import annotations

import random

from conftest import rows
from tallyfold.operators import similarity as sim


def test_duplicate_files(spark):
    df = spark.createDataFrame(
        [("/b", b"x"), ("/a", b"x"), ("/c", b"y"), ("/d", b"x"), ("/e", b"")],
        "path STRING, content BINARY",
    )
    assert rows(sim.duplicate_files(df)) == [("/a", "/a", 3), ("/b", "/a", 3), ("/d", "/a", 3)]


def test_connected_groups(spark):
    long = "x" * 45
    lines = [
        ("/a", f"  {long}1  "), ("/b", f"{long}1"),     # a-b share a line after trimming
        ("/b", f"{long}2"), ("/c", f"{long}2"),         # b-c
        ("/d", "short shared"), ("/e", "short shared"),  # too short: no link
        ("/f", f"{long}3"), ("/g", f"{long}3"), ("/h", f"{long}3"),
        ("/i", f"{long}4"),
    ]
    df = spark.createDataFrame(lines, "path STRING, line STRING")
    got = rows(sim.connected_groups(sim.line_links(df)))
    assert got == [
        ("/a", "/a", 3), ("/b", "/a", 3), ("/c", "/a", 3),
        ("/f", "/f", 3), ("/g", "/f", 3), ("/h", "/f", 3),
    ]


def test_files_are_linked_once_and_only_by_shared_lines(spark):
    lines = [(f"/{p}", f"{n}" + "x" * 45) for p in "abc" for n in range(3)] + [("/a", "y" * 45), ("/d", "z" * 45), ("/d", "z" * 45)]
    got = rows(sim.line_links(spark.createDataFrame(lines, "path STRING, line STRING")))
    assert got == [("/a", "/a"), ("/a", "/b"), ("/a", "/c")]


def test_long_chain_converges(spark):
    long = "y" * 50
    lines = [(f"/p{i:03d}", f"{long}{i}") for i in range(30)] + [(f"/p{i + 1:03d}", f"{long}{i}") for i in range(29)]
    df = spark.createDataFrame(lines, "path STRING, line STRING")
    got = rows(sim.connected_groups(sim.line_links(df)))
    assert len(got) == 30 and {g for _, g, _ in got} == {"/p000"}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_near_duplicates_against_brute_force(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(300)]
    base = [rnd.choice(vocab) for _ in range(400)]
    files = {"/base": base, "/copy": list(base), "/edited": base[:390] + ["zz"] * 10, "/half": base[:200] + [rnd.choice(vocab) for _ in range(200)]}
    for i in range(6):
        files[f"/other{i}"] = [rnd.choice(vocab) for _ in range(300)]
    files["/tiny"] = ["a", "b", "c"]
    lines = []
    for path, toks in files.items():
        for n, start in enumerate(range(0, len(toks), 17)):
            lines.append((path, n + 1, " ".join(toks[start:start + 17])))
    df = spark.createDataFrame(lines, "path STRING, line_no BIGINT, line STRING")
    got = {(r[0], r[1]): r[2] for r in sim.near_duplicate_pairs(sim.shingles(sim.file_tokens(df))).collect()}
    sh = {p: {tuple(t[i:i + 5]) for i in range(len(t) - 4)} for p, t in files.items() if len(t) >= 5}
    names = sorted(sh)
    exact = {(a, b): jaccard(sh[a], sh[b]) for i, a in enumerate(names) for b in names[i + 1:]}
    assert {k for k, j in exact.items() if j >= 0.9} <= set(got)
    assert all(exact[k] >= 0.5 and abs(got[k] - exact[k]) <= 0.1 for k in got)
    assert all(a < b for a, b in got)


def test_tokens_are_numbered_through_the_file(spark):
    df = spark.createDataFrame([("/f", 1, "a b"), ("/f", 2, "   "), ("/f", 3, ""), ("/f", 4, "c")], "path STRING, line_no BIGINT, line STRING")
    got = rows(sim.file_tokens_in_order(df))
    assert got == [("/f", 0, "a"), ("/f", 1, "b"), ("/f", 2, ""), ("/f", 3, "c")]


def test_long_chain_needs_few_rounds(spark):
    long = "z" * 50
    n = 200
    lines = [(f"/q{i:04d}", f"{long}{i}") for i in range(n)] + [(f"/q{i + 1:04d}", f"{long}{i}") for i in range(n - 1)]
    df = spark.createDataFrame(lines, "path STRING, line STRING")
    got = rows(sim.connected_groups(sim.line_links(df)))
    assert len(got) == n and {g for _, g, _ in got} == {"/q0000"}


def test_copy_groups_expand_to_all_pairs(spark):
    rnd = random.Random(9)
    vocab = [f"v{i}" for i in range(500)]
    base = [rnd.choice(vocab) for _ in range(300)]
    near = base[:295] + ["x1", "x2", "x3", "x4", "x5"]
    files = {f"/copy{i}": base for i in range(4)}
    files.update({f"/near{i}": near for i in range(2)})
    files["/other"] = [rnd.choice(vocab) for _ in range(300)]
    lines = [(p, 1, " ".join(t)) for p, t in files.items()]
    df = spark.createDataFrame(lines, "path STRING, line_no BIGINT, line STRING")
    got = {(r[0], r[1]): r[2] for r in sim.near_duplicate_pairs(sim.shingles(sim.file_tokens(df))).collect()}
    names = sorted(p for p in files if p != "/other")
    expected_pairs = {(a, b) for i, a in enumerate(names) for b in names[i + 1:]}
    assert set(got) == expected_pairs
    assert all(got[(a, b)] == 1.0 for a, b in got if a[:5] == b[:5])
    assert all(0.85 <= v <= 1.0 for v in got.values())


def test_shingles_across_small_batches(spark):
    words = {p: [f"{p}{i % 7}" for i in range(n)] for p, n in (("a", 23), ("b", 4), ("c", 5), ("d", 12))}
    df = spark.createDataFrame([(p, i, w) for p, ws in words.items() for i, w in enumerate(ws)], "path STRING, t BIGINT, word STRING")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        got = sim.shingles(df, order=("t",)).groupBy("path").count().collect()
    finally:
        spark.conf.set(setting, before)
    runs = {p: len({tuple(ws[i:i + 5]) for i in range(len(ws) - 4)}) for p, ws in words.items()}
    assert dict(map(tuple, got)) == {p: n for p, n in runs.items() if n}


def test_shingles_from_global_positions_agree(spark):
    df = spark.createDataFrame(
        [("/f", 1, "a b c"), ("/f", 2, "   "), ("/f", 3, "d"), ("/f", 4, "e f g"), ("/g", 1, "a b c d e")],
        "path STRING, line_no BIGINT, line STRING",
    )
    by_line = rows(sim.shingles(sim.file_tokens(df)))
    by_index = rows(sim.shingles(sim.file_tokens_in_order(df), order=("t",)))
    assert by_line == by_index and len([p for p, _ in by_line if p == "/f"]) == 3
