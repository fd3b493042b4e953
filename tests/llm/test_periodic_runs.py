"""Runs of repeated phrases against trying every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tallyfold.llm.periodic_runs import collapse_runs, lyndon_array, run_report, word_runs


def all_runs(words, shortest=6, times=4):
    found, n = [], len(words)
    for q in range(1, n // times + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            size = i + q - start
            part = words[start:start + size]
            if i > start and size >= max(shortest, times * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                found.append((start, size, q))
            i += i == start
    return sorted(found)


def random_words(rng):
    words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(50))]
    if words and rng.random() < 0.6:
        a, p = rng.randrange(len(words)), rng.randrange(1, 6)
        words = [w if i < a else words[min(len(words) - 1, a + (i - a) % p)] for i, w in enumerate(words)]
    return words


def test_lyndon_arrays(spark):
    rng = random.Random(1)
    for _ in range(2_000):
        w = [rng.randrange(3) for _ in range(rng.randrange(20))]
        w = [sorted(set(w)).index(x) for x in w]
        # A place's Lyndon word ends where the next smaller suffix begins.
        ends = [next((j for j in range(i + 1, len(w)) if w[j:] < w[i:]), len(w)) for i in range(len(w))]
        assert lyndon_array(w) == [e - i for i, e in enumerate(ends)]


@pytest.mark.parametrize("times", [3, 4])
def test_runs_of_random_words(times):
    rng = random.Random(2)
    for _ in range(2_000):
        words = random_words(rng)
        assert word_runs(np.array([ord(w) for w in words], np.int64), 6, times) == all_runs(words, 6, times)


def test_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(random_words(rng)) for _ in range(300)]
    texts += [None, "", " \t\n", "a a " * 9, "\x0bx\ny\r" * 8, "no run here", " ".join(["so"] * 200_000), "A a " * 3 + "a a a a"]
    rows = [(i // 2, t, "clash", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, runs STRING, period INT")
    got = sorted((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in collapse_runs(docs).collect())
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 1_000 else [(0, len(words), 1)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        expected.append((doc_id, len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert got == sorted(expected)


def test_report(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c c c c c c d d d d d d d d"), (2, None)], "doc_id BIGINT, text STRING")
    one, two = run_report(docs).orderBy("doc_id").collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(one) == (1, 3, 1, 8, 2, 4000, sha("1,8,2\n9,6,1\n15,8,1\n"), sha("x a b c d"))
    assert tuple(two) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert run_report(docs.limit(0)).collect() == []
