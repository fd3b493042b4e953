"""Toxic spans on made-up sentences with invented insults."""

from __future__ import annotations

import random

import pytest

from tallyfold.llm.toxic_spans import document_toxicity, learn_toxicity, tag_toxic_spans

PLAIN = "the a river stone walks slowly under green hills and bright morning light while children sing old songs near water".split()
# Invented for this test.
INSULTS = ["blorkhead", "blorkheads", "blorkheaded", "snivelgrub", "snivelgrubby"]


def sentence(rng, toxic):
    words = [rng.choice(PLAIN) + rng.choice(["", "", "s", "ly"]) for _ in range(rng.randrange(8, 40))]
    for _ in range(2 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(1_200)]
    # A copied clean text with a toxic label must not make its words toxic.
    rows += [(2_000 + i, "lanterns glow softly " + "." * i, 1) for i in range(40)]
    labelled = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    return learn_toxicity(labelled, labelled)


def test_new_texts_and_new_forms(spark, model):
    rng = random.Random(5)
    rows = [(i, sentence(rng, i % 2), i % 2) for i in range(200)] + [(201, "the river BLORKHEADISH snivelgrubs sing", 1), (202, "lanterns glow softly", 0)]
    got = {r["doc_id"]: r["score"] for r in tag_toxic_spans(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, score INT"), model).collect()}
    right = [(got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows]
    assert sum(right) >= 0.98 * len(rows) and all(right[-2:])


def test_places_of_spans(spark, model):
    text = "İ the river, " + "blorkhead snivelgrub! " + "and green hills " * 20 + "blorkheads"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, ""), (None, "12 34"), (4, "hills " * 100_000 + "blorkhead")], "doc_id BIGINT, text STRING")
    rows = tag_toxic_spans(docs, model).collect()
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in rows}
    assert [text[a:b] for a, b in spans[1]] == ["blorkhead snivelgrub", "blorkheads"]
    assert spans[2] == spans[3] == spans[None] == [] and len(rows) == 6
    assert spans[4] == [(600_000, 600_009)]
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert tag_toxic_spans(docs.limit(0), model).collect() == []


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, None, 1), (2, "x", None)], "doc_id BIGINT, text STRING, toxic INT")
    rows = tag_toxic_spans(none.select("doc_id", "text"), learn_toxicity(none, none)).collect()
    assert {(r["doc_id"], r["score"]) for r in rows} == {(1, 0.5), (2, 0.5)}


def test_held_out_documents(spark, sf_small):
    scored = document_toxicity(spark, sf_small).join(spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id").toPandas()
    clean = scored[scored.held_out & (scored.toxic == 0)]
    toxic = scored[scored.held_out & (scored.toxic == 1)]
    assert (clean.predicted == 0).mean() >= 0.95
    # Some labels of the small tables have no sign in the text.
    assert toxic.score.mean() > clean.score.mean() + 0.3
