"""Steps that return whole documents keep further columns, whatever these are called."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyfold.llm.decontamination import without_benchmark
from tallyfold.llm.line_chunks import without_repeated_lines
from tallyfold.llm.near_duplicates import without_near_duplicates

NAMES = ["text_key", "row", "left", "copies", "from", "chunk", "removed_lines", "node", "words", "item_id", "document", "dropped", "bad", "a.b"]
PASSAGE = "\n".join(f"made up line {i} of a passage that two texts hold" for i in range(30))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, PASSAGE), (2, PASSAGE), (3, "a text of its own with some words"), (None, None), (4, "")]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").select("*", *[F.lit(n).alias(n) for n in NAMES])


def kept(out, docs):
    rows = [r.asDict() for r in out.select(*[f"`{c}`" for c in docs.columns]).collect()]
    assert all(r[n] == n for r in rows for n in NAMES)
    return {r["doc_id"]: r["text"] for r in rows}


def test_repeated_lines(docs):
    out = kept(without_repeated_lines(docs, count_as="cut"), docs)
    assert out[1] == PASSAGE and len(out[2]) < len(PASSAGE) and out[None] is None and out[4] == "" and len(out) == 5


def test_near_duplicates(docs):
    assert kept(without_near_duplicates(docs), docs).keys() == {1, 3, None, 4}


def test_benchmark(spark, docs):
    items = spark.createDataFrame([(7, "text of its own with some")], "item_id BIGINT, text STRING")
    assert kept(without_benchmark(docs, items), docs).keys() == {1, 2, None, 4}
