"""Licence notices in made-up texts, against a search of every block."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import licenses

ROWS = "doc_id BIGINT, text STRING"


def words_of(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def every_block(text, threshold=0.8):
    """Places of the phrases, labels and best score, by trying every block of every template."""
    words, labels, score, starts = words_of(text), set(), 0.0, []
    for label, phrase in licenses.PHRASES:
        p = phrase.split()
        starts += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    if starts:
        labels, score = {s[1] for s in starts}, 1.0
    for label, name, wording in licenses.NOTICES:
        template = words_of(wording)
        reach, distinct = math.ceil(licenses.SLACK * len(template)), set(template)
        for i in range(len(words)):
            block = words[i:i + reach]
            share = len(distinct & set(block))
            if share >= math.ceil(threshold * len(distinct)) and f" {name} " in f" {' '.join(block)} ":
                labels.add(label)
                score = max(score, share / len(distinct))
    return sorted(starts), sorted(labels), score


def made_up_texts():
    """Notices whole, shortened, with foreign words between and at either end of a text."""
    r = random.Random(5)
    texts = [None, "", "?!", "gnu", "license " * 300, "Under the MIT license. " * 3]
    for _, _, wording in licenses.NOTICES:
        for lost in (0, 0.1, 0.2, 0.3):
            kept = [w for w in wording.split() if r.random() >= lost]
            for _ in range(int(lost * 20)):
                kept.insert(r.randrange(len(kept) + 1), r.choice(["the", "license", "foreign", "words"]))
            around = [" ".join(r.choice(["of", "software", "plain", "free", "any"]) for _ in range(r.choice([0, 3, 60]))) for _ in range(2)]
            texts.append(f"{around[0]} {' '.join(kept)} {around[1]}")
    return texts


def found(frame):
    return {
        r["doc_id"]: (sorted((s["at"], s["label"]) for s in r["starts"]), r["labels"], pytest.approx(r["score"]))
        for r in licenses.find_notices(frame).collect()
    }


def test_every_matching_block_is_found(spark):
    texts = made_up_texts()
    expected = {i: e for i, t in enumerate(texts) if (e := every_block(t))[1]}
    assert 20 < len(expected) < len(texts) - 5
    assert found(spark.createDataFrame(list(enumerate(texts)), ROWS).withColumn("words", F.lit(1)).repartition(4)) == expected


def test_labels_do_not_depend_on_other_documents(spark):
    texts = made_up_texts()[6::3]
    others = [(1000 + i, w) for i, w in enumerate(["gnu foundation redistribute hereby granted"] * 50 + ["published terms later"] * 200)]
    alone = found(spark.createDataFrame(list(enumerate(texts)), ROWS))
    assert found(spark.createDataFrame([*enumerate(texts), *others], ROWS)) == alone


def test_related_licences_have_their_own_labels(spark):
    headers = [(i, wording) for i, (_, _, wording) in enumerate(licenses.NOTICES)]
    got = found(spark.createDataFrame(headers, ROWS))
    assert {i: labels for i, (_, labels, _) in got.items()} == {i: [label] for i, (label, _, _) in enumerate(licenses.NOTICES)}


def test_summary_per_document(spark, tmp_path):
    rows = [(1, "Under the MIT License, under the mit-license"), (1, "CC BY-NC"), (2, None), (None, "cc by nc")]
    spark.createDataFrame(rows, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, licenses.license_labels(spark, str(tmp_path)).collect()), key=str)
    assert got == [
        (1, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0), (1, 8, 2, 0, 4, "mit", "mit", 1.0), (2, 0, 0, None, None, "", "", 0.0),
        (None, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0),
    ]
    assert licenses.find_notices(spark.createDataFrame([], ROWS)).count() == 0
