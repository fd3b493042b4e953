"""The whole pipeline on a small folder: what it writes can be read back as the text that was packed."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    r = random.Random(12)
    words = ["".join(r.choice("abcdeéß") for _ in range(r.randint(2, 7))) for _ in range(2_000)]
    texts = [" ".join(r.choice(words) for _ in range(r.randint(20, 900))) for _ in range(40)]
    copy, passage = texts[3] + " more", " ".join(r.choice(words) for _ in range(30))
    texts += [copy, None, "", "12 34", texts[5][:400] + "\n" + passage + "\n" + texts[6][:300], "a <|endoftext|> b 😀"]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "xx", "src0", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("item-1", passage)], "item_id STRING, text STRING").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_ids_decode_to_the_packed_texts(spark, folder, monkeypatch):
    entered = {}

    def packing(spark, docs, sf_dir):
        entered.update({r["doc_id"]: r["text"] for r in docs.collect()})
        return corpus_pipeline.training_sequences(spark, docs, sf_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("packing", packing)])
    result = corpus_pipeline.run(spark, folder)
    pieces = result.collect()
    decode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode
    found = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and p["start"] == len(found.setdefault(p["doc_id"], []))
        found[p["doc_id"]] += ids
    assert all(ids[-1] == 1 for ids in found.values())
    assert {i: decode(ids[:-1], skip_special_tokens=False) for i, ids in found.items()} == entered
    # A copy, a text without letters and one with a benchmark passage are gone; all others stay.
    assert set(entered) == {*range(40), 45}
    lengths = {p["length"] for p in pieces}
    assert all(n & (n - 1) == 0 and n <= 2048 for n in lengths)
    folders = {os.path.basename(os.path.dirname(f)) for f in result.inputFiles()}
    assert folders == {f"length={n}" for n in lengths}
