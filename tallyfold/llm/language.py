"""Language of each document from a conditional random field over its words.

Every word gets a language label.  Its affixes, letter n-grams and the word
itself (the lexicon) speak for each language, learned transitions say how
seldom neighbouring words change language, and forward-backward turns both
into a probability per word.  A document's language is the one with the
greatest sum, so texts that switch languages are judged by all their words.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import read_table

LETTERS = re.compile(r"[^\W\d_]+")
#: Hashed features, words in a sequence, and words whose scores a task remembers.
FEATURES, SEQUENCE, REMEMBERED = 1 << 17, 64, 600_000
#: Labelled documents of each language, and words of each document, that training reads at most.
TRAINING_DOCUMENTS, TRAINING_WORDS = 1_000, 64
UNDETERMINED = "und"


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-cased word: itself, affixes of 1 to 3 letters and its 3-grams."""
    edged = f"<{word}>"
    parts = ["=" + word, edged[:2], edged[:3], edged[:4], edged[-2:], edged[-3:], edged[-4:]]
    parts += ["*" + edged[i:i + 3] for i in range(len(edged) - 2)]
    return [zlib.crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def label_chances(
    scores: np.ndarray, filled: np.ndarray, transitions: np.ndarray, with_changes: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences: chance of each label, and expected label changes if asked for.

    ``scores`` is (sequences, words, labels), ``filled`` marks real words;
    padding stands behind them.
    """
    weight = np.exp(scores - scores.max(axis=2, keepdims=True)) * filled[..., None] + (~filled)[..., None]
    move = np.exp(transitions)
    n, length, labels = scores.shape
    ahead, back = np.empty_like(weight), np.ones_like(weight)
    ahead[:, 0] = weight[:, 0] / weight[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        step = (ahead[:, t - 1] @ move) * weight[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    changes = np.zeros((labels, labels))
    for t in range(length - 2, -1, -1):
        real = filled[:, t + 1, None]
        coming = back[:, t + 1] * weight[:, t + 1]
        step = np.where(real, coming @ move.T, 1.0)
        back[:, t] = step / step.sum(axis=1, keepdims=True)
        if not with_changes:
            continue
        joint = ahead[:, t, :, None] * move * coming[:, None, :]
        joint *= real[..., None] / joint.sum(axis=(1, 2), keepdims=True)
        changes += joint.sum(axis=0)
    chances = ahead * back
    return chances / chances.sum(axis=2, keepdims=True) * filled[..., None], changes


def train(samples: list[tuple[str, str]], rounds: int = 60) -> dict:
    """Fit the field to (text, language) samples by gradient ascent.

    Halves of two samples are joined into one sequence, so that the
    transitions are learned from text that changes language.
    """
    labels = sorted({lang for _, lang in samples})
    if not labels:
        return {"labels": [], "weights": np.zeros((FEATURES, 1), np.float32), "transitions": np.zeros((1, 1))}
    number = {lang: i for i, lang in enumerate(labels)}
    half = SEQUENCE // 2
    words: dict[str, int] = {}
    runs = []
    for text, lang in samples:
        found = [words.setdefault(w, len(words)) for w in LETTERS.findall(text.lower())[:TRAINING_WORDS]]
        runs += [(found[i:i + half], number[lang]) for i in range(0, len(found), half)]
    order = np.random.Generator(np.random.PCG64(3)).permutation(len(runs))
    n = (len(runs) + 1) // 2
    word, truth = np.zeros((n, SEQUENCE), np.int64), np.zeros((n, SEQUENCE), np.int64)
    filled = np.zeros((n, SEQUENCE), bool)
    for k, r in enumerate(order):
        found, lang = runs[r]
        row = k // 2
        at = int(filled[row].sum())
        word[row, at:at + len(found)], truth[row, at:at + len(found)], filled[row, at:at + len(found)] = found, lang, True
    lists = [word_features(w) for w in words]
    features = np.concatenate([np.array(x) for x in lists]) if lists else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    begins = np.cumsum([0, *[len(x) for x in lists]])[:-1]
    known = np.eye(len(labels))[truth] * filled[..., None]
    pairs = filled[:, 1:] & filled[:, :-1]
    seen = np.zeros((len(labels), len(labels)))
    np.add.at(seen, (truth[:, :-1][pairs], truth[:, 1:][pairs]), 1)
    weights, transitions = np.zeros((FEATURES, len(labels))), np.zeros((len(labels), len(labels)))
    speed, pace = np.full(weights.shape, 1e-6), np.full(transitions.shape, 1e-6)
    flat = word[filled]
    for _ in range(rounds if len(flat) else 0):
        scores = np.add.reduceat(weights[features], begins)[word]
        chances, changes = label_chances(scores, filled, transitions, True)
        missing = (known - chances)[filled]
        for lab in range(len(labels)):
            per_word = np.bincount(flat, missing[:, lab], len(lists))
            slope = np.bincount(features, per_word[owner], FEATURES) - 0.02 * weights[:, lab]
            speed[:, lab] += slope**2
            weights[:, lab] += 0.2 * slope / np.sqrt(speed[:, lab])
        slope = seen - changes - 0.1 * transitions
        pace += slope**2
        transitions += 0.2 * slope / np.sqrt(pace)
    return {"labels": labels, "weights": weights.astype(np.float32), "transitions": transitions}


class Tagger:
    """Applies a trained field to texts, remembering the scores of recent words."""

    def __init__(self, model: dict):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model["labels"]) or 1), np.float32)

    def _learn(self, word: str) -> int:
        at = self.number[word] = len(self.number)
        if at == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[at] = self.model["weights"][word_features(word)].sum(axis=0)
        return at

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of the label chances per text."""
        labels = self.model["labels"]
        if len(self.number) > REMEMBERED:
            self.forget()
        numbers = [
            [n if (n := self.number.get(w)) is not None else self._learn(w) for w in LETTERS.findall((t or "").lower())]
            for t in texts
        ]
        counts = np.array([-(-len(x) // SEQUENCE) for x in numbers], np.int64)
        sums = np.zeros((len(texts), len(labels) or 1))
        if labels and counts.sum():
            rows = np.zeros((int(counts.sum()), SEQUENCE), np.int64)
            filled = np.zeros(rows.shape, bool)
            for first, found in zip(np.cumsum(counts) - counts, numbers):
                rows.reshape(-1)[first * SEQUENCE:first * SEQUENCE + len(found)] = found
                filled.reshape(-1)[first * SEQUENCE:first * SEQUENCE + len(found)] = True
            per_sequence = label_chances(self.scores[rows], filled, self.model["transitions"])[0].sum(axis=1)
            np.add.at(sums, np.repeat(np.arange(len(texts)), counts), per_sequence)
        out = []
        for text, own in zip(texts, sums):
            if not own.sum() or not any(map(str.isalpha, text)):
                out.append((UNDETERMINED, 0.0))
            else:
                out.append((labels[int(own.argmax())], min(1.0, float(own.max() / own.sum()))))
        return out


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> dict:
    """Train on at most ``documents`` different texts of every language in the rows (text, lang).

    They are chosen by a hash of the text, language by language, so that a rare
    language is learned in a collection of any size.  Of each text a stretch of
    4,000 code points is read, enough for the words that training uses.  Only
    texts with hashes below a limit, about twice as many as needed, are sorted,
    so that what tasks send does not grow with the rows.  A text with several
    languages counts for the first in the alphabet.
    """
    usable = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang", F.xxhash64("text").alias("h"))
    different = usable.groupBy("lang").agg(F.approx_count_distinct("h")).collect()
    limits = [(lang, min(2**63 - 1, 2**64 * 2 * documents // max(n, 1) - 2**63)) for lang, n in different]
    below = F.broadcast(labelled.sparkSession.createDataFrame(limits, "lang STRING, below BIGINT"))
    by_hash = Window.partitionBy("lang").orderBy("h")
    chosen = (
        usable.join(below, "lang").filter(F.col("h") <= F.col("below"))
        .groupBy("h").agg(F.min(F.struct("lang", F.substring("text", 1, 4_000).alias("text"))).alias("sample"))
        .select("h", "sample.*").withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= documents)
        .orderBy("h").select("text", "lang")
    )
    return train([(r["text"], r["lang"]) for r in chosen.collect()])


def identify_languages(documents: DataFrame, model: dict) -> DataFrame:
    """doc_id, lang_pred and score of every document (doc_id, text).

    Null texts and texts without a letter are "und" with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def tag(batches):
        import pyarrow as pa

        tagger = Tagger(shared.value)
        for batch in batches:
            row = 0
            while row < len(batch):
                # Up to 500 texts at a time, fewer of long ones.
                texts, size = [], 0
                while row + len(texts) < len(batch) and len(texts) < 500 and size < 1_000_000:
                    texts.append(batch.column(1)[row + len(texts)].as_py())
                    size += len(texts[-1] or "")
                found = tagger.label(texts)
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(texts)), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )
                row += len(texts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(tag, "doc_id BIGINT, lang_pred STRING, score DOUBLE")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning only from documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    model = learn_languages(documents.filter(~held_out(F.col("doc_id"))))
    return identify_languages(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def with_known_language(documents: DataFrame) -> DataFrame:
    """Drop the documents whose language cannot be told: those without text or letters.

    Whether a text has a letter is decided as in :func:`identify_languages`;
    the others keep all their columns, a missing lang being filled in.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(learn_languages(documents))
    schema = documents.schema

    def keep(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        tagger = Tagger(shared.value)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                found = pa.array([f[0] for f in tagger.label(batch.column("text").to_pylist())], pa.string())
                at = batch.schema.get_field_index("lang")
                filled = pc.coalesce(batch.column(at), found)
                yield batch.set_column(at, "lang", filled).filter(pc.not_equal(found, UNDETERMINED))

    return documents.mapInArrow(keep, schema)
