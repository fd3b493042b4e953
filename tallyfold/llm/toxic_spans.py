"""Toxic passages tagged by a linear-chain conditional random field, and a score per document.

Only whole documents are labelled, so words are labelled first: a word or stem
counts as toxic if its contexts lie almost only in toxic documents.  Contexts
are counted once however often a passage is copied.  The field learns from
these labels; affixes and letter n-grams carry over to forms it has not seen.
Forward-backward gives each word a chance of being toxic.  Neighbouring words
above one half are a span, and a logistic curve, fitted on documents that the
field was not trained on, turns a document's chances into its score.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import read_table
from tallyfold.llm.language import LETTERS, label_chances

#: Hashed features, words in a sequence, and words whose scores a task remembers.
FEATURES, SEQUENCE, REMEMBERED = 1 << 18, 64, 600_000
#: Labelled documents of each kind and code points of each that training reads at most.
TRAINING_DOCUMENTS, TRAINING_CHARS = 3_000, 4_000
#: Log-likelihood ratio from which a word's or stem's contexts show that it is toxic.
EVIDENCE = 10.0
SCORED = "doc_id BIGINT, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, chance: DOUBLE>>"


def _stems(word: str) -> list[str]:
    return ["=" + word, *{word[:n] for n in (4, 5, 6) if len(word) > n}]


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-cased word: itself, its beginnings and endings, its 3-grams, and one that all words have."""
    edged = f"<{word}>"
    parts = {"", "=" + word, *(edged[:n] for n in range(3, 8)), *(edged[-n:] for n in range(3, 6))}
    parts |= {"*" + edged[i:i + 3] for i in range(len(edged) - 2)}
    return [zlib.crc32(p.encode("utf-8", "replace")) % FEATURES for p in parts]


def toxic_words(samples: list[tuple[list[str], int]]) -> set[str]:
    """Words of the samples (words, toxic) that the labels show to be toxic."""
    toxic, clean, seen = Counter(), Counter(), set()
    for words, label in samples:
        count = toxic if label else clean
        for place in zip(["", *words], words, [*words[1:], ""]):
            if place not in seen:
                seen.add(place)
                count[place[1]] += 1
    sums: dict[str, list[int]] = {}
    for side, counted in enumerate((toxic, clean)):
        for word, n in counted.items():
            for stem in _stems(word):
                sums.setdefault(stem, [0, 0])[side] += n
    usual = toxic.total() / max(1, len(seen))

    def shown(stem: str) -> bool:
        a, b = sums[stem]
        share = a / (a + b)
        ratio = a * math.log(share / usual) + (b * math.log((1 - share) / (1 - usual)) if b else 0) if a else 0
        return share > 0.9 and ratio > EVIDENCE

    marked = {stem for stem in sums if shown(stem)}
    return {word for word in toxic if any(stem in marked for stem in _stems(word))}


def fit_field(sequences: list[list[str]], toxic: set[str], rounds: int = 50) -> dict:
    """Weights of the features and transitions between plain (0) and toxic (1) words, by gradient ascent."""
    number: dict[str, int] = {}
    word = np.zeros((len(sequences), SEQUENCE), np.int64)
    filled = np.zeros(word.shape, bool)
    for row, words in enumerate(sequences):
        word[row, :len(words)] = [number.setdefault(w, len(number)) for w in words]
        filled[row, :len(words)] = True
    weights, transitions = np.zeros(FEATURES), np.zeros((2, 2))
    if not number:
        return {"weights": weights.astype(np.float32), "transitions": transitions}
    truth = np.array([w in toxic for w in number])[word] & filled
    lists = [word_features(w) for w in number]
    features, sizes = np.concatenate([np.array(x) for x in lists]), np.array([len(x) for x in lists])
    begins, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(lists)), sizes)
    pairs, seen = filled[:, 1:] & filled[:, :-1], np.zeros((2, 2))
    np.add.at(seen, (truth[:, :-1][pairs].astype(int), truth[:, 1:][pairs].astype(int)), 1)
    speed, pace = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    scores = np.zeros((*word.shape, 2))
    for _ in range(rounds):
        scores[..., 1] = np.add.reduceat(weights[features], begins)[word]
        chances, changes = label_chances(scores, filled, transitions, True)
        missing = (truth - chances[..., 1])[filled]
        slope = np.bincount(features, np.bincount(word[filled], missing, len(lists))[owner], FEATURES) - 0.02 * weights
        speed += slope**2
        weights += 0.2 * slope / np.sqrt(speed)
        slope = seen - changes - 0.1 * transitions
        pace += slope**2
        transitions += 0.2 * slope / np.sqrt(pace)
    return {"weights": weights.astype(np.float32), "transitions": transitions}


class SpanTagger:
    """Applies a trained field to texts, remembering the scores of recent words."""

    def __init__(self, model: dict):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.scores = np.zeros(1024, np.float32)

    def _learn(self, word: str) -> int:
        at = self.number[word] = len(self.number)
        if at == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[at] = self.model["weights"][word_features(word)].sum()
        return at

    def chances(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the chance of every word to be toxic."""
        if len(self.number) > REMEMBERED:
            self.forget()
        numbers = [
            [n if (n := self.number.get(w)) is not None else self._learn(w) for w in LETTERS.findall(t.lower())] for t in texts
        ]
        counts = np.array([-(-len(x) // SEQUENCE) for x in numbers], np.int64)
        first = (np.cumsum(counts) - counts) * SEQUENCE
        rows = np.zeros((int(counts.sum()), SEQUENCE), np.int64)
        filled = np.zeros(rows.shape, bool)
        for at, found in zip(first, numbers):
            rows.reshape(-1)[at:at + len(found)] = found
            filled.reshape(-1)[at:at + len(found)] = True
        scores = np.zeros((*rows.shape, 2))
        scores[..., 1] = self.scores[rows]
        flat = label_chances(scores, filled, self.model["transitions"])[0][..., 1].reshape(-1) if len(rows) else np.zeros(0)
        return [flat[at:at + len(found)] for at, found in zip(first, numbers)]


def _summary(chances: np.ndarray) -> tuple[float, float, float]:
    """What the score of a document is made of: a constant, its likeliest word and about how many toxic words it has."""
    return 1.0, float(chances.max(initial=0)), math.log1p(float(chances[chances > 0.1].sum()))


def _fit_curve(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held back a little so that separable samples have an answer."""
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - 0.1 * weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def train(samples: list[tuple[str, int]]) -> dict:
    """Fit the field and the score on (text, toxic) samples, at best in a random order.

    Every fourth sample is kept from the field and only used for the score.
    """
    split = [(LETTERS.findall(t.lower()), label) for t, label in samples]
    learned = [s for i, s in enumerate(split) if i % 4]
    toxic = toxic_words(learned)
    sequences = []
    for i, (words, label) in enumerate(learned):
        cut = [words[k:k + SEQUENCE] for k in range(0, len(words), SEQUENCE)]
        # One stretch of each clean text, and of toxic ones two that show it.
        sequences += [c for c in cut if not toxic.isdisjoint(c)][:2] if label else cut[i % len(cut):][:1] if cut else []
    model = fit_field(sequences, toxic)
    tagger = SpanTagger(model)
    kept = samples[::4]
    rows = [_summary(c) for t, _ in kept for c in tagger.chances([t])]
    model["curve"] = _fit_curve(np.array(rows).reshape(-1, 3), np.array([label for _, label in kept]))
    return model


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, chars: int = TRAINING_CHARS
) -> dict:
    """Train on at most ``most`` documents (doc_id, text) of each kind by ``labels`` (doc_id, toxic 0 or 1).

    The documents are chosen by a hash of their ids among the labels, so only
    their texts are read, of each the first ``chars`` code points.  Equal texts
    count once; a text or document with both labels is toxic.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for toxic in (0, 1)]
    texts = (
        documents.select("doc_id", F.substring("text", 1, chars).alias("text")).filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .groupBy("text").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("text"), "text").limit(2 * most)
    )
    return train([(r["text"], r["toxic"]) for r in texts.collect()])


def tag_toxic_spans(documents: DataFrame, model: dict) -> DataFrame:
    """doc_id, score and spans of every document (doc_id, text).

    A span is a run of words each likelier toxic than not, as code points
    ``start`` to ``end`` (exclusive) with its greatest chance.  Null and empty
    texts have no spans and the score of a text without toxic words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def spans(text: str, chances: np.ndarray) -> list[dict]:
        if not (chances > 0.5).any():
            return []
        found: list[dict] = []
        # Lower-casing can change a text's length, so words are located in the text as it is.
        before = False
        for m, chance in zip(LETTERS.finditer(text), chances.tolist()):
            if chance > 0.5 and before:
                found[-1].update(end=m.end(), chance=max(chance, found[-1]["chance"]))
            elif chance > 0.5:
                found.append({"start": m.start(), "end": m.end(), "chance": chance})
            before = chance > 0.5
        return found

    def tag(batches):
        import pyarrow as pa

        tagger = SpanTagger(shared.value)
        curve = shared.value["curve"]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))
        for batch in batches:
            row = 0
            while row < len(batch):
                texts, size = [], 0
                while row + len(texts) < len(batch) and len(texts) < 500 and size < 1_000_000:
                    texts.append(batch.column(1)[row + len(texts)].as_py() or "")
                    size += len(texts[-1])
                chances = tagger.chances(texts)
                scores = 1 / (1 + np.exp(-np.clip(np.array([_summary(c) for c in chances]) @ curve, -30, 30)))
                yield pa.record_batch(
                    [batch.column(0).slice(row, len(texts)), pa.array(scores), pa.array([spans(t, c) for t, c in zip(texts, chances)], kind)],
                    names=["doc_id", "score", "spans"],
                )
                row += len(texts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(tag, SCORED)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by id, that training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    scored = tag_toxic_spans(documents, learn_toxicity(documents, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"),
    )
