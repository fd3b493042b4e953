"""Likely misspellings in a vocabulary, found without comparing all pairs of words.

Two words one edit apart (a character inserted, removed or replaced, or two
neighbours swapped) become equal when each loses at most one character.  So
every word is joined on itself and on all it becomes by losing one; only words
that meet there are compared.  The number of words that meet at one key is
bounded by the alphabet, not by the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(word: Column, at: Column) -> Column:
    """``word`` without its character ``at`` (from 1); whole for 0."""
    return F.concat(F.left(word, at - 1), F.substring(word, at + 1, F.length(word)))


def _deletions(vocabulary: DataFrame) -> DataFrame:
    """key, at, letter: the word itself (at 0) and all it becomes without one character, as hashes.

    Words are named by a hash, since a very long one would else be copied for
    each of its characters.
    """
    lost = lambda i: F.struct(
        F.xxhash64(_without(F.col("word"), i)).alias("key"), i.alias("at"), F.when(i > 0, F.substring("word", i, F.lit(1))).alias("letter")
    )
    return vocabulary.select(
        F.xxhash64("word").alias("id"), "count", F.inline(F.transform(F.sequence(F.lit(0), F.char_length("word")), lost))
    )


def spelling_variants(counts: DataFrame, min_length: int = 5, ratio: int = 10) -> DataFrame:
    """Rare words of (word, count) one edit away from a word at least ``ratio`` times as frequent.

    Returns word, count, correction (the most frequent such word, the first in
    byte order on a tie) and correction_count.  Words shorter than
    ``min_length`` code points take no part on either side.  Corrections are
    not chained.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    vocabulary = counts.filter(F.char_length("word") >= min_length).select("word", "count")
    keys = _deletions(vocabulary)
    names = ["id", "at", "letter", "count"]
    rare = keys.select("key", *[F.col(c).alias(f"r_{c}") for c in names])
    common = keys.select("key", *[F.col(c).alias(f"c_{c}") for c in names])
    swapped = (F.abs(F.col("r_at") - F.col("c_at")) == 1) & F.col("r_letter").eqNullSafe(F.col("c_letter"))
    one_edit = (F.col("r_at") == 0) | (F.col("c_at") == 0) | (F.col("r_at") == F.col("c_at")) | swapped
    met = rare.join(common, "key").filter((F.col("c_count") >= ratio * F.col("r_count")) & one_edit)
    words = met.join(vocabulary.select("word", "count", F.xxhash64("word").alias("r_id")), "r_id").join(
        vocabulary.select(F.col("word").alias("correction"), F.col("count").alias("correction_count"), F.xxhash64("word").alias("c_id")), "c_id"
    )
    # Equal hashes are likely, not certain, equality.
    same = _without(F.col("word"), F.col("r_at")) == _without(F.col("correction"), F.col("c_at"))
    best = words.filter(same).groupBy("word", "count").agg(F.min(F.struct((-F.col("correction_count")).alias("n"), "correction")).alias("b"))
    return best.select("word", "count", F.col("b.correction").alias("correction"), (-F.col("b.n")).alias("correction_count"))
