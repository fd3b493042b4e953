"""Approximate answers with bounded memory: distinct counts, heavy hitters, samples.

Heavy hitters use mergeable Misra-Gries summaries: every task keeps at most
``k`` counters while it streams its tokens (Arrow batch by batch), the
per-task summaries are summed by word in one small aggregation, and every
estimate undercounts by at most T/(k+1) for T tokens in total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyfold.functions.tokens import split_words
from tallyfold.operators.words import words
from tallyfold.session import checkpoint_root


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens."""
    return words(lines).agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def approx_distinct_words_per_file(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per path, an HLL sketch estimate of the vocabulary size.

    The DataSketches HLL keeps exact coupon lists while a sketch is small,
    so small vocabularies come out exact; sketches merge across tasks, so a
    huge file costs one sketch per task.
    """
    # explode_outer keeps files without any token (lines of spaces only): they report 0.
    toks = lines.select("path", F.explode_outer(split_words("line")).alias("word"))
    # The sketch ignores empty strings, and the empty token is a word: a
    # fixed one-character prefix keeps every token distinct and non-empty.
    keyed = F.concat(F.lit("w"), F.col("word"))
    return toks.groupBy("path").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_k)).cast("long").alias("distinct_words")
    )


def frequent_words(lines: DataFrame, k: int = 20000) -> DataFrame:
    """Per-task Misra-Gries summaries summed by word: (word, est_count).

    Estimates never exceed the exact count and fall short of it by at most
    T/(k+1).  One extra row with a NULL word carries T, the token total.
    Each task counts an Arrow batch with Arrow's own kernel, folds it into
    a dictionary of counters and cuts the dictionary back to k counters
    (subtracting the (k+1)-th largest count) whenever it exceeds 2k.
    """
    toks = words(lines)
    schema = StructType([StructField("word", StringType(), True), StructField("n", LongType(), False)])

    def summarise(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        counters: dict = {}
        total = 0

        def cut() -> None:
            nonlocal counters
            floor = sorted(counters.values(), reverse=True)[k]
            counters = {w: c - floor for w, c in counters.items() if c > floor}

        for batch in batches:
            col = batch.column(0)
            total += len(col) - col.null_count
            vc = pc.value_counts(col)
            for w, c in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                if w is not None:
                    counters[w] = counters.get(w, 0) + c
            if len(counters) > 2 * k:
                cut()
        if len(counters) > k:
            cut()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counters.keys()) + [None], pa.string()), pa.array(list(counters.values()) + [total], pa.int64())],
            names=["word", "n"],
        )

    return toks.mapInArrow(summarise, schema).groupBy("word").agg(F.sum("n").alias("est_count"))


def approx_top_words(lines: DataFrame, share: float = 0.00075, k: int = 20000) -> DataFrame:
    """Words whose estimated count exceeds ``share`` of all tokens, with that estimate."""
    checkpoint_root(lines.sparkSession)
    summed = frequent_words(lines, k).checkpoint(eager=True)
    # The summary's NULL row holds the token total, so the lines are read once.
    total = summed.filter(F.col("word").isNull()).select("est_count").scalar()
    return summed.filter(F.col("word").isNotNull() & (F.col("est_count") > total * F.lit(share))).select(
        "word", F.col("est_count").cast("long").alias("est_count")
    )


def keep_fraction(seed: int, fraction: float, *cols: str):
    """A per-row Bernoulli(fraction) decision from a hash of ``cols`` and ``seed``.

    The decision depends only on the row's values and the seed, not on how
    the data is partitioned, so the same seed always gives the same sample.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1 << 30))
    return bucket < F.lit(int(round(fraction * (1 << 30))))


def sampled_word_count(lines: DataFrame, fraction: float = 0.1, seed: int = 42, row_key: tuple[str, ...] = ("path", "offset")) -> DataFrame:
    """Word counts estimated from a seeded sample of lines, scaled by 1/fraction."""
    sample = lines.filter(keep_fraction(seed, fraction, *row_key))
    counts = words(sample).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("word", F.round(F.col("n") / F.lit(fraction)).cast("long").alias("est_count"))
