"""Finding benchmark passages inside training documents by winnowing.

A window of n words is represented by the smallest hash among its k-grams.
Equal windows have equal smallest hashes, so joining documents and benchmark
items on them misses no shared window; comparing the words themselves then
removes chance matches.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import count_plain_words, fixed, join_per_document, plain_words, read_table, text_key

#: Benchmark windows sent to every executor at a time; a larger benchmark is joined in several blocks.
BLOCK_WINDOWS = 500_000


def window_marks(rows: DataFrame, length: int) -> DataFrame:
    """A row per window of ``length`` consecutive ``words``: adds ``at`` and its ``mark``.

    The mark is the smallest hash among the window's k-grams.  The generator
    fixes the word hashes first, so that the rest is compiled arithmetic.
    """
    k = (length + 1) // 2
    others = [c for c in rows.columns if c != "words"]
    hashed = rows.select(*others, fixed(F.col("words"), "words", lambda w: F.transform(w, lambda x: F.xxhash64(x)), "hashes"))
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - length + 1, F.lit(0)))
    grams = [
        F.xxhash64(*[F.get("hashes", F.col("at") + i + j) for j in range(k)]) for i in range(length - k + 1)
    ]
    placed = hashed.select(*others, "words", "hashes", F.posexplode(starts).alias("at", "_first"))
    return placed.select(*others, "words", "at", (F.least(*grams) if len(grams) > 1 else grams[0]).alias("mark"))


def shared_windows(documents: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Every place where a document has a window of ``length`` words that an item has too.

    ``documents`` has doc_id, text_key and words, ``items`` item_id and words.
    Returns doc_id, text_key, at (first word, from 0), length and item_id.
    """
    windows = (
        window_marks(items, length)
        .select("item_id", "mark", F.slice("words", F.col("at") + 1, length).alias("window"))
        .groupBy("mark", "window").agg(F.collect_set("item_id").alias("item_ids"))
    )
    places = window_marks(documents, length)
    blocks = -(-windows.count() // BLOCK_WINDOWS) or 1
    found = None
    for b in range(blocks):
        block = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == b)
        hits = (
            places.join(F.broadcast(block), "mark")
            .filter(F.slice("words", F.col("at") + 1, length) == F.col("window"))
            .select("doc_id", "text_key", "at", F.lit(length).alias("length"), F.explode("item_ids").alias("item_id"))
        )
        found = hits if found is None else found.unionByName(hits)
    return found


def covered(places: Column) -> Column:
    """Number of words inside any of the sorted (at, length) places."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(state, place):
        end = (place["at"] + place["length"]).cast("long")
        new = F.greatest(F.lit(0).cast("long"), end - F.greatest(state["end"], place["at"].cast("long")))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["end"], end).alias("end"))

    return F.aggregate(places, start, add, lambda s: s["n"])


def benchmark_overlap(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Words of each document that lie in a window shared with a benchmark item.

    ``documents`` has doc_id and text, ``items`` item_id and text.  A window is
    ``length`` consecutive words of an item, or all words of a shorter one;
    null texts and texts without words share nothing.  Returns doc_id,
    text_key, n_words, n_hit, n_items and item_ids (null without hits).
    """
    docs = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), plain_words(F.col("text")).alias("words"))
    bench = items.select("item_id", plain_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    lengths = [r[0] for r in bench.select(F.least(F.size("words"), F.lit(length))).distinct().collect()]
    hits = None
    for n in sorted(lengths):
        part = bench if n == length else bench.filter(F.size("words") == n)
        more = shared_windows(docs, part.filter(F.size("words") >= n), n)
        hits = more if hits is None else hits.unionByName(more)
    counted = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), count_plain_words(F.col("text")).alias("n_words"))
    if hits is None:
        return counted.select("*", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), F.lit(None).cast("array<string>").alias("item_ids"))
    found = hits.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("at", "length"))).alias("places"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    ).select("doc_id", "text_key", covered(F.col("places")).alias("n_hit"), "item_ids")
    return join_per_document(counted, found).select(
        "doc_id", "text_key", "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        "item_ids",
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    items_sha256 is taken over the sorted item ids joined by commas.
    """
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.coalesce(F.array_join("item_ids", ","), F.lit(""))
    return found.select(
        "doc_id", "n_words", "n_hit", F.when(F.col("n_hit") > 0, F.col("n_items")).otherwise(0).alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def without_benchmark(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with any benchmark item, columns unchanged."""
    found = benchmark_overlap(documents, items).filter(F.col("n_hit") > 0)
    bad = found.select("doc_id", "text_key").distinct()
    same = F.col("document.doc_id").eqNullSafe(F.col("bad.doc_id")) & (text_key(F.col("document.text")) == F.col("bad.text_key"))
    return documents.alias("document").join(bad.alias("bad"), same, "left_anti")
