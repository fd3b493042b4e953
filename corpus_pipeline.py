"""From raw documents to training sequences, one written table per stage.

``run`` reads the folder's documents and applies the stages in order.  Each
stage's result is written as Parquet under the session's checkpoint folder and
read again for the next, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import free_name, read_table
from tallyfold.llm.decontamination import without_benchmark
from tallyfold.llm.language import with_known_language
from tallyfold.llm.line_chunks import without_repeated_lines
from tallyfold.llm.near_duplicates import without_near_duplicates
from tallyfold.llm.packing import packed_pieces, write_length_buckets
from tallyfold.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no text or no letters."""
    return with_known_language(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines and long lines that an earlier document has too, and documents of which nothing is left."""
    removed = free_name(docs, "removed_lines")
    cut = without_repeated_lines(docs, count_as=removed).filter((F.col(removed) == 0) | (F.trim("text") != ""))
    changed = F.when(F.col(removed) > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every document into token sequences of power-of-two length; ``ids`` are little-endian unsigned 32-bit numbers."""
    return packed_pieces(docs)


STAGES = [
    ("language", known_language),
    ("line_dedup", unique_lines),
    ("near_duplicates", unique_documents),
    ("decontamination", unseen_by_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's result, read from its files.

    The sequences are written with one folder per length, so that training
    reads batches of equal length without padding.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        done = stage(spark, docs, sf_dir)
        if name == STAGES[-1][0]:
            write_length_buckets(done, path)
        else:
            done.write.parquet(path)
        docs = spark.read.schema(done.schema).parquet(path)
    return docs
