"""Stored summaries of each file's vocabulary, and answers for any set of files.

A summary is a HyperLogLog sketch of a few kB, whatever the file's size.
Sketches of several files merge into one for all their words together, so the
text is read once per file and never again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.tokens import split_words
from tallyfold.session import path_exists

#: Base-2 logarithm of a sketch's registers: a standard error of about 0.8 %.
PRECISION = 14


def add_vocabularies(lines: DataFrame, dest: str) -> None:
    """Store a summary of every file of ``lines`` (path, line) that ``dest`` does not have yet.

    Summaries stored earlier stay as they are.  A new file's lines must come
    in one call.
    """
    spark = lines.sparkSession
    if path_exists(spark, dest):
        lines = lines.join(spark.read.parquet(dest).select("path"), "path", "left_anti")
    # A file without tokens keeps a row, with a null sketch.
    tokens = lines.select("path", F.explode_outer(split_words("line")).alias("word"))
    # Sketches ignore empty strings, which are words here; a letter in front keeps them.
    word = F.concat(F.lit("w"), F.col("word"))
    tokens.groupBy("path").agg(F.hll_sketch_agg(word, PRECISION).alias("sketch")).write.mode("append").parquet(dest)


def distinct_words_by(spark: SparkSession, stored: str, groups: Column, name: str) -> DataFrame:
    """``name``, files and distinct_words (estimated) per set of files.

    ``groups`` gives the array of sets that a ``path`` belongs to.  Only the
    stored summaries are read.
    """
    files = spark.read.parquet(stored).select(F.explode(groups).alias(name), "sketch")
    merged = files.groupBy(name).agg(F.count(F.lit(1)).alias("files"), F.hll_union_agg("sketch").alias("_all"))
    return merged.select(name, "files", F.coalesce(F.hll_sketch_estimate("_all"), F.lit(0)).cast("long").alias("distinct_words"))
