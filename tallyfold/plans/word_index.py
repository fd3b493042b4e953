"""A search index on disk: for every word, the files and lines that hold it.

The index is a Parquet folder with one subfolder per bucket of words, and the
files in it are sorted by word.  Looking up a word lists a single bucket, and
the minima and maxima that Parquet keeps per row group skip most of that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.tokens import split_words
from tallyfold.plans.outputs import check_destination
from tallyfold.session import read_small_text, write_small_text

COLUMNS = ["word", "path", "count", "lines"]


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def word_postings(lines: DataFrame) -> DataFrame:
    """word, path, count and lines (ascending numbers, each once) of (path, line_no, line)."""
    tokens = lines.select("path", "line_no", F.explode(split_words("line")).alias("word"))
    return tokens.groupBy("word", "path").agg(
        F.count(F.lit(1)).alias("count"), F.array_sort(F.collect_set("line_no")).alias("lines")
    )


def write_word_index(lines: DataFrame, dest: str, buckets: int = 64, inputs: Sequence[str] = ()) -> None:
    """Write the index of (path, line_no, line) to ``dest``, replacing an earlier one there.

    ``buckets`` should grow with the collection, so that one holds some
    hundreds of MB.  A bucket with a very frequent word is spread over several
    files.  ``inputs`` are the folders that the lines come from; ``dest`` must
    not overlap them.
    """
    spark = lines.sparkSession
    check_destination(spark, dest, inputs, lines)
    placed = word_postings(lines).withColumn("bucket", _bucket(F.col("word"), buckets))
    # Rebalancing gathers small buckets and splits large ones by their real sizes.
    ready = placed.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word", "path")
    ready.write.mode("overwrite").partitionBy("bucket").parquet(dest)
    write_small_text(spark, f"{dest}/_buckets", str(buckets))


def read_word_index(spark: SparkSession, path: str, words: Sequence[str] | None = None) -> DataFrame:
    """The entries of ``words``, or the whole index: word, path, count, lines."""
    index = spark.read.schema("word STRING, path STRING, count BIGINT, lines ARRAY<BIGINT>, bucket INT").parquet(path)
    if words is not None:
        buckets = read_small_text(spark, f"{path}/_buckets")
        if buckets is None:
            raise FileNotFoundError(f"{path} holds no complete word index")
        wanted = F.lit(False)
        for w in words:
            wanted = wanted | ((F.col("bucket") == _bucket(F.lit(w), int(buckets))) & (F.col("word") == w))
        index = index.filter(wanted)
    return index.select(*COLUMNS)
