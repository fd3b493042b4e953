"""Column expressions shared by the text operators; all of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of ASCII characters that are neither a digit nor a lower-case letter.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A word before lower-casing.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(documents: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``documents`` has it."""
    taken = {c.lower() for c in documents.columns}
    while name in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; accented capitals stay as they are.

    Spark's ``lower`` does the same on pure ASCII text and is much faster
    than ``translate``, which is kept for the other texts.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def plain_words(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters and non-ASCII characters; null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def count_plain_words(text: Column) -> Column:
    """Number of :func:`plain_words` without building them."""
    return F.coalesce(F.regexp_count(text, F.lit(PLAIN_WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """Tells rows apart that share a doc_id but not their text."""
    return F.xxhash64(text)


def join_per_document(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Left-join per-document findings; both sides carry doc_id (nullable) and text_key."""
    f = found.withColumnsRenamed({"doc_id": "_found_id", "text_key": "_found_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_found_id")) & (F.col("text_key") == F.col("_found_key"))
    return documents.join(f, same, "left").drop("_found_id", "_found_key")


def fixed(value: Column, name: str, derive: Callable[[Column], Column], derived: str) -> Column:
    """Generator of two columns: ``value``, evaluated once, and what ``derive`` makes of it."""
    pair = F.transform(F.array(value), lambda v: F.struct(v.alias(name), derive(v).alias(derived)))
    return F.inline(pair)
