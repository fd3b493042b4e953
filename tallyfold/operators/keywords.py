"""Words that set one month's texts apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.tokens import split_words


def monthly_keywords(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` words per month with the highest log-likelihood ratio against the other months.

    ``lines`` has ``month`` (a date) and ``line``.  A word qualifies if it makes
    up more of its month's tokens than of the others'.  Returns month, rank,
    word, count (in that month) and score; ties go to the smaller word by bytes.

    A word's total comes from its few monthly counts, and each task keeps only
    its own ``n`` best words per month before any are brought together.
    """
    counts = lines.select("month", F.explode(split_words("line")).alias("word")).groupBy("month", "word").agg(
        F.count(F.lit(1)).cast("double").alias("a")
    )
    sizes = lines.groupBy("month").agg(F.sum(F.size(split_words("line"))).cast("double").alias("c"))
    # One row per month, so each task can have them all and no month has to meet in one task.
    sizes = sizes.select("month", "c", (F.sum("c").over(Window.partitionBy(F.lit(0))) - F.col("c")).alias("d"))
    a, b, c, d = (F.col(x) for x in "abcd")
    told = (
        counts.withColumn("b", F.sum("a").over(Window.partitionBy("word")) - a).join(F.broadcast(sizes), "month").filter(a * d > b * c)
    )
    expected, elsewhere = (a + b) * c / (c + d), (a + b) * d / (c + d)
    score = 2 * (a * F.ln(a / expected) + F.when(b > 0, b * F.ln(b / elsewhere)).otherwise(0.0))
    best = Window.partitionBy("month").orderBy(F.col("score").desc(), F.col("word"))
    return (
        told.select("month", "word", a.cast("long").alias("count"), score.alias("score"))
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
        .select("month", "rank", "word", "count", "score")
    )
