"""Analytics over a keyed employee table (id, first_name, last_name, salary).

Grouping keys are compared exactly as stored.  Per-group rankings avoid a
window over whole groups (one common last name could hold a large share of
all rows): rows are first reduced to distinct (group, salary) pairs and the
rank arithmetic runs over those, then joins back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyfold.functions.tokens import trim_spaces
from tallyfold.operators.ordering import number_in_order, sorted_checkpoint


def salary_summary(table: DataFrame) -> DataFrame:
    """Row count, 64-bit total, extremes and mean of the salary column."""
    total = F.sum(F.col("salary").cast("long"))
    return table.agg(
        F.count(F.lit(1)).alias("employees"),
        total.alias("total"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ).select(
        "employees",
        "total",
        "min_salary",
        "max_salary",
        F.try_divide(F.col("total").cast("double"), F.col("employees")).alias("avg_salary"),
    )


def salary_by_last_name(table: DataFrame) -> DataFrame:
    """Head count, 64-bit salary total and top salary per stored last name (NULL is one group)."""
    return table.groupBy("last_name").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum(F.col("salary").cast("long")).alias("total_salary"),
        F.max("salary").alias("max_salary"),
    )


def top_paid(table: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` best-paid rows (salary descending, id ascending) with their rank."""
    order = [F.col("salary").desc(), F.col("id").asc()]
    top = table.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *table.columns)


def salary_rank_by_last_name(table: DataFrame) -> DataFrame:
    """Each row's rank and dense rank by salary (descending) within its last name."""
    levels = table.groupBy("last_name", "salary").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("last_name").orderBy(F.col("salary").desc())
    ranked = levels.select(
        F.col("last_name").alias("_ln"),
        F.col("salary").alias("_s"),
        (F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int")
        .alias("rank"),
        F.row_number().over(w).cast("int").alias("dense_rank"),
    )
    joined = table.join(
        ranked, table["last_name"].eqNullSafe(ranked["_ln"]) & (table["salary"] == ranked["_s"]), "inner"
    )
    return joined.select("id", "last_name", "salary", "rank", "dense_rank")


def exact_percentiles(table: DataFrame, column: str, ps: Sequence[float]) -> DataFrame:
    """Nearest-rank percentiles: the smallest value with at least ceil(p*n) rows at or below it.

    Distinct values with their counts are sorted across partitions and their
    running counts numbered by :func:`number_in_order`; only the answer rows
    are kept, so no step holds the whole column.
    """
    levels = table.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    cum, n = number_in_order(levels, [F.col(column).asc()], out_col="_cum", weight_col="_n")
    needs = [max(1, math.ceil(p * n)) if n else 1 for p in ps]
    # One pass: for each p the smallest value whose running count reaches its rank.
    picked = cum.agg(
        *[F.min(F.when(F.col("_cum") >= need, F.col(column))).alias(f"_q{i}") for i, need in enumerate(needs)]
    )
    pairs = F.array(
        *[F.struct(F.lit(float(p)).alias("p"), F.col(f"_q{i}").alias(column)) for i, p in enumerate(ps)]
    )
    return picked.select(F.explode(pairs).alias("_r")).select("_r.p", f"_r.{column}")


def approx_percentiles(table: DataFrame, column: str, ps: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of n), observed values only."""
    arr = table.agg(F.percentile_approx(column, list(ps), accuracy).alias("_q"))
    return arr.select(
        F.posexplode("_q").alias("_i", column)
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"), column)


def duplicate_names(table: DataFrame) -> DataFrame:
    """(first_name, last_name) pairs held by two or more rows, with count and smallest id."""
    named = table.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    agg = named.groupBy("first_name", "last_name").agg(
        F.count(F.lit(1)).alias("employees"), F.min("id").alias("min_id")
    )
    return agg.filter(F.col("employees") >= 2)


def name_prefix_search(table: DataFrame, prefix: str) -> DataFrame:
    """Rows whose trimmed, lower-cased last name starts with the lower-cased prefix."""
    return table.filter(F.startswith(F.lower(trim_spaces("last_name")), F.lower(F.lit(prefix))))


def id_gaps(table: DataFrame, key: str = "id") -> DataFrame:
    """Maximal runs of integers missing between the smallest and largest key.

    Keys are range-partitioned and sorted; each partition reports the gaps
    inside it, and the gaps between neighbouring partitions come from their
    first and last keys (one small row per partition).
    """
    keys = table.select(F.col(key).cast("long").alias("k")).filter(F.col("k").isNotNull()).distinct()
    ordered = sorted_checkpoint(keys, [F.col("k").asc()])
    ends = ordered.groupBy(F.spark_partition_id().alias("pid")).agg(F.min("k").alias("lo"), F.max("k").alias("hi"))
    bounds = sorted((int(r["pid"]), int(r["lo"]), int(r["hi"])) for r in ends.collect())
    between = [
        (prev[2] + 1, cur[1] - 1)
        for prev, cur in zip(bounds, bounds[1:])
        if cur[1] - prev[2] > 1
    ]
    schema = StructType(
        [StructField("gap_start", LongType(), False), StructField("gap_end", LongType(), False)]
    )

    def inner(batches):
        last = None
        for pdf in batches:
            # Plain int64 arrays: a shifted pandas column would turn ids into floats.
            ks = pdf["k"].to_numpy("int64")
            if last is not None:
                ks = np.concatenate([np.array([last], "int64"), ks])
            if len(ks):
                last = int(ks[-1])
            mask = np.diff(ks) > 1
            yield pd.DataFrame({"gap_start": ks[:-1][mask] + 1, "gap_end": ks[1:][mask] - 1})

    inside = ordered.mapInPandas(inner, schema)
    across = table.sparkSession.createDataFrame(between, schema)
    gaps = inside.unionByName(across)
    return gaps.select("gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))


__all__ = [
    "approx_percentiles",
    "duplicate_names",
    "exact_percentiles",
    "id_gaps",
    "name_prefix_search",
    "salary_by_last_name",
    "salary_rank_by_last_name",
    "salary_summary",
    "top_paid",
]
