"""Employees probably entered more than once under slightly different names.

Two rows are compared if their salary is the same and their names differ by
one character.  Such pairs also come about by chance, the more often the more
common their names and salary are.  How many chance partners a row should have
follows from how often its values occur; how many true ones a row has on
average is estimated from all pairs found.  Both together give the probability
that a pair is one person.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.session import checkpoint_root

#: Stands between first and last name when both are compared as one text.
GAP = "\x01"


def one_edit_apart(values: DataFrame, value: str, *same: str) -> DataFrame:
    """Pairs of rows whose ``value`` differs by one inserted, removed or replaced character.

    ``values`` has distinct rows and is saved, as its rows are numbered in
    place; the columns ``same`` must agree.  Returns the rows as structs a and
    b, each pair in both orders.  Texts one edit apart become equal when both
    lose the character at the same place, or one of them loses the first of a run
    of equal characters.  That holds for one place only, so each pair is found
    once, and only hashes, places and row numbers are dealt out.
    """
    lost = F.transform(
        F.sequence(F.lit(0), F.char_length(value)),
        lambda at: F.struct(
            F.xxhash64(F.concat(F.left(value, at - 1), F.substring(value, at + 1, F.length(value))), *same).alias("key"),
            at.alias("at"),
            ((at == 1) | ((at > 1) & (F.substring(value, at, F.lit(1)) != F.substring(value, at - 1, F.lit(1))))).alias("first"),
        ),
    )
    numbered = values.withColumn("row", F.monotonically_increasing_id())
    rows, keys = numbered.select("row", F.struct(*values.columns).alias("value")), numbered.select("row", F.inline(lost))
    a, b = (keys.select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("row", "at", "first")]) for side in "ab")
    replaced = (F.col("at_a") == F.col("at_b")) & (F.col("at_a") > 0) & (F.col("row_a") != F.col("row_b"))
    inserted = ((F.col("at_a") == 0) & F.col("first_b")) | ((F.col("at_b") == 0) & F.col("first_a"))
    met = a.join(b, "key").filter(replaced | inserted).select("row_a", "row_b")
    for side in "ab":
        met = met.join(rows.select(F.col("row").alias(f"row_{side}"), F.col("value").alias(side)), f"row_{side}")
    # Different texts may have the same hash.
    agree = F.levenshtein(f"a.{value}", f"b.{value}") == 1
    for c in same:
        agree &= F.col(f"a.{c}") == F.col(f"b.{c}")
    return met.filter(agree).select("a", "b")


def true_partners_per_row(pairs: DataFrame, rows: int) -> float:
    """Average number of true partners of a row, by expectation maximisation.

    ``pairs`` has ``expected``, the chance partners of a pair's first row, and
    ``n``, how many pairs of rows it stands for.  Pairs are grouped by the
    rounded logarithm of ``expected``, so a few hundred groups are read.
    """
    step = 8
    groups = pairs.groupBy(F.round(F.log2("expected") * step).alias("bin")).agg(F.sum("n").alias("n")).collect()
    found = [(2 ** (g["bin"] / step), g["n"]) for g in groups]
    rate = sum(n for _, n in found) / max(rows, 1)
    for _ in range(1000):
        if rate < 1e-12:
            return 0.0
        last, rate = rate, sum(n * rate / (rate + chance) for chance, n in found) / rows
        if math.isclose(last, rate, rel_tol=1e-6):
            break
    return rate


def likely_same_employee(table: DataFrame, least: float = 0.5) -> DataFrame:
    """Employees (id, first_name, last_name, salary) who were probably entered before under another spelling.

    Returns id, first_name, last_name, salary, and of the likeliest earlier
    entry (a smaller id) same_id, same_first_name and same_last_name, with the
    probability, ``least`` or more.  Rows with equal names and salary are
    treated alike.  Rows without a name or salary take no part.
    """
    checkpoint_root(table.sparkSession)
    full = table.select("id", "first_name", "last_name", "salary").dropna()
    entries = full.groupBy("first_name", "last_name", "salary").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("min_id"))
    entries = entries.withColumn("name", F.concat("first_name", F.lit(GAP), "last_name")).checkpoint()
    rows = entries.agg(F.sum("n")).first()[0] or 0

    # Chance partners follow from a row's own values, so they are worked out per row, not per pair.
    known = entries
    for c in ("first_name", "last_name"):
        counts = entries.groupBy(c).agg(F.sum("n").alias("n")).checkpoint()
        near = one_edit_apart(counts, c).groupBy(F.col(f"a.{c}").alias(c)).agg(F.sum("b.n").alias("near"))
        shares = counts.join(near, c, "left").select(
            c, (F.col("n") / rows).alias(f"{c}_share"), (F.coalesce("near", F.lit(0)) / rows).alias(f"{c}_near")
        )
        known = known.join(shares, c)
    paid = entries.groupBy("salary").agg(F.sum("n").alias("with_salary"))
    chance = F.col("first_name_near") * F.col("last_name_share") + F.col("first_name_share") * F.col("last_name_near")
    known = known.join(paid, "salary").select(*entries.columns, (chance * F.col("with_salary")).alias("expected")).checkpoint()
    pairs = one_edit_apart(known, "name", "salary").select(
        "a", "b", F.col("a.expected").alias("expected"), (F.col("a.n") * F.col("b.n")).alias("n")
    ).checkpoint()
    rate = true_partners_per_row(pairs, rows)

    likely = pairs.filter(F.col("b.min_id") < F.col("a.min_id")).withColumn("probability", F.lit(rate) / (F.lit(rate) + F.col("expected")))
    best = likely.filter(F.col("probability") >= least).groupBy("a.first_name", "a.last_name", "a.salary").agg(
        F.max(F.struct("probability", (-F.col("b.min_id")).alias("earliest"), "b")).alias("best")
    )
    return full.join(best, ["first_name", "last_name", "salary"]).select(
        "id", "first_name", "last_name", "salary", F.col("best.b.min_id").alias("same_id"),
        F.col("best.b.first_name").alias("same_first_name"), F.col("best.b.last_name").alias("same_last_name"), F.col("best.probability").alias("probability"),
    )
