"""Bulk operators on a keyed table.

The table is an immutable DataFrame with a unique key column.  Each
operator takes a batch of keys or changes as a DataFrame and returns a new
DataFrame; a one-row batch is the classic single-row call.  Key matching is
always a join (semi, anti or left outer), so Spark chooses a broadcast or a
shuffle join from the real sizes at run time (adaptive execution), and a
skewed key is split by the adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.ordering import number_in_order


class MissingKeyError(KeyError):
    """An update or delete names keys that are not in the table."""


@dataclass
class InsertResult:
    table: DataFrame
    inserted: DataFrame
    last_id: int


@dataclass
class UpdateResult:
    table: DataFrame
    missing: DataFrame
    ties: DataFrame


@dataclass
class DeleteResult:
    table: DataFrame
    missing: DataFrame


def rows_with_keys(table: DataFrame, keys: Sequence[int], key: str = "id") -> DataFrame:
    """Rows whose key is one of a few literal values (the filter reaches the scan)."""
    if any(k is None for k in keys):
        raise ValueError("a NULL key cannot be looked up")
    return table.filter(F.col(key).isin(list(keys)))


def lookup_by_key(requests: DataFrame, table: DataFrame, key: str = "id", columns: Sequence[str] | None = None) -> DataFrame:
    """Answer every request row with the table row it names.

    Adds ``found`` and the table's ``columns`` (NULL when not found).  A NULL
    key never matches.  Several requests for one key each get the row.
    """
    cols = [c for c in (columns or table.columns) if c != key]
    right = table.select(F.col(key).alias("_k"), F.lit(True).alias("_hit"), *cols)
    joined = requests.join(right, requests[key] == right["_k"], "left")
    return joined.select(
        *[requests[c] for c in requests.columns],
        F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
        *[right[c] for c in cols],
    )


def max_key(table: DataFrame, key: str = "id") -> int:
    """Largest key in the table, 0 for an empty table (one aggregation job)."""
    value = table.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def insert_rows(
    table: DataFrame,
    new_rows: DataFrame,
    key: str = "id",
    order: Sequence[str | Column] = (),
    last_id: int | None = None,
) -> InsertResult:
    """Append ``new_rows`` with consecutive generated keys after ``last_id``.

    Keys follow ``order`` (all columns of the new rows when empty) and
    continue from ``last_id``, or from the table's largest key when no
    counter is passed.  Equal rows get different keys.  Returns the new
    table, the numbered rows and the last key given out.
    """
    start = max_key(table, key) if last_id is None else int(last_id)
    sort_cols = list(order) or [F.col(c).asc_nulls_first() for c in new_rows.columns]
    numbered, total = number_in_order(new_rows, sort_cols, out_col="_pos", start=start)
    value_cols = [c for c in table.columns if c != key]
    inserted = numbered.select(F.col("_pos").cast(table.schema[key].dataType).alias(key), *value_cols)
    return InsertResult(table.unionByName(inserted.select(*table.columns)), inserted, start + total)


def resolve_updates(
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str],
    change_id: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """One row per key (and ``group``): the winning change, and whether it is tied.

    The winner has the highest ``order`` tuple; ``tied`` is true when two
    different changes share that highest tuple.  Both facts come from one
    aggregation with partial aggregation, so a hot key costs nothing extra.
    """
    hi = F.max(F.struct(*[F.col(c) for c in order], F.col(change_id).alias("_cid"), *[F.col(c) for c in columns]))
    lo = F.max(F.struct(*[F.col(c) for c in order], (-F.col(change_id)).alias("_neg")))
    agg = updates.groupBy(key, *group).agg(hi.alias("_hi"), lo.alias("_lo"))
    return agg.select(
        key,
        *group,
        F.col("_hi._cid").alias(change_id),
        *[F.col(f"_hi.{c}").alias(c) for c in order if c not in group],
        *[F.col(f"_hi.{c}").alias(c) for c in columns],
        (F.col("_hi._cid") != -F.col("_lo._neg")).alias("tied"),
    )


def update_by_key(
    table: DataFrame,
    updates: DataFrame,
    key: str = "id",
    columns: Sequence[str] = ("salary",),
    order: Sequence[str] = ("batch_id", "seq"),
    change_id: str = "change_id",
    on_missing: str = "report",
) -> UpdateResult:
    """Set ``columns`` on matching rows; never inserts.

    For each key the change with the highest ``order`` wins; a tie between
    different changes leaves the row as it was.  With no ``order`` columns a
    batch has no order, so a key named twice raises.  A matched flag, not
    ``coalesce``, decides, so a column can be set to NULL.  Keys absent from
    the table change nothing and are returned in ``missing``; with
    ``on_missing="raise"`` they raise :class:`MissingKeyError`.
    """
    if not order:
        repeated = updates.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
        if repeated:
            raise ValueError("a key is updated twice in one unordered batch")
        updates = updates.withColumn("_none", F.lit(0)).withColumn("_cid", F.lit(0))
        order, change_id = ("_none",), "_cid"
    winners = resolve_updates(updates, key, columns, order, change_id)
    ties = winners.filter("tied").select(key, change_id, *order)
    apply = winners.filter(~F.col("tied")).select(
        F.col(key).alias("_k"), F.lit(True).alias("_m"), *[F.col(c).alias(f"_new_{c}") for c in columns]
    )
    joined = table.join(apply, table[key] == apply["_k"], "left")
    out = joined.select(
        *[
            F.when(F.col("_m"), F.col(f"_new_{c}")).otherwise(table[c]).cast(table.schema[c].dataType).alias(c)
            if c in columns
            else table[c]
            for c in table.columns
        ]
    )
    # One row per key: a key named by many updates is checked once.
    missing = winners.select(key).join(table.select(key), key, "left_anti")
    if on_missing == "raise" and missing.limit(1).count():
        raise MissingKeyError("update keys not in the table")
    return UpdateResult(out, missing, ties)


def delete_by_key(table: DataFrame, keys: DataFrame, key: str = "id", on_missing: str = "report") -> DeleteResult:
    """Remove rows whose key is in ``keys`` (an anti-join); a key named twice removes once."""
    doomed = keys.select(key).filter(F.col(key).isNotNull())
    out = table.join(doomed, key, "left_anti")
    missing = doomed.join(table.select(key), key, "left_anti")
    if on_missing == "raise" and missing.limit(1).count():
        raise MissingKeyError("delete keys not in the table")
    return DeleteResult(out, missing)


def delete_where(table: DataFrame, predicate: Column | str) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return table.filter(~F.coalesce(pred, F.lit(False)))


def delete_all(table: DataFrame) -> DataFrame:
    """Remove every row and keep the schema (the optimizer makes this an empty relation)."""
    return table.filter(F.lit(False))


def format_rows(table: DataFrame, first: str = "first_name", last: str = "last_name", salary: str = "salary") -> DataFrame:
    """One labelled listing line per row; the key is not printed and NULL prints as 'null'."""
    return table.select(
        F.format_string("First Name: %s  Last Name: %s  Salary: %d", F.col(first), F.col(last), F.col(salary)).alias(
            "line"
        )
    )


@dataclass
class StepsResult:
    table: DataFrame
    last_id: int


def apply_steps(
    table: DataFrame,
    steps: Sequence[tuple],
    key: str = "id",
    last_id: int | None = None,
    checkpoint_every: int = 8,
) -> StepsResult:
    """Apply change steps in order, each to the table the previous step left.

    A step is ``("insert", rows, order)``, ``("update", updates, columns)``,
    ``("delete", keys)``, ``("delete_where", predicate)`` or
    ``("delete_all",)``.  Inserts continue the id counter (``last_id``, else
    the table's largest key) and later steps see their ids.  Updates and
    deletes of absent keys raise, so a failing step returns nothing and the
    input table is never touched.  Every ``checkpoint_every`` steps the
    intermediate table is checkpointed to keep the plan short.
    """
    current = table
    counter = max_key(table, key) if last_id is None else int(last_id)
    for n, step in enumerate(steps, start=1):
        kind = step[0]
        if kind == "insert":
            res = insert_rows(current, step[1], key, step[2] if len(step) > 2 else (), counter)
            current, counter = res.table, res.last_id
        elif kind == "update":
            cols = step[2] if len(step) > 2 else [c for c in step[1].columns if c != key]
            current = update_by_key(current, step[1], key, cols, order=(), on_missing="raise").table
        elif kind == "delete":
            current = delete_by_key(current, step[1], key, on_missing="raise").table
        elif kind == "delete_where":
            current = delete_where(current, step[1])
        elif kind == "delete_all":
            current = delete_all(current)
        else:
            raise ValueError(f"unknown step {kind!r}")
        if n % checkpoint_every == 0:
            current = current.checkpoint(eager=True)
    return StepsResult(current, counter)
