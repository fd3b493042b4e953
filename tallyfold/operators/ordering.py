"""Order-dependent numbering without funnelling rows through one task.

A global ``row_number()`` with no partitioning moves every row into a single
partition.  Instead the rows are range-partitioned and sorted by Spark
(``orderBy``), the sorted result is checkpointed so that the sampled range
boundaries cannot change between uses, the rows per partition are counted
(one small row per partition) and each partition then numbers its own rows
from its offset.  Work and memory per task stay bounded by the partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyfold.session import checkpoint_root


def sorted_checkpoint(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Globally sort ``df`` and checkpoint it, fixing its partitions and their order."""
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).checkpoint(eager=True)


def partition_totals(ordered: DataFrame, weight: Column | None = None) -> dict[int, int]:
    """Sum of ``weight`` (default 1) per physical partition; one small row per partition."""
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    rows = ordered.groupBy(F.spark_partition_id().alias("pid")).agg(F.sum(w).alias("n")).collect()
    return {int(r["pid"]): int(r["n"] or 0) for r in rows}


def with_partition_index(ordered: DataFrame) -> DataFrame:
    """Add ``_pid`` (partition) and ``_idx`` (0-based row index within it).

    Only meaningful on data whose partitions are fixed, such as a checkpoint:
    a row's index is its ``monotonically_increasing_id`` minus its
    partition's base id.
    """
    pid = F.spark_partition_id()
    return ordered.withColumn("_pid", pid).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    )


def per_partition_table(spark, values: dict[int, int], name: str) -> DataFrame:
    """A small table (one row per partition) of ``_pid`` and ``name``, to broadcast."""
    return spark.createDataFrame([(int(p), int(v)) for p, v in values.items()], f"_pid INT, {name} BIGINT")


def add_order_position(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str = "pos",
    weight_col: str | None = None,
    start: int = 0,
) -> DataFrame:
    """Sort ``df`` and add the running total of ``weight_col`` (default: 1 per row).

    With no weight the new column is the 1-based position of each row in the
    order the sort actually produced, plus ``start``.  Positions come from the
    sorted partitions themselves, never from a second sort.
    """
    return number_in_order(df, order, out_col, weight_col, start)[0]


def number_in_order(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str = "pos",
    weight_col: str | None = None,
    start: int = 0,
) -> tuple[DataFrame, int]:
    """Like :func:`add_order_position`, also returning the grand total of the weights.

    Numbering stays inside the JVM: after the checkpoint a row's index within
    its partition is its ``monotonically_increasing_id`` minus the
    partition's base id, and the partition offsets come from a broadcast
    table with one row per partition.  Weighted running totals add a window
    over each original partition.
    """
    ordered = sorted_checkpoint(df, order)
    weight = None if weight_col is None else F.col(weight_col)
    totals = partition_totals(ordered, weight)
    offsets: dict[int, int] = {}
    running = start
    for pid in sorted(totals):
        offsets[pid] = running
        running += totals[pid]

    if weight_col is None:
        located = with_partition_index(ordered)
        bases = per_partition_table(ordered.sparkSession, offsets, "_base")
        numbered = located.join(F.broadcast(bases), "_pid", "left").select(
            *ordered.columns,
            (F.coalesce(F.col("_base"), F.lit(start)) + F.col("_idx") + 1).cast("long").alias(out_col),
        )
        return numbered, running - start

    # Weighted: a running sum inside each original partition (tagged before
    # any shuffle, so each window holds one bounded range of the sort), plus
    # the partition's offset from a broadcast table.
    located = with_partition_index(ordered)
    inside = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    bases = per_partition_table(ordered.sparkSession, offsets, "_base")
    numbered = (
        located.withColumn("_run", F.sum(F.coalesce(F.col(weight_col), F.lit(0)).cast("long")).over(inside))
        .join(F.broadcast(bases), "_pid", "left")
        .select(*ordered.columns, (F.coalesce(F.col("_base"), F.lit(start)) + F.col("_run")).cast("long").alias(out_col))
    )
    return numbered, running - start


def running_total_before(
    df: DataFrame,
    group_cols: Sequence[str],
    seq_col: str,
    value_col: str,
    out_col: str,
    block_size: int = 4096,
) -> DataFrame:
    """Sum of ``value_col`` over earlier rows of the same group, by ``seq_col``.

    ``seq_col`` is a positive integer sequence within each group (a line
    number, say).  A window over a whole group would put a huge group (one
    very large file) into one task, so the sum is taken in two levels: block
    totals with a window over the few blocks of a group, then a window inside
    each block of at most ``block_size`` rows.
    """
    keys = list(group_cols)
    blocked = df.withColumn("_blk", F.floor((F.col(seq_col) - 1) / block_size))
    block_sums = blocked.groupBy(*keys, "_blk").agg(F.sum(value_col).alias("_blk_sum"))
    by_block = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_base = block_sums.select(
        *keys, "_blk", F.coalesce(F.sum("_blk_sum").over(by_block), F.lit(0)).alias("_blk_base")
    )
    in_block = Window.partitionBy(*keys, "_blk").orderBy(seq_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.coalesce(F.sum(value_col).over(in_block), F.lit(0)))
    return (
        local.join(block_base, keys + ["_blk"], "inner")
        .withColumn(out_col, (F.col("_blk_base") + F.col("_local")).cast("long"))
        .drop("_blk", "_blk_base", "_local")
    )


def previous_in_group(
    df: DataFrame, key: str, order: Sequence[str], value: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: ``value`` of the previous row of the same ``key`` by ``order``.

    A window ``lag`` over each key would hold all rows of a key in one task.
    Here the rows are range-sorted by (key, order), which splits a very
    large key over several partitions; each partition shifts its own rows,
    and its first row takes the value from the last row of the nearest
    earlier non-empty partition (a small table, one row per partition).
    """
    ordered = sorted_checkpoint(df, [key, *order])
    totals = partition_totals(ordered)
    last_rows = per_partition_table(ordered.sparkSession, {p: n - 1 for p, n in totals.items()}, "_last")
    tails = {
        int(r["_pid"]): (r["k"], r["v"])
        for r in with_partition_index(ordered.select(F.col(key).alias("k"), F.col(value).alias("v")))
        .join(F.broadcast(last_rows), "_pid")
        .filter(F.col("_idx") == F.col("_last"))
        .collect()
    }
    field = ordered.schema[value]
    schema = StructType(list(ordered.schema.fields) + [StructField(out_col, field.dataType, True)])

    key_at, value_at = ordered.columns.index(key), ordered.columns.index(value)

    def shift(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        me = TaskContext.get().partitionId()
        before = next((tails[p] for p in range(me - 1, -1, -1) if p in tails), (None, None))
        # Arrow keeps integers exact where pandas would turn a column with nulls into floats.
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            keys, values = batch.column(key_at), batch.column(value_at)
            prev_key = pa.concat_arrays([pa.array([before[0]], keys.type), keys.slice(0, n - 1)])
            prev_value = pa.concat_arrays([pa.array([before[1]], values.type), values.slice(0, n - 1)])
            same = pc.fill_null(pc.equal(prev_key, keys), False)
            out = pc.if_else(same, prev_value, pa.scalar(None, values.type))
            before = (keys[n - 1].as_py(), values[n - 1].as_py())
            yield pa.record_batch([*batch.columns, out], names=[*batch.schema.names, out_col])

    return ordered.mapInArrow(shift, schema)


def _from_earlier_partitions(located: DataFrame, own: Column, combine: Callable[[str], Column]) -> DataFrame:
    """``_pid`` and ``_before``: ``own`` of all earlier partitions, combined; one row per partition, to broadcast."""
    per_partition = located.groupBy("_pid").agg(own.alias("_own"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(per_partition.select("_pid", combine("_own").over(earlier).alias("_before")))


def running_max(df: DataFrame, order: str, value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the greatest ``value`` of all rows up to this one by ``order``."""
    located = with_partition_index(sorted_checkpoint(df, [order]))
    inside = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    before = _from_earlier_partitions(located, F.max(value), F.max)
    reached = located.withColumn("_inside", F.max(value).over(inside)).join(before, "_pid", "left")
    return reached.select(*df.columns, F.greatest("_inside", "_before").alias(out_col))


def carry_forward(df: DataFrame, key: str, order: Sequence[str], value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the last ``value`` that is not null among the rows of the same ``key`` up to this one by ``order``.

    With events and questions in one table this is an as-of join.  The rows are
    range-sorted by key and order, so a key with very many rows lies in several
    partitions; each gets the last value before it from a small table with one
    row per partition.
    """
    located = with_partition_index(sorted_checkpoint(df, [key, *order]))
    told = F.col(value).isNotNull()
    tail = F.max_by(F.struct(F.col(key).alias("key"), F.col(value).alias("value")), F.when(told, F.col("_idx")))
    before = _from_earlier_partitions(located, tail, lambda c: F.last(c, ignorenulls=True))
    inside = Window.partitionBy("_pid", key).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    filled = located.withColumn("_inside", F.last(value, ignorenulls=True).over(inside)).join(before, "_pid", "left")
    carried = F.when(F.col("_before.key").eqNullSafe(F.col(key)), F.col("_before.value"))
    return filled.select(*df.columns, F.coalesce("_inside", carried).alias(out_col))
