"""A table kept by a change log, seen over time.

A batch takes effect at the latest time at which any of its changes, or of an
earlier batch's, was made; so effects never overtake one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.changes import lifecycle, salary_audit
from tallyfold.operators.ordering import add_order_position, carry_forward, running_max


def batch_times(changes: DataFrame) -> DataFrame:
    """batch_id and effective_at of every batch delivered, rejected changes included."""
    latest = changes.groupBy("batch_id").agg(F.max("changed_at").alias("_latest"))
    return running_max(latest, "batch_id", "_latest", "effective_at").select("batch_id", "effective_at")


def lookup_as_of(requests: DataFrame, table: DataFrame, changes: DataFrame) -> DataFrame:
    """Answer each request (request_id, id, requested_at) with the row as it stood at that time.

    Returns request_id, id, found, first_name, last_name and salary; the last
    three are null if the table did not hold the id then.  A null id is never
    found.  Versions and requests are sorted together, so many requests for one
    id with many versions cost no more than their number.
    """
    lc = lifecycle(table, changes)
    event = lambda df, batch, step, alive: df.select(
        "id", F.col(batch).alias("batch_id"), F.lit(step).alias("step"),
        F.struct(F.lit(alive).alias("alive"), F.col("salary").cast("int").alias("salary")).alias("state"),
    )
    gone = lc.spans.filter(F.col("died").isNotNull()).withColumn("salary", F.lit(None))
    asked = requests.filter(F.col("id").isNotNull()).select("request_id", "id", "requested_at")
    versions = (
        event(lc.rows, "born", 0, True).unionByName(event(lc.effective, "batch_id", 1, True)).unionByName(event(gone, "died", 2, False))
        .join(asked.select("id").distinct(), "id", "left_semi")
        # Stored rows have no batch, so no time, and sort before all requests.
        .join(batch_times(changes), "batch_id", "left").withColumnRenamed("effective_at", "at").withColumn("asks", F.lit(0))
    )
    questions = asked.select("id", "request_id", F.col("requested_at").alias("at"), F.lit(1).alias("asks"))
    both = versions.unionByName(questions, allowMissingColumns=True)
    told = carry_forward(both, "id", ["at", "asks", "batch_id", "step"], "state", "_then").filter(F.col("asks") == 1)
    names = lc.rows.select(F.col("id").alias("_id"), "first_name", "last_name")
    alive = F.coalesce(F.col("_then.alive"), F.lit(False))
    answered = told.join(names, (F.col("id") == F.col("_id")) & alive, "left").select(
        "request_id", "id", alive.alias("found"), "first_name", "last_name", F.when(alive, F.col("_then.salary")).alias("salary")
    )
    unasked = requests.filter(F.col("id").isNull()).select("request_id", "id", F.lit(False).alias("found"))
    return answered.unionByName(unasked, allowMissingColumns=True)


def payroll_by_month(table: DataFrame, changes: DataFrame) -> DataFrame:
    """month, joined, departed, employees and total_salary, from the first batch's month to the last one's.

    The last two hold after all batches that took effect before the month's
    end.  They are running sums of signed changes, so no earlier version of
    the table is rebuilt.  Months without a batch appear; a log without batches
    gives no rows.
    """
    lc = lifecycle(table, changes)
    signed = lambda df, joined, departed, salary: df.select(
        "batch_id", F.lit(joined).alias("joined"), F.lit(departed).alias("departed"), salary.cast("long").alias("salary")
    )
    born = lc.rows.filter(F.col("born").isNotNull()).withColumnRenamed("born", "batch_id")
    last = lc.effective.groupBy("id").agg(F.max(F.struct("batch_id", "salary")).alias("_last"))
    gone = (
        lc.spans.filter(F.col("died").isNotNull()).select("id", F.col("died").alias("batch_id"))
        .join(lc.rows.select("id", "salary"), "id").join(last, "id", "left")
    )
    moved = F.col("new_salary").cast("long") - F.col("old_salary")
    batches = (
        signed(born, 1, 0, F.col("salary"))
        .unionByName(signed(salary_audit(lc), 0, 0, moved))
        .unionByName(signed(gone, 0, 1, -F.coalesce("_last.salary", "salary").cast("long")))
        .groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in ("joined", "departed", "salary")])
    )
    times = batch_times(changes).withColumn("month", F.trunc(F.to_date("effective_at"), "month"))
    monthly = batches.join(times, "batch_id").groupBy("month").agg(*[F.sum(c).alias(c) for c in ("joined", "departed", "salary")])
    months = times.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month")
    )
    start = table.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("salary").cast("long")).alias("total")).first()
    # One row per month.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = months.join(monthly, "month", "left").na.fill(0, ["joined", "departed", "salary"])
    return filled.select(
        "month", "joined", "departed",
        (F.lit(start["n"]) + F.sum(F.col("joined") - F.col("departed")).over(so_far)).alias("employees"),
        (F.lit(start["total"] or 0).cast("long") + F.sum("salary").over(so_far)).alias("total_salary"),
    )


def in_order_of_arrival(changes: DataFrame) -> DataFrame:
    """The change log with its batches renumbered from 1 in order of arrival.

    A batch arrives with its last change, rejected ones included; batches that
    arrive at the same moment keep their order.
    """
    arrived = changes.groupBy("batch_id").agg(F.max("received_at").alias("_arrived"))
    order = add_order_position(arrived, ["_arrived", "batch_id"], "_number").select("batch_id", "_number")
    numbered = changes.join(order, "batch_id")
    return numbered.select(*[F.col("_number").alias(c) if c == "batch_id" else F.col(c) for c in changes.columns])


def undo_batches(table: DataFrame, changes: DataFrame) -> DataFrame:
    """What takes back each batch: batch_id, id, op and the row as it stood just before.

    ``op`` is DELETE for a row that the batch added (its values are null),
    UPDATE for one it changed and INSERT for one it removed.  A row added and
    removed by one batch, or set to the salary it had, needs nothing.
    """
    lc = lifecycle(table, changes)
    undo = lambda df, batch, op, salary: df.select(
        F.col(batch).alias("batch_id"), "id", F.lit(op).alias("op"), salary.cast("int").alias("salary")
    )
    survived = F.col("died").isNull() | (F.col("died") != F.col("born"))
    added = lc.spans.filter(F.col("born").isNotNull() & survived)
    updated = salary_audit(lc).filter(F.col("old_salary") != F.col("new_salary")).join(lc.spans, "id").filter(
        ~F.col("batch_id").eqNullSafe(F.col("born")) & ~F.col("batch_id").eqNullSafe(F.col("died"))
    )
    # An update by the deleting batch itself is taken back with it.
    last = lc.effective.filter(F.col("died").isNull() | (F.col("batch_id") < F.col("died"))).groupBy("id").agg(
        F.max(F.struct("batch_id", "salary")).alias("_last")
    )
    removed = (
        lc.spans.filter(F.col("died").isNotNull() & (F.col("born").isNull() | survived)).select("id", "died")
        .join(lc.rows.select("id", "salary"), "id").join(last, "id", "left")
    )
    told = (
        undo(added, "born", "DELETE", F.lit(None))
        .unionByName(undo(updated, "batch_id", "UPDATE", F.col("old_salary")))
        .unionByName(undo(removed, "died", "INSERT", F.coalesce("_last.salary", "salary")))
    )
    kept = F.col("op") != "DELETE"
    return told.join(lc.rows.select("id", "first_name", "last_name"), "id").select(
        "batch_id", "id", "op", F.when(kept, F.col("first_name")).alias("first_name"), F.when(kept, F.col("last_name")).alias("last_name"), "salary"
    )


def rolled_back(table: DataFrame, undo: DataFrame, after: int) -> DataFrame:
    """``table``, as all batches left it, returned to its state after batch ``after``.

    Taking back the latest batch first leaves each row as it stood before the
    earliest batch taken back, so only that one counts.
    """
    values = [c for c in table.columns if c != "id"]
    first = undo.filter(F.col("batch_id") > after).groupBy("id").agg(F.min_by(F.struct("op", *values), "batch_id").alias("_row"))
    back = first.filter(F.col("_row.op") != "DELETE").select("id", *[F.col(f"_row.{c}").alias(c) for c in values])
    return table.join(first, "id", "left_anti").unionByName(back)
