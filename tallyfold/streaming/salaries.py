"""Salary changes reported with their old and new value as they arrive.

Each employee's present salary is kept as state, so a change is reported in the
micro-batch that brings it.  Employees with neighbouring ids share one state, as
a Python call for each employee would take longer than its changes.  Changes take effect singly in order of arrival;
batches play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.times import utc_instant
from tallyfold.sources.tables import EMPLOYEE_SCHEMA, table_scan
from tallyfold.streaming.changes import change_stream, checked_stream
from tallyfold.streaming.sinks import run_to_end

#: So many consecutive ids share one state.
SPAN = 1000

AUDIT = "change_id BIGINT, id BIGINT, old_salary INT, new_salary INT"


def _follow(key, portions: Iterator, state) -> Iterator:
    """Apply the new changes of a span of ids in order of arrival; the state is their present salaries and which rows are gone."""
    import pandas as pd

    changes = pd.concat(portions).sort_values(["arrived", "change_id"])
    ids, salaries, deleted = state.get if state.exists else ([], [], [])
    present, gone, told = dict(zip(ids, salaries)), set(deleted), []
    for change in changes.itertuples():
        if change.id in gone:
            continue
        if change.op_norm == "DELETE":
            gone.add(change.id)
            present.pop(change.id, None)
        else:
            before = present[change.id] if change.id in present else int(change.start)
            present[change.id] = int(change.salary)
            told.append((change.change_id, change.id, before, present[change.id]))
    state.update((list(present), list(present.values()), list(gone)))
    yield pd.DataFrame(told, columns=["change_id", "id", "old_salary", "new_salary"])


def salary_audit_stream(
    spark: SparkSession, table_path: str, src: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append a row to ``out`` for every valid salary update that reaches an employee of the table.

    ``src`` receives the change log as Parquet files in order of arrival
    (``received_at``, then ``change_id``).  Every change counts once, however
    often it is delivered.  A deleted id never comes back, and inserts are left
    out, as their ids are not known on arrival.  Returns all rows reported so
    far: change_id, id, old_salary and new_salary.  A stopped run goes on from
    ``checkpoint`` without losing or repeating a row.
    """
    start = table_scan(spark, table_path, EMPLOYEE_SCHEMA).select("id", F.col("salary").alias("start"))
    valid = (
        checked_stream(change_stream(spark, src, max_files_per_trigger))
        .filter((F.col("status") == "ok") & F.col("op_norm").isin("UPDATE", "DELETE"))
        .select("change_id", "id", "op_norm", "salary", F.unix_micros(utc_instant("received_at")).alias("arrived"))
        .dropDuplicates(["change_id"])
    )
    spans = valid.join(start, "id").withColumn("span", F.floor(F.col("id") / SPAN)).groupBy("span")
    kept = "ids ARRAY<BIGINT>, salaries ARRAY<INT>, gone ARRAY<BIGINT>"
    told = spans.applyInPandasWithState(_follow, AUDIT, kept, "append", "NoTimeout")
    run_to_end(told.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.schema(AUDIT).parquet(out)
