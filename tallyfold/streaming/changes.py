"""Change-log streams: hourly counts, latest change per id, late-change routing
and a continuously maintained table.

The log arrives as Parquet files in arrival (``received_at``) order.  Every
job here is checkpointed: the file source's log fixes which files each
micro-batch read and the state store keeps de-duplication keys and running
aggregates, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyfold.functions.times import utc_hour, utc_instant
from tallyfold.operators import changes as ch
from tallyfold.session import path_exists, read_small_text, write_small_text
from tallyfold.sources.tables import EMPLOYEE_SCHEMA, table_scan
from tallyfold.streaming.sinks import epoch_sink, latest_per_key, run_to_end

CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("seq", LongType()),
        StructField("op", StringType()),
        StructField("id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("salary", IntegerType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
)


def change_stream(spark: SparkSession, src: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log under ``src`` as a stream of rows, oldest files first."""
    reader = spark.readStream.schema(CHANGES_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(src)


def checked_stream(stream: DataFrame) -> DataFrame:
    """Add ``op_norm`` and ``status`` to streamed changes, by the rules of the change log's validation."""
    norm = ch.op_norm("op")
    status = (
        F.when(norm.isNull() | ~norm.isin(*ch.OPS), F.lit("bad_op"))
        .when(norm.isin("UPDATE", "DELETE") & F.col("id").isNull(), F.lit("null_id"))
        .when(norm.isin("INSERT", "UPDATE") & F.col("salary").isNull(), F.lit("null_salary"))
        .otherwise(F.lit("ok"))
    )
    return stream.withColumn("op_norm", norm).withColumn("status", status)


def hourly_change_counts(
    spark: SparkSession, src: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct changes per (hour of changed_at, op_norm), late rows in their own hour.

    Copies are dropped with stateful de-duplication on change_id (no
    watermark: a copy may come any time later), then counted in update
    mode.  Returns the counts after all files now present.
    """
    stream = change_stream(spark, src, max_files_per_trigger).dropDuplicates(["change_id"])
    counts = (
        stream.select(utc_hour("changed_at").alias("window_start"), ch.op_norm("op").alias("op_norm"))
        .groupBy("window_start", "op_norm")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(epoch_sink(sink)), checkpoint)
    return latest_per_key(spark, sink, ["window_start", "op_norm"])


def watermarked_change_counts(
    spark: SparkSession, src: str, out: str, checkpoint: str, delay: str = "2 hours", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly counts per op that close once the watermark passes the hour.

    Event time is ``changed_at``.  Rows older than the watermark are dropped
    by Spark, copies within it are de-duplicated, and each closed hour is
    appended once to a Parquet sink (exactly once with the checkpoint).  With
    two stateful steps Spark judges lateness against the previous
    micro-batch's watermark, so a row is dropped from the batch after the one
    that moved the watermark past it.
    """
    stream = change_stream(spark, src, max_files_per_trigger).withColumn("event_time", utc_instant("changed_at"))
    counted = (
        stream.withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["change_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), ch.op_norm("op").alias("op_norm"))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op_norm", "changes"
        )
    )
    run_to_end(counted.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def latest_change_stream(
    spark: SparkSession, src: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the last valid update or delete per id (by batch_id, seq, change_id)."""
    ok = checked_stream(change_stream(spark, src, max_files_per_trigger)).filter(
        (F.col("status") == "ok") & F.col("op_norm").isin("UPDATE", "DELETE")
    )
    best = ok.groupBy("id").agg(
        F.max(F.struct("batch_id", "seq", "change_id", "op_norm", "salary", "changed_at")).alias("b")
    )
    flat = best.select(
        "id",
        F.col("b.change_id").alias("change_id"),
        F.col("b.op_norm").alias("op_norm"),
        F.when(F.col("b.op_norm") == "DELETE", F.lit(None).cast("int")).otherwise(F.col("b.salary")).alias("salary"),
        F.col("b.changed_at").alias("changed_at"),
    )
    run_to_end(flat.writeStream.outputMode("update").foreachBatch(epoch_sink(sink)), checkpoint)
    return latest_per_key(spark, sink, ["id"])


def late_change_stream(
    spark: SparkSession, src: str, out: str, checkpoint: str, max_delay_us: int = 3_600_000_000,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route changes received more than ``max_delay_us`` after they were made to a quarantine sink.

    Only late rows enter the de-duplication state, so it stays small.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at"))
    late = change_stream(spark, src, max_files_per_trigger).withColumn("delay_us", delay).filter(F.col("delay_us") > max_delay_us)
    routed = late.dropDuplicates(["change_id"])
    run_to_end(routed.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def maintain_table_stream(
    spark: SparkSession, table_path: str, src: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a table current from the streamed change log.

    Each micro-batch of new (de-duplicated) changes is applied to the latest
    table version with the batch-order rules of the change-log operator and
    written as a new version ``work/tables/v=<epoch>``; a small state record
    (epoch, id counter, table location) is replaced afterwards.  A replayed
    micro-batch whose epoch is already recorded is skipped, so a restart
    applies every change exactly once.  Changes arriving after later batches
    were applied take effect when they arrive.
    """
    state_file = f"{work}/state.json"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        raw = read_small_text(spark, state_file)
        state = json.loads(raw) if raw else None
        if state is not None and epoch_id <= state["epoch"]:
            return
        base_path = state["table"] if state else table_path
        base = table_scan(spark, base_path, EMPLOYEE_SCHEMA)
        last_id = state["last_id"] if state else None
        result = ch.apply_change_log(base, batch.select(*[f.name for f in CHANGES_SCHEMA.fields]), last_id)
        dest = f"{work}/tables/v={epoch_id:012d}"
        if path_exists(spark, dest):
            dest = f"{dest}-retry"
        result.table.write.mode("overwrite").parquet(dest)
        result.quarantine.write.mode("overwrite").parquet(f"{work}/quarantine/v={epoch_id:012d}")
        write_small_text(spark, state_file, json.dumps({"epoch": epoch_id, "last_id": result.last_id, "table": dest}))

    stream = change_stream(spark, src, max_files_per_trigger).dropDuplicates(["change_id"])
    run_to_end(stream.writeStream.foreachBatch(apply), f"{work}/checkpoint")
    state = json.loads(read_small_text(spark, state_file) or "null")
    return table_scan(spark, state["table"] if state else table_path, EMPLOYEE_SCHEMA)
