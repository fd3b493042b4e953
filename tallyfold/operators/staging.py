"""Typing raw exported employee records and merging them into the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.tokens import trim_spaces

_DIGITS = r"^[0-9]+\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def conform_staging(staging: DataFrame) -> DataFrame:
    """One row per record id with typed id and salary and a ``status``.

    emp_id is valid when, trimmed of U+0020, it is ASCII digits whose value
    is 1 to 2^63-1; salary is valid when, trimmed, it is an optional sign and
    ASCII digits that fit a 32-bit integer.  status: 'bad_id', else
    'bad_salary', else 'ok'.  Invalid values become NULL.
    """
    rec = staging.dropDuplicates(["record_id"])
    raw_id = trim_spaces("emp_id")
    raw_salary = trim_spaces("salary")
    as_id = F.when(F.regexp_like(raw_id, F.lit(_DIGITS)), F.expr("try_cast(trim(emp_id) AS BIGINT)"))
    as_id = F.when(as_id >= 1, as_id)
    as_salary = F.when(F.regexp_like(raw_salary, F.lit(_SIGNED_DIGITS)), F.expr("try_cast(trim(salary) AS INT)"))
    typed = rec.select(
        "record_id",
        as_id.alias("id"),
        "first_name",
        "last_name",
        as_salary.alias("typed_salary"),
        "loaded_at",
        F.col("emp_id").alias("raw_emp_id"),
        F.col("salary").alias("raw_salary"),
        "source_file",
    )
    status = (
        F.when(F.col("id").isNull(), F.lit("bad_id"))
        .when(F.col("typed_salary").isNull(), F.lit("bad_salary"))
        .otherwise(F.lit("ok"))
    )
    return typed.withColumn("status", status).withColumnRenamed("typed_salary", "salary")


def latest_records(conformed: DataFrame) -> DataFrame:
    """What the exports last said of each id: the ok record with the latest ``loaded_at``, then the highest record_id."""
    ok = conformed.filter(F.col("status") == "ok")
    latest = F.max(F.struct("loaded_at", "record_id", "first_name", "last_name", "salary")).alias("w")
    return ok.groupBy("id").agg(latest).select("id", "w.record_id", "w.first_name", "w.last_name", "w.salary")


def upsert_staging(table: DataFrame, conformed: DataFrame) -> DataFrame:
    """Merge ok records: per id the latest ``loaded_at`` (then highest record_id) wins.

    Existing ids take the winner's names and salary (NULL names included);
    new ids are added; rows without a record are unchanged.
    """
    win = latest_records(conformed).select(
        F.col("id").alias("_wid"),
        F.col("first_name").alias("_f"),
        F.col("last_name").alias("_l"),
        F.col("salary").alias("_s"),
    )
    merged = table.join(win, table["id"] == win["_wid"], "full_outer")
    hit = F.col("_wid").isNotNull()
    return merged.select(
        F.coalesce(table["id"], F.col("_wid")).alias("id"),
        F.when(hit, F.col("_f")).otherwise(table["first_name"]).alias("first_name"),
        F.when(hit, F.col("_l")).otherwise(table["last_name"]).alias("last_name"),
        F.when(hit, F.col("_s")).otherwise(table["salary"]).cast("int").alias("salary"),
    )


def export_disagreements(table: DataFrame, once_held: DataFrame, conformed: DataFrame) -> DataFrame:
    """Where ``table`` differs from what the exports last said: id, finding, table_value, export_value, record_id.

    finding names the column with another value ('first_name', 'last_name',
    'salary'); an id that the table lacks is 'departed' if it is among the ids
    of ``once_held``, else 'unknown', without values.  Null equals only null.
    """
    held = table.select("id", F.struct("first_name", "last_name", "salary").alias("now"))
    known = once_held.select("id").distinct().withColumn("known", F.lit(True))
    said = latest_records(conformed).join(held, "id", "left").join(known, "id", "left")
    none = F.lit(None).cast("string")

    def finding(name, old, new):
        return F.struct(F.lit(name).alias("finding"), old.alias("table_value"), new.alias("export_value"))

    differing = F.array(*[
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(c)), finding(c, F.col(f"now.{c}").cast("string"), F.col(c).cast("string")))
        for c in ("first_name", "last_name", "salary")
    ])
    absent = F.array(F.when(F.col("known"), finding("departed", none, none)).otherwise(finding("unknown", none, none)))
    findings = F.when(F.col("now").isNull(), absent).otherwise(F.filter(differing, lambda f: f.isNotNull()))
    return said.select("id", "record_id", F.inline(findings)).select("id", "finding", "table_value", "export_value", "record_id")
