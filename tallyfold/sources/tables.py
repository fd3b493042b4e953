"""Typed table reading and the entity mapping check.

Nothing is inferred: a table is read with the schema the caller declares.
Parquet readers drop NOT NULL, so :func:`conform` checks keys and required
columns itself, in one aggregation job, before handing rows on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

EMPLOYEE_SCHEMA = StructType(
    [
        StructField("id", LongType(), False),
        StructField("first_name", StringType(), True),
        StructField("last_name", StringType(), True),
        StructField("salary", IntegerType(), False),
    ]
)

# Stored column -> (entity field, Spark type) for the employee entity.
EMPLOYEE_MAPPING: list[tuple[str, str, str]] = [
    ("id", "id", "bigint"),
    ("first_name", "firstName", "string"),
    ("last_name", "lastName", "string"),
    ("salary", "salary", "int"),
]


class ConformError(ValueError):
    """A table does not satisfy its declared mapping (key or required column)."""


def table_scan(spark: SparkSession, source: str, schema: StructType = EMPLOYEE_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Read a stored table with a declared schema; a catalog name is read with ``spark.table``."""
    if fmt == "table":
        df = spark.table(source)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).format(fmt).load(source)


def check_key(df: DataFrame, key: str, required: Sequence[str] = ()) -> None:
    """Raise :class:`ConformError` on a NULL or repeated key or a NULL required column.

    One job: rows are grouped by key (partial aggregation keeps a hot key
    cheap) and the group sizes are reduced to four numbers.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(required)],
    )
    exprs = [
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.lit(1))), F.lit(0)).alias("dup_keys"),
    ] + [F.coalesce(F.sum(f"null_{i}"), F.lit(0)).alias(f"null_{i}") for i in range(len(required))]
    row = per_key.agg(*exprs).first()
    problems = []
    if row["null_keys"]:
        problems.append(f"{row['null_keys']} rows with NULL {key}")
    if row["dup_keys"]:
        problems.append(f"{row['dup_keys']} repeated values of {key}")
    for i, c in enumerate(required):
        if row[f"null_{i}"]:
            problems.append(f"{row[f'null_{i}']} rows with NULL {c}")
    if problems:
        raise ConformError("; ".join(problems))


def conform(
    df: DataFrame,
    mapping: Sequence[tuple[str, str, str]] = EMPLOYEE_MAPPING,
    key: str = "id",
    required: Sequence[str] = ("salary",),
) -> DataFrame:
    """Select, rename and type the mapped columns, after checking the key.

    ``mapping`` lists (stored column, field name, type).  A missing column
    raises at once; a value that does not fit its type raises through
    Spark's ANSI cast; NULL or repeated keys and NULL required columns raise
    before any row is returned.
    """
    missing = [src for src, _, _ in mapping if src not in df.columns]
    if missing:
        raise ConformError(f"missing columns: {', '.join(missing)}")
    typed = df.select(*[F.col(src).cast(t).alias(src) for src, _, t in mapping])
    check_key(typed, key, required)
    return typed.select(*[F.col(src).alias(dst) for src, dst, _ in mapping])
