"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyfold.session import delete_own_path, new_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Saved:
    """A DataFrame written once as Parquet; ``table`` reads it, ``remove`` deletes the files again."""

    def __init__(self, df: DataFrame, label: str):
        self._spark = df.sparkSession
        self._path = new_work_dir(self._spark, label)
        df.write.option("compression", "zstd").parquet(self._path)
        self.table = self._spark.read.schema(df.schema).parquet(self._path)

    def remove(self) -> None:
        delete_own_path(self._spark, self._path)


@contextmanager
def without_old_shuffles(spark: SparkSession):
    """While this lasts, the shuffle files of a finished job are removed at once.

    Only for steps whose results are saved, as nothing may read those files again.
    """
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)
