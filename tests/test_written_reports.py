"""Reports that the insert, update and delete jobs write beside their tables."""

from __future__ import annotations

import os

from tallyfold.plans import folder_jobs as fj


def test_reports_are_written(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    known = {r["id"] for r in spark.read.parquet(f"{folder}/employee.parquet").select("id").collect()}
    changes = spark.read.parquet(f"{folder}/employee_changes.parquet")
    table = fj.insert_rows(spark, folder, str(tmp_path / "insert"))
    assert spark.read.parquet(str(tmp_path / "insert/last_id")).first()[0] == table.agg({"id": "max"}).first()[0]
    for op, job in (("UPDATE", fj.update_by_key), ("DELETE", fj.delete_by_key)):
        job(spark, folder, str(tmp_path / op))
        missing = {r[0] for r in spark.read.parquet(str(tmp_path / op / "missing")).collect()}
        valid = {r["id"] for r in fj.ch.ok_changes(changes, op).collect()}
        assert missing == valid - known
    assert "id" in spark.read.parquet(str(tmp_path / "UPDATE/ties")).columns
