"""Results that must hold when the cluster changes, a job stops or ids are very large."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyfold.functions.times import utc_hour, utc_instant
from tallyfold.operators.ordering import previous_in_group
from tallyfold.operators.salaries import id_gaps
from tallyfold.operators.staging import conform_staging
from tallyfold.session import read_small_text, write_small_text

BIG = 2**53


def test_state_record_keeps_last_complete_version(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/state.json"
    assert read_small_text(spark, path) is None
    write_small_text(spark, path, "first")
    write_small_text(spark, path, "second")
    (tmp_path / "state.json.tmp-12345678").write_text("half writt")
    assert read_small_text(spark, path) == "second"


def test_large_ids_stay_exact(spark):
    gaps = id_gaps(spark.createDataFrame([(BIG + 1,), (BIG + 7,)], "id BIGINT")).collect()
    assert [tuple(r) for r in gaps] == [(BIG + 2, BIG + 6, 5)]
    df = spark.createDataFrame([(1, 1, None), (1, 2, BIG + 1), (1, 3, BIG + 3)], "id BIGINT, n BIGINT, v BIGINT")
    got = {r["n"]: r["before"] for r in previous_in_group(df, "id", ["n"], "v", "before").collect()}
    assert got == {1: None, 2: None, 3: BIG + 1}


def test_line_end_is_no_digit(spark):
    kinds = "record_id BIGINT, emp_id STRING, first_name STRING, last_name STRING, salary STRING, source_file STRING, loaded_at TIMESTAMP"
    rows = [(1, "7\n", "a", "b", "10", "f", None), (2, "7", "a", "b", "10\n", "f", None), (3, " 7 ", "a", "b", "+10", "f", None)]
    got = {r["record_id"]: r["status"] for r in conform_staging(spark.createDataFrame(rows, kinds)).collect()}
    assert got == {1: "bad_id", 2: "bad_salary", 3: "ok"}


def test_utc_hours_stay_apart_where_clocks_go_back(spark):
    times = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2026-11-01 05:15:00', TIMESTAMP_NTZ'2026-11-01 06:15:00.25')) AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = times.select(F.unix_seconds(utc_hour("t")) % 86_400, F.unix_micros(utc_instant("t")) % 86_400_000_000).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(tuple(r) for r in got) == [(5 * 3600, 18_900_000_000), (6 * 3600, 22_500_250_000)]
