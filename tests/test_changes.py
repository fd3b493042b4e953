"""Change-log operators against a row-by-row replay, on made-up rows and on the scale tables."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import rows
from replay import replay
from tallyfold.operators import changes as ch
from tallyfold.sources.tables import EMPLOYEE_SCHEMA
from tallyfold.streaming.changes import CHANGES_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def change(cid, batch, seq, op, id=None, first=None, last=None, salary=None, late_hours=0):
    made = T0 + dt.timedelta(minutes=cid)
    return {
        "change_id": cid, "batch_id": batch, "seq": seq, "op": op, "id": id, "first_name": first,
        "last_name": last, "salary": salary, "changed_at": made,
        "received_at": made + dt.timedelta(hours=late_hours, seconds=1),
    }


# Made-up change log covering the awkward cases.
TABLE = [
    {"id": 1, "first_name": "A", "last_name": "B", "salary": 10},
    {"id": 2, "first_name": None, "last_name": "C", "salary": 20},
    {"id": 5, "first_name": "D", "last_name": None, "salary": 2147483647},
]
LOG = [
    change(1, 10, 1, "INSERT", None, "N1", "L1", 100),
    change(2, 10, 2, " insert ", 99, "N2", "L2", 200),      # id of an insert is ignored
    change(3, 10, 3, "UPDATE", 6, salary=111),              # updates the row inserted in this batch (id 6)
    change(4, 10, 4, "Delete", 7),                          # deletes the other new row in its own batch
    change(5, 20, 1, "update", 1, salary=11),
    change(6, 20, 2, "UPDATE", 1, salary=12),               # highest seq wins
    change(7, 20, 3, "UPDATE", 2, salary=21),
    change(8, 20, 3, "UPDATE", 2, salary=22),               # tie at the top seq: no effect
    change(8, 20, 3, "UPDATE", 2, salary=22),               # re-delivered copy
    change(9, 30, 1, "DELETE", 1),
    change(10, 40, 1, "UPDATE", 1, salary=13),              # after its delete: missing
    change(11, 30, 2, "UPDATE", 1, salary=15),              # same batch as the delete: applies first
    change(12, 50, 1, "UPSERT", 2, salary=1),
    change(13, 50, 2, None, 2, salary=1),
    change(14, 50, 3, "", 2, salary=1),
    change(15, 50, 4, "UPDATE", None, salary=1),
    change(16, 50, 5, "INSERT", None, "X", "Y", None),
    change(17, 60, 1, "UPDATE", 8, salary=5),               # aims at an id inserted later
    change(18, 70, 1, "INSERT", None, "Z", "W", 7, late_hours=5),
    change(19, 70, 2, "UPDATE", 5, salary=-1),
    change(20, 80, 1, "UPDATE", 2, salary=23),
    change(21, 80, 2, "UPDATE", 2, salary=24),
    change(22, 90, 1, "DELETE", 42),
]


@pytest.fixture()
def made_up(spark):
    table = spark.createDataFrame([tuple(r.values()) for r in TABLE], EMPLOYEE_SCHEMA)
    log = spark.createDataFrame([tuple(c.values()) for c in LOG], CHANGES_SCHEMA)
    return table, log


def test_validation_statuses(made_up):
    _, log = made_up
    got = {r["change_id"]: (r["op_norm"], r["status"]) for r in ch.validate_changes(log).collect()}
    assert len(got) == 22
    assert got[2] == ("INSERT", "ok")
    assert got[12] == ("UPSERT", "bad_op") and got[13] == (None, "bad_op") and got[14] == ("", "bad_op")
    assert got[15] == ("UPDATE", "null_id") and got[16] == ("INSERT", "null_salary")


def test_apply_matches_replay(made_up):
    table, log = made_up
    result = ch.apply_change_log(table, log)
    expected_rows, expected_audit, last = replay(TABLE, LOG)
    assert rows(result.table) == expected_rows
    assert rows(result.audit) == expected_audit
    assert result.last_id == last == 8
    reasons = {r["change_id"]: r["reason"] for r in result.quarantine.collect()}
    assert reasons == {
        7: "tie", 8: "tie", 10: "missing_key", 12: "bad_op", 13: "bad_op", 14: "bad_op",
        15: "null_id", 16: "null_salary", 17: "missing_key", 22: "missing_key",
    }


def test_apply_with_given_counter(made_up):
    table, log = made_up
    result = ch.apply_change_log(table, log, last_id=100)
    expected, _, last = replay(TABLE, LOG, last_id=100)
    assert rows(result.table) == expected and result.last_id == last == 103


def test_other_change_reports(spark, made_up):
    table, log = made_up
    # Judged against the table as given: ids the log inserts itself count as missing.
    assert sorted(r["change_id"] for r in ch.missing_key_changes(table, log).collect()) == [3, 4, 17, 22]
    latest = {r["id"]: (r["change_id"], r["op_norm"], r["salary"]) for r in ch.latest_change_per_id(log).collect()}
    assert latest[1] == (10, "UPDATE", 13) and latest[7] == (4, "DELETE", None) and latest[2] == (21, "UPDATE", 24)
    late = rows(ch.late_changes(log).select("change_id", "delay_us"))
    assert late == [(18, 5 * 3600 * 1_000_000 + 1_000_000)]
    counts = {r["batch_id"]: tuple(r)[1:5] for r in ch.change_counts_by_batch(log).collect()}
    assert counts[20] == (4, 4, 0, 5) and counts[50] == (5, 0, 5, 5)


def test_scale_tables_match_replay(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        emp = pq.read_table(f"{folder}/employee.parquet").to_pylist()
        log = pq.read_table(f"{folder}/employee_changes.parquet").to_pylist()
        expected, audit, _ = replay(emp, log)
        table = spark.read.parquet(f"{folder}/employee.parquet")
        result = ch.apply_change_log(table, spark.read.parquet(f"{folder}/employee_changes.parquet"))
        assert rows(result.table) == expected
        assert rows(result.audit) == audit


def test_dedup_keeps_one_copy(made_up):
    _, log = made_up
    assert ch.dedup_changes(log).count() == 22
    assert ch.dedup_changes(log).filter(F.col("change_id") == 8).count() == 1


def test_previous_in_group_splits_a_hot_key(spark):
    from tallyfold.operators.ordering import previous_in_group

    # Made-up rows: key 1 holds most of them, spread over several partitions.
    data = [(1, b, b * 10) for b in range(1, 400)] + [(k, b, k * 100 + b) for k in range(2, 30) for b in (1, 2, 3)]
    df = spark.createDataFrame(data, "id BIGINT, batch_id BIGINT, salary INT").repartition(7)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = previous_in_group(df, "id", ["batch_id"], "salary", "prev")
        parts = got.rdd.getNumPartitions()
        result = sorted(tuple(r) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = []
    for key in sorted({d[0] for d in data}):
        seq = sorted((d for d in data if d[0] == key), key=lambda d: d[1])
        for i, d in enumerate(seq):
            expected.append(d + ((seq[i - 1][2] if i else None),))
    assert parts > 2 and result == sorted(expected)


def test_history_matches_replay(spark, made_up, data_root):
    from replay import replay_history

    table, log = made_up
    assert rows(ch.employee_history(table, log)) == replay_history(TABLE, LOG)
    folder = os.path.join(data_root, "sf0.01")
    emp = pq.read_table(f"{folder}/employee.parquet").to_pylist()
    chg = pq.read_table(f"{folder}/employee_changes.parquet").to_pylist()
    got = ch.employee_history(spark.read.parquet(f"{folder}/employee.parquet"), spark.read.parquet(f"{folder}/employee_changes.parquet"))
    assert rows(got) == replay_history(emp, chg)


def test_snapshot_diff_matches_replay(spark, made_up):
    from tallyfold.plans.folder_jobs import snapshot_diff

    table, log = made_up
    after = ch.apply_change_log(table, log).table
    before_rows = {r["id"]: tuple(r.values()) for r in TABLE}
    after_rows = {r[0]: r for r in replay(TABLE, LOG)[0]}
    expected = sorted(
        [(i, "added") for i in after_rows if i not in before_rows]
        + [(i, "removed") for i in before_rows if i not in after_rows]
        + [(i, "changed") for i in before_rows if i in after_rows and before_rows[i] != after_rows[i]],
        key=repr,
    )
    assert rows(snapshot_diff(table, after)) == expected
