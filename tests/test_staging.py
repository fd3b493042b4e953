"""Typing and merging raw exported records, on made-up records with every odd form."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from replay import replay
from tallyfold.operators.staging import conform_staging, export_disagreements, upsert_staging
from tallyfold.plans import folder_jobs
from tallyfold.sources.tables import EMPLOYEE_SCHEMA

T = dt.datetime(2026, 1, 1)
SCHEMA = "record_id BIGINT, emp_id STRING, first_name STRING, last_name STRING, salary STRING, source_file STRING, loaded_at TIMESTAMP_NTZ"

# Made-up export records.
RECORDS = [
    (1, " 7 ", "A", "B", " 1000 ", "f1", T),
    (2, "E7", "A", "B", "1000", "f1", T),
    (3, "7.0", "A", "B", "1000", "f1", T),
    (4, "", "A", "B", "1000", "f1", T),
    (5, None, "A", "B", "1000", "f1", T),
    (6, "-3", "A", "B", "1000", "f1", T),
    (7, "99999999999999999999", "A", "B", "1000", "f1", T),
    (8, "0", "A", "B", "1000", "f1", T),
    (9, "9223372036854775807", "A", "B", "+12", "f1", T),
    (10, "8", "A", "B", "1,000", "f1", T),
    (11, "8", "A", "B", "10.5", "f1", T),
    (12, "8", "A", "B", "n/a", "f1", T),
    (13, "8", "A", "B", "", "f1", T),
    (14, "8", "A", "B", None, "f1", T),
    (15, "8", "A", "B", "2147483648", "f1", T),
    (16, "8", None, "C", "-2147483648", "f1", T),
    (17, "0007", "X", None, "\t5", "f1", T),
    (16, "8", None, "C", "-2147483648", "f1", T),
]


def test_statuses_and_values(spark):
    got = {r["record_id"]: (r["id"], r["salary"], r["status"]) for r in conform_staging(spark.createDataFrame(RECORDS, SCHEMA)).collect()}
    assert len(got) == 17
    assert got[1] == (7, 1000, "ok")
    # Each value is NULL only when that value is invalid.
    for rid in (2, 3, 4, 5, 6, 7, 8):
        assert got[rid] == (None, 1000, "bad_id")
    assert got[9] == (9223372036854775807, 12, "ok")
    for rid in (10, 11, 12, 13, 14, 15):
        assert got[rid] == (8, None, "bad_salary")
    assert got[16] == (8, -2147483648, "ok")
    assert got[17] == (7, None, "bad_salary")


def test_upsert_latest_record_wins(spark):
    table = spark.createDataFrame([(7, "old", "name", 1), (9, "keep", "me", 2)], EMPLOYEE_SCHEMA)
    recs = spark.createDataFrame(
        [
            (1, "7", "first", "x", "10", "f", T),
            (2, "7", None, "y", "20", "f", T + dt.timedelta(days=1)),
            (3, "7", "tie-low", "z", "30", "f", T + dt.timedelta(days=2)),
            (4, "7", "tie-high", "z", "40", "f", T + dt.timedelta(days=2)),
            (5, "12", "new", "row", "50", "f", T),
            (6, "bad", "ignored", "row", "60", "f", T + dt.timedelta(days=9)),
        ],
        SCHEMA,
    )
    merged = upsert_staging(table, conform_staging(recs))
    assert rows(merged) == [(12, "new", "row", 50), (7, "tie-high", "z", 40), (9, "keep", "me", 2)]
    assert rows(upsert_staging(table, conform_staging(recs))) == rows(merged)


def test_disagreements_with_exports(spark):
    table = spark.createDataFrame([(1, "a", None, 10), (2, "Bo", "x", -5), (3, None, "", 7)], EMPLOYEE_SCHEMA)
    recs = [
        (1, "1", "a", None, "10", "f", T),
        (2, "2", "bo", "x ", "5", "f", T),
        (3, "3", "", "", "7", "f", T),
        (4, "4", "gone", "x", "1", "f", T),
        (5, "5", "never", "x", "1", "f", T),
        (6, "6", "bad", "record", "?", "f", T),
    ]
    conformed = conform_staging(spark.createDataFrame(recs * 2, SCHEMA))
    once = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4)], "id BIGINT")
    assert rows(export_disagreements(table, once, conformed)) == [
        (2, "first_name", "Bo", "bo", 2), (2, "last_name", "x", "x ", 2), (2, "salary", "-5", "5", 2),
        (3, "first_name", None, "", 3), (4, "departed", None, None, 4), (5, "unknown", None, None, 5),
    ]


def test_reconciling_whole_tables_against_a_replay(spark, sf_small):
    read = lambda name: spark.read.parquet(f"{sf_small}/{name}.parquet")
    stored, changes = ([r.asDict() for r in read(n).collect()] for n in ("employee", "employee_changes"))
    final, _, last_id = replay(stored, changes)
    now = {r[0]: r[1:] for r in final}
    once = {r["id"] for r in stored}
    once |= set(range(max(once) + 1, last_id + 1))
    said = {}
    for r in conform_staging(read("employee_staging")).filter("status = 'ok'").collect():
        said[r["id"]] = max(said.get(r["id"], ()), (r["loaded_at"], r["record_id"], r))
    expected = []
    for i, (_, record, r) in said.items():
        if i not in now:
            expected.append((i, "departed" if i in once else "unknown", None, None, record))
            continue
        for c, old in zip(("first_name", "last_name", "salary"), now[i]):
            if old != r[c]:
                expected.append((i, c, None if old is None else str(old), None if r[c] is None else str(r[c]), record))
    assert rows(folder_jobs.reconcile_employee_exports(spark, sf_small)) == sorted(expected, key=repr)
