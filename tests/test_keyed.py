"""Keyed-table operators: the classic demo and the edge cases of bulk changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from conftest import rows
from tallyfold.operators import keyed
from tallyfold.sources.tables import EMPLOYEE_SCHEMA, ConformError, conform

UPD = "id BIGINT, salary INT, batch_id BIGINT, seq BIGINT, change_id BIGINT"


def empty(spark):
    return spark.createDataFrame([], EMPLOYEE_SCHEMA)


def test_demo_steps(spark):
    new = spark.createDataFrame(
        [(0, "Zara", "Ali", 1000), (1, "Daisy", "Das", 1000), (2, "John", "Paul", 1000)],
        "ord INT, first_name STRING, last_name STRING, salary INT",
    )
    step1 = keyed.insert_rows(empty(spark), new, order=["ord"])
    assert step1.last_id == 3
    assert rows(step1.table) == [(1, "Zara", "Ali", 1000), (2, "Daisy", "Das", 1000), (3, "John", "Paul", 1000)]
    step2 = keyed.update_by_key(step1.table, spark.createDataFrame([(1, 3000, 1, 1, 1)], UPD)).table
    assert rows(step2) == [(1, "Zara", "Ali", 3000), (2, "Daisy", "Das", 1000), (3, "John", "Paul", 1000)]
    step3 = keyed.delete_by_key(step2, spark.createDataFrame([(2,)], "id BIGINT")).table
    assert rows(step3) == [(1, "Zara", "Ali", 3000), (3, "John", "Paul", 1000)]
    step4 = keyed.delete_all(step3)
    assert step4.count() == 0 and step4.schema == step3.schema
    lines = [r["line"] for r in keyed.format_rows(step1.table).collect()]
    assert "First Name: Zara  Last Name: Ali  Salary: 1000" in lines
    after = keyed.insert_rows(step4, new.limit(1), order=["ord"], last_id=step1.last_id)
    assert [r["id"] for r in after.table.collect()] == [4]
    assert [r["id"] for r in keyed.insert_rows(step4, new.limit(1), order=["ord"]).table.collect()] == [1]


def test_format_null_name(spark):
    df = spark.createDataFrame([(1, None, "Ali", 1000)], EMPLOYEE_SCHEMA)
    assert keyed.format_rows(df).first()["line"] == "First Name: null  Last Name: Ali  Salary: 1000"


@pytest.mark.parametrize(
    "data",
    [
        [(None, "a", "b", 1)],
        [(1, "a", "b", None)],
        [(1, "a", "b", 1), (1, "c", "d", 2)],
    ],
)
def test_conform_rejects_bad_keys(spark, data):
    df = spark.createDataFrame(data, "id BIGINT, first_name STRING, last_name STRING, salary INT")
    with pytest.raises(ConformError):
        conform(df)


def test_conform_rejects_missing_column_and_overflow(spark):
    with pytest.raises(ConformError):
        conform(spark.createDataFrame([(1, "a", 1)], "id BIGINT, first_name STRING, salary INT"))
    big = spark.createDataFrame([(1, "a", "b", 2**40)], "id BIGINT, first_name STRING, last_name STRING, salary BIGINT")
    with pytest.raises(Exception):
        conform(big)


def test_conform_renames(spark):
    df = spark.createDataFrame([(1, "a", None, 5)], EMPLOYEE_SCHEMA)
    out = conform(df)
    assert out.columns == ["id", "firstName", "lastName", "salary"]
    assert rows(out) == [(1, "a", None, 5)]


def test_lookup(spark):
    table = spark.createDataFrame([(1, "a", "b", 5), (2, "c", "d", 6)], EMPLOYEE_SCHEMA)
    req = spark.createDataFrame([(10, 1), (11, 1), (12, 3), (13, None)], "request_id BIGINT, id BIGINT")
    got = rows(keyed.lookup_by_key(req, table))
    assert got == [
        (10, 1, True, "a", "b", 5),
        (11, 1, True, "a", "b", 5),
        (12, 3, False, None, None, None),
        (13, None, False, None, None, None),
    ]


def test_insert_identical_rows_get_distinct_ids(spark):
    table = spark.createDataFrame([(7, "x", "y", 1)], EMPLOYEE_SCHEMA)
    new = spark.createDataFrame([("a", "b", 1)] * 2, "first_name STRING, last_name STRING, salary INT")
    res = keyed.insert_rows(table, new)
    assert sorted(r["id"] for r in res.table.collect()) == [7, 8, 9]
    assert res.last_id == 9


def test_insert_ids_independent_of_partitioning(spark):
    data = [(f"n{i % 97}", f"l{i % 13}", i % 1000, i) for i in range(3000)]
    new = spark.createDataFrame(data, "first_name STRING, last_name STRING, salary INT, ord BIGINT")
    table = empty(spark)
    one = keyed.insert_rows(table, new.repartition(1), order=["ord"]).inserted
    seven = keyed.insert_rows(table, new.repartition(7), order=["ord"]).inserted
    assert rows(one) == rows(seven)
    assert sorted(r["id"] for r in one.collect()) == list(range(1, 3001))


def test_update_rules(spark):
    table = spark.createDataFrame([(1, "a", "b", 10), (2, "c", "d", 20), (3, None, "e", 30)], EMPLOYEE_SCHEMA)
    upd = spark.createDataFrame(
        [
            (1, 11, 1, 1, 100),
            (1, 12, 1, 2, 101),
            (2, 21, 1, 5, 102),
            (2, 22, 1, 5, 103),
            (9, 99, 1, 1, 104),
        ],
        UPD,
    )
    res = keyed.update_by_key(table, upd)
    assert rows(res.table) == [(1, "a", "b", 12), (2, "c", "d", 20), (3, None, "e", 30)]
    assert [r["id"] for r in res.missing.collect()] == [9]
    assert [r["id"] for r in res.ties.collect()] == [2]
    with pytest.raises(keyed.MissingKeyError):
        keyed.update_by_key(table, upd, on_missing="raise")


def test_update_can_set_null(spark):
    table = spark.createDataFrame([(1, "a", "b", 10)], EMPLOYEE_SCHEMA)
    upd = spark.createDataFrame([(1, None, 1, 1, 1)], "id BIGINT, first_name STRING, batch_id BIGINT, seq BIGINT, change_id BIGINT")
    out = keyed.update_by_key(table, upd, columns=["first_name"]).table
    assert rows(out) == [(1, None, "b", 10)]


def test_delete_rules(spark):
    table = spark.createDataFrame([(1, "a", "b", 10), (2, "c", "d", 20)], EMPLOYEE_SCHEMA)
    keys = spark.createDataFrame([(1,), (1,), (5,), (None,)], "id BIGINT")
    res = keyed.delete_by_key(table, keys)
    assert rows(res.table) == [(2, "c", "d", 20)]
    assert [r["id"] for r in res.missing.collect()] == [5]
    assert rows(keyed.delete_by_key(table, keys.filter("id = 5")).table) == rows(table)
    with pytest.raises(keyed.MissingKeyError):
        keyed.delete_by_key(table, keys, on_missing="raise")


def test_delete_where_keeps_unknown(spark):
    table = spark.createDataFrame(
        [(1, "a", "b", 999), (2, "c", "d", 1000), (3, "e", "f", 0), (4, "g", "h", -1)], EMPLOYEE_SCHEMA
    )
    out = keyed.delete_where(table, F.when(F.col("id") == 2, F.lit(None)).otherwise(F.col("salary") < 1000))
    assert [r["id"] for r in out.collect()] == [2]
    assert [r["id"] for r in keyed.delete_where(table, "salary < 1000").collect()] == [2]


def test_delete_all_keeps_schema_on_disk(spark, scratch):
    table = spark.createDataFrame([(1, "a", "b", 1)], EMPLOYEE_SCHEMA)
    keyed.delete_all(table).write.parquet(f"{scratch}/t")
    back = spark.read.parquet(f"{scratch}/t")
    assert back.count() == 0 and back.columns == ["id", "first_name", "last_name", "salary"]


def test_delete_all_is_an_empty_relation(spark):
    table = spark.createDataFrame([(1, "a", "b", 1)], EMPLOYEE_SCHEMA)
    plan = keyed.delete_all(table)._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation <empty>" in plan or "Empty" in plan


def test_unknown_column_predicate_raises(spark):
    table = spark.createDataFrame([(1, "a", "b", 1)], EMPLOYEE_SCHEMA)
    with pytest.raises(AnalysisException):
        keyed.delete_where(table, "nope > 1").collect()


def test_literal_key_lookup_reaches_scan(spark, scratch):
    spark.createDataFrame([(1, "a", "b", 5), (2, "c", "d", 6)], EMPLOYEE_SCHEMA).write.parquet(f"{scratch}/t")
    df = keyed.rows_with_keys(spark.read.parquet(f"{scratch}/t"), [2, 2, 7])
    assert rows(df) == [(2, "c", "d", 6)]
    assert "In(id" in df._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError):
        keyed.rows_with_keys(df, [None])


def test_unordered_update_batch_rejects_repeats(spark):
    table = spark.createDataFrame([(1, "a", "b", 10)], EMPLOYEE_SCHEMA)
    twice = spark.createDataFrame([(1, 11), (1, 12)], "id BIGINT, salary INT")
    with pytest.raises(ValueError):
        keyed.update_by_key(table, twice, order=())
    once = spark.createDataFrame([(1, 11)], "id BIGINT, salary INT")
    assert rows(keyed.update_by_key(table, once, order=()).table) == [(1, "a", "b", 11)]


def test_steps_carry_ids_and_fail_whole(spark):
    table = spark.createDataFrame([(1, "a", "b", 10)], EMPLOYEE_SCHEMA)
    new = spark.createDataFrame([("x", "y", 5, 0), ("z", "w", 6, 1)], "first_name STRING, last_name STRING, salary INT, ord INT")
    steps = [
        ("insert", new, ["ord"]),
        ("update", spark.createDataFrame([(3, 60)], "id BIGINT, salary INT")),
        ("delete", spark.createDataFrame([(1,)], "id BIGINT")),
        ("insert", new.limit(1), ["ord"]),
    ]
    res = keyed.apply_steps(table, steps, checkpoint_every=2)
    assert rows(res.table) == [(2, "x", "y", 5), (3, "z", "w", 60), (4, "x", "y", 5)] and res.last_id == 4
    bad = steps + [("delete", spark.createDataFrame([(99,)], "id BIGINT"))]
    with pytest.raises(keyed.MissingKeyError):
        keyed.apply_steps(table, bad)
    assert rows(table) == [(1, "a", "b", 10)]
