"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyfold.operators import keyed, salaries
from tallyfold.operators.words import word_count
from tallyfold.sources.tables import EMPLOYEE_SCHEMA, table_scan


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_aggregates_before_the_shuffle(spark, sf_small):
    df = word_count(spark.read.parquet(os.path.join(sf_small, "text_lines.parquet")))
    text = plan(df)
    assert "Python" not in text and "BatchEvalPython" not in text
    lines = [line.strip() for line in text.splitlines()]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(word" in line)
    assert any("HashAggregate" in line and "partial_count" in line for line in lines[exchange + 1:])


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = word_count(spark.read.parquet(os.path.join(sf_small, "text_lines.parquet")))
    scan = [l for l in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in l][0]
    assert "ReadSchema: struct<line:string>" in scan


def test_key_filters_reach_the_scan(spark, sf_small):
    table = table_scan(spark, os.path.join(sf_small, "employee.parquet"), EMPLOYEE_SCHEMA)
    df = keyed.delete_where(table, F.col("salary") < 1000).filter(F.col("id") == 1)
    scan = [l for l in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "FileScan" in l][0]
    assert "PushedFilters" in scan and "EqualTo(id,1)" in scan


def test_ranking_has_no_window_over_whole_groups(spark, sf_small):
    table = table_scan(spark, os.path.join(sf_small, "employee.parquet"), EMPLOYEE_SCHEMA)
    text = salaries.salary_rank_by_last_name(table)._jdf.queryExecution().optimizedPlan().toString()
    window_lines = [l for l in text.splitlines() if "Window" in l]
    assert window_lines and all("salary" in l for l in window_lines)
    agg_index = text.find("Aggregate")
    assert agg_index > text.find("Window")


def test_no_single_partition_window_in_numbering(spark):
    new = spark.createDataFrame([(f"n{i}", "x", i) for i in range(100)], "first_name STRING, last_name STRING, salary INT")
    res = keyed.insert_rows(spark.createDataFrame([], EMPLOYEE_SCHEMA), new, order=["salary"])
    assert "Window" not in plan(res.inserted)


def test_hapax_uses_hash_aggregation_and_has_a_fallback(spark, sf_small, monkeypatch):
    from tallyfold.operators import words as wd

    lines = spark.read.parquet(os.path.join(sf_small, "text_lines.parquet"))
    coded = wd.hapax_words(lines)
    assert "SortAggregate" not in plan(coded)
    monkeypatch.setattr(wd, "path_codes", lambda _lines: None)
    fallback = wd.hapax_words(lines)
    assert sorted(tuple(r) for r in coded.collect()) == sorted(tuple(r) for r in fallback.collect())
