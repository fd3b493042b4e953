"""Folder queries compared with the DuckDB statements that state their results."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from tallyfold.plans import folder_jobs as fj

TABLES = ["text_lines", "text_files", "employee", "employee_changes", "employee_staging", "lookup_keys", "documents"]

CASES = {
    "tokenize": (fj.tokenize, fj.TOKENS_SQL),
    "word_count": (fj.word_count, fj.WORD_COUNTS_SQL),
    "document_word_count": (fj.document_word_count, fj.DOCUMENT_WORD_COUNTS_SQL),
    "count_by_key": (fj.count_by_key, fj.LINES_PER_PATH_SQL),
    "sort_by_key": (fj.sort_by_key, fj.SORTED_WORD_COUNTS_SQL),
    "text_sink": (fj.text_sink, fj.TAB_SEPARATED_COUNTS_SQL),
    "replace_output": (fj.replace_output, fj.REPLACED_COUNTS_SQL),
    "file_stats": (fj.file_stats, fj.FILE_STATS_SQL),
    "top_words": (fj.top_words, fj.TOP_WORDS_SQL),
    "hapax_words": (fj.hapax_words, fj.HAPAX_WORDS_SQL),
    "word_length_histogram": (fj.word_length_histogram, fj.WORD_LENGTH_HISTOGRAM_SQL),
    "document_frequency": (fj.document_frequency, fj.DOCUMENT_FREQUENCY_SQL),
    "word_count_by_folder_level": (fj.word_count_by_folder_level, fj.FOLDER_LEVEL_COUNTS_SQL),
    "tf_idf": (fj.tf_idf, fj.TF_IDF_SQL),
    "word_bigrams": (fj.word_bigrams, fj.WORD_BIGRAMS_SQL),
    "duplicate_lines": (fj.duplicate_lines, fj.DUPLICATE_LINES_SQL),
    "duplicate_files": (fj.duplicate_files, fj.DUPLICATE_FILES_SQL),
    "table_scan": (fj.table_scan_report, fj.EMPLOYEE_ROWS_SQL),
    "conform": (fj.conform_report, fj.ENTITY_FIELDS_SQL),
    "lookup_by_key": (fj.lookup_by_key, fj.LOOKUP_ANSWERS_SQL),
    "insert_rows": (fj.insert_rows, fj.INSERTED_ROWS_SQL),
    "update_by_key": (fj.update_by_key, fj.UPDATED_ROWS_SQL),
    "delete_by_key": (fj.delete_by_key, fj.DELETED_ROWS_SQL),
    "delete_where": (fj.delete_where, fj.SALARY_BELOW_1000_DELETED_SQL),
    "delete_all": (fj.delete_all, fj.NO_EMPLOYEES_SQL),
    "format_rows": (fj.format_rows, fj.LISTING_LINES_SQL),
    "employee_demo_replay": (fj.employee_demo_replay, fj.DEMO_LISTINGS_SQL),
    "employee_listing_job": (fj.employee_listing_job, fj.LISTING_LINES_SQL),
    "salary_summary": (fj.salary_summary, fj.SALARY_SUMMARY_SQL),
    "salary_by_last_name": (fj.salary_by_last_name, fj.SALARY_BY_LAST_NAME_SQL),
    "top_paid": (fj.top_paid, fj.TOP_PAID_SQL),
    "salary_rank_by_last_name": (fj.salary_rank_by_last_name, fj.SALARY_RANKS_SQL),
    "salary_percentiles": (fj.salary_percentiles, fj.NEAREST_RANK_SALARY_PERCENTILES_SQL),
    "duplicate_names": (fj.duplicate_names, fj.DUPLICATE_NAMES_SQL),
    "name_prefix_search": (fj.name_prefix_search, fj.LAST_NAME_PREFIX_BR_SQL),
    "id_gap_report": (fj.id_gap_report, fj.ID_GAPS_SQL),
    "lookup_hit_rate": (fj.lookup_hit_rate, fj.LOOKUP_HITS_PER_DAY_SQL),
    "change_log_validation": (fj.change_log_validation, fj.CHANGE_STATUS_SQL),
    "change_log_dedup": (fj.change_log_dedup, fj.DEDUPLICATED_CHANGES_SQL),
    "missing_key_changes": (fj.missing_key_changes, fj.MISSING_TARGET_CHANGES_SQL),
    "latest_change_per_employee": (fj.latest_change_per_employee, fj.LATEST_CHANGE_PER_ID_SQL),
    "change_counts_by_batch": (fj.change_counts_by_batch, fj.CHANGE_COUNTS_PER_BATCH_SQL),
    "late_change_quarantine": (fj.late_change_quarantine, fj.LATE_CHANGES_SQL),
    "conform_employee_staging": (fj.conform_employee_staging, fj.CONFORMED_STAGING_SQL),
    "upsert_employee_staging": (fj.upsert_employee_staging, fj.UPSERTED_STAGING_SQL),
}


def normal(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    return value


def as_rows(records):
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, folder, duck, name):
    query, sql = CASES[name]
    df = query(spark, folder)
    expected = as_rows(duck.execute(sql).fetchall())
    assert len(df.columns) == len(duck.execute(sql).description)
    assert as_rows(df.collect()) == expected


@pytest.mark.parametrize(
    "scale, words, tokens, the",
    [("sf0.001", 27_782, 79_047, 2_475), ("sf0.01", 93_796, 390_171, 11_605)],
)
def test_document_word_count_totals(spark, data_root, scale, words, tokens, the):
    counts = fj.document_word_count(spark, os.path.join(data_root, scale))
    row = counts.agg({"count": "sum", "word": "count"}).first()
    assert (row["count(word)"], row["sum(count)"]) == (words, tokens)
    assert counts.filter("word = 'the'").first()["count"] == the
