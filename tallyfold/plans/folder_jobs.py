"""Reports and jobs over a folder of tables stored as ``<folder>/<name>.parquet``.

Each function takes ``(spark, folder)``, reads the tables it needs and
returns a lazy DataFrame.  Jobs that must write (sinks, quarantines, new
tables) write under a fresh folder in the session's checkpoint directory
and return what they wrote, read back.

Tables: ``text_lines`` (path, offset, line), ``text_files`` (path,
modified_at, content), ``employee`` (id, first_name, last_name, salary),
``employee_changes`` (the change log), ``employee_staging`` (raw exported
records), ``lookup_keys`` (request_id, id, requested_at) and ``documents``
(doc_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators import changes as ch
from tallyfold.operators import keyed, salaries, similarity, sketches, spelling, staging, timeline, topics
from tallyfold.operators import words as wd
from tallyfold.operators.entered_twice import likely_same_employee as entered_twice
from tallyfold.plans import jobs, vocabularies
from tallyfold.plans.outputs import write_tab_separated
from tallyfold.session import new_work_dir
from tallyfold.sources.tables import EMPLOYEE_SCHEMA, conform, table_scan
from tallyfold.sources.text import split_text_column
from tallyfold.sources.uploads import check_uploads

CHANGE_COLUMNS = [
    "change_id", "batch_id", "seq", "op", "id", "first_name", "last_name", "salary", "changed_at", "received_at",
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _employee(spark: SparkSession, folder: str) -> DataFrame:
    return table_scan(spark, f"{folder}/employee.parquet", EMPLOYEE_SCHEMA)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "text_lines")


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "employee_changes")


def _spread(df: DataFrame) -> DataFrame:
    """Spread a scan that came out in fewer partitions than the cluster has cores.

    A table stored as a single row group is read by one task; a round-robin
    repartition lets every core tokenize.  Scans with enough splits (any
    large table) are left alone, so nothing extra is shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


# ---- text lines -------------------------------------------------------------

def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over the documents table, each text split into lines."""
    docs = _spread(_table(spark, folder, "documents").select("doc_id", "text"))
    return wd.word_count(split_text_column(docs, "text", line_numbers=False))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line: path, offset, pos, word."""
    return wd.tokenize(_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return wd.word_count(_lines(spark, folder))


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file path."""
    return wd.count_by_key(_lines(spark, folder).select("path"), "path")


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts in UTF-8 byte order of the word, with their position."""
    return wd.sort_by_key(wd.word_count(_lines(spark, folder)))


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written as word<TAB>count text lines, read back."""
    dest = new_work_dir(spark, "text_sink")
    src = f"{folder}/text_lines.parquet"
    write_tab_separated(wd.word_count(_lines(spark, folder)), dest, inputs=[src])
    return spark.read.text(dest)


def replace_output(spark: SparkSession, folder: str) -> DataFrame:
    """All counts written, then only counts above 1 written over them; read back."""
    dest = new_work_dir(spark, "replace_output")
    src = f"{folder}/text_lines.parquet"
    return jobs.replace_output(wd.word_count(_lines(spark, folder)), dest, inputs=[src])


def file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file lines, empty lines, tokens, distinct words and bytes."""
    return wd.file_stats(_lines(spark, folder))


def check_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded file with its state, size and lines; those that can't be counted go to a report folder."""
    return check_uploads(_table(spark, folder, "text_files"), new_work_dir(spark, "unusable_uploads"))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent words."""
    return wd.top_words(wd.word_count(_lines(spark, folder)), 100)


def hapax_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words occurring once, with their line's path and offset."""
    return wd.hapax_words(_lines(spark, folder))


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and distinct words per token length."""
    return wd.word_length_histogram(_lines(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Files holding each word, and its total count."""
    return wd.document_frequency(_lines(spark, folder))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """tf, idf and tf-idf of every (path, word)."""
    return wd.tf_idf(_lines(spark, folder))


def word_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of adjacent token pairs within lines."""
    return wd.word_bigrams(_lines(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts occurring more than once, with occurrences and files."""
    return wd.duplicate_lines(_lines(spark, folder))


def case_folded_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts ignoring case and edge punctuation."""
    return wd.case_folded_word_count(_lines(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words."""
    return sketches.approx_distinct_words(_lines(spark, folder))


def approx_distinct_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size per file."""
    return sketches.approx_distinct_words_per_file(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words with estimated counts from mergeable summaries."""
    return sketches.approx_top_words(_lines(spark, folder))


def approx_line_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of line length in bytes."""
    lengths = _lines(spark, folder).select(F.octet_length("line").cast("long").alias("bytes"))
    return salaries.approx_percentiles(lengths, "bytes", [0.5, 0.9, 0.99, 0.999])


def sampled_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts estimated from a seeded 10% sample of lines."""
    return sketches.sampled_word_count(_lines(spark, folder), 0.1, 42)


def duplicate_file_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Families of files connected through shared long lines."""
    return similarity.connected_groups(similarity.line_links(_lines(spark, folder)))


def file_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Files clustered into eight topics by their tf-idf profiles."""
    return topics.topic_clusters(_lines(spark, folder), k=8)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Rare words one edit away from a word at least ten times as frequent, with that word as correction."""
    return spelling.spelling_variants(wd.case_folded_word_count(_lines(spark, folder)))


def word_count_by_folder_level(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every folder of the corpus at every level, each with all folders below it."""
    return wd.word_count_by_folder_level(_lines(spark, folder))


def stored_vocabulary_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words per folder, estimated from stored summaries of each file's vocabulary."""
    stored = new_work_dir(spark, "vocabularies")
    vocabularies.add_vocabularies(_lines(spark, folder), stored)
    return vocabularies.distinct_words_by(spark, stored, wd.path_folders(), "folder")


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded files whose bytes equal another file's."""
    return similarity.duplicate_files(_table(spark, folder, "text_files"))


# ---- employee table ---------------------------------------------------------

def table_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """The employee table read with its declared schema."""
    return _employee(spark, folder)


def conform_report(spark: SparkSession, folder: str) -> DataFrame:
    """Employee columns mapped to entity fields, after the key checks."""
    return conform(_table(spark, folder, "employee"))


def lookup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup request answered with its employee row, or no match."""
    req = _table(spark, folder, "lookup_keys").select("request_id", "id")
    return keyed.lookup_by_key(req, _employee(spark, folder))


def _write_reports(spark: SparkSession, reports: str | None, label: str, **found: DataFrame) -> None:
    """Write each report to a folder of its name under ``reports``, by default a new work folder."""
    base = reports or new_work_dir(spark, label)
    for name, report in found.items():
        report.write.parquet(f"{base}/{name}")


def insert_rows(spark: SparkSession, folder: str, reports: str | None = None) -> DataFrame:
    """The table plus the log's valid inserts with generated ids; the last id given out is written as ``last_id``."""
    ins = ch.ok_changes(_changes(spark, folder), "INSERT")
    res = keyed.insert_rows(_employee(spark, folder), ins, order=["batch_id", "seq", "change_id"])
    _write_reports(spark, reports, "insert_reports", last_id=spark.range(1).select(F.lit(res.last_id).cast("long").alias("last_id")))
    return res.table


def update_by_key(spark: SparkSession, folder: str, reports: str | None = None) -> DataFrame:
    """Salaries set by the log's valid updates; ties and missing keys change nothing and are written as ``ties`` and ``missing``."""
    upd = ch.ok_changes(_changes(spark, folder), "UPDATE")
    res = keyed.update_by_key(_employee(spark, folder), upd)
    _write_reports(spark, reports, "update_reports", missing=res.missing, ties=res.ties)
    return res.table


def delete_by_key(spark: SparkSession, folder: str, reports: str | None = None) -> DataFrame:
    """The table without the rows the log's valid deletes name; keys not in it are written as ``missing``."""
    dels = ch.ok_changes(_changes(spark, folder), "DELETE")
    res = keyed.delete_by_key(_employee(spark, folder), dels)
    _write_reports(spark, reports, "delete_reports", missing=res.missing)
    return res.table


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where salary < 1000 is not true."""
    return keyed.delete_where(_employee(spark, folder), F.col("salary") < 1000)


def delete_all(spark: SparkSession, folder: str) -> DataFrame:
    """The emptied table, written and read back with its schema."""
    dest = new_work_dir(spark, "delete_all")
    keyed.delete_all(_employee(spark, folder)).write.parquet(dest)
    return table_scan(spark, dest, EMPLOYEE_SCHEMA)


def format_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One labelled listing line per employee."""
    return keyed.format_rows(_employee(spark, folder))


def employee_demo_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The four-step demo (insert three, update, delete, delete all) with listings."""
    rows = [("Ana", "Bell", 1000), ("Cy", "Dunn", 1000), ("Eve", "Fox", 1000)]
    return jobs.employee_demo_replay(_employee(spark, folder), rows)


def employee_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Checked listing written as a text file and read back."""
    return jobs.employee_listing_job(spark, f"{folder}/employee.parquet", new_work_dir(spark, "listing"))


def salary_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, 64-bit total, extremes and mean salary."""
    return salaries.salary_summary(_employee(spark, folder))


def salary_by_last_name(spark: SparkSession, folder: str) -> DataFrame:
    """Head count and salary totals per last name."""
    return salaries.salary_by_last_name(_employee(spark, folder))


def top_paid(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 best-paid employees."""
    return salaries.top_paid(_employee(spark, folder), 100)


def salary_rank_by_last_name(spark: SparkSession, folder: str) -> DataFrame:
    """Salary rank and dense rank within each last name."""
    return salaries.salary_rank_by_last_name(_employee(spark, folder))


def salary_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-rank salary percentiles 0.5, 0.9 and 0.99."""
    return salaries.exact_percentiles(_employee(spark, folder), "salary", [0.5, 0.9, 0.99])


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate salary quantiles."""
    return salaries.approx_percentiles(_employee(spark, folder), "salary", [0.1, 0.25, 0.5, 0.75, 0.9, 0.99])


def duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Full names held by more than one employee."""
    return salaries.duplicate_names(_employee(spark, folder))


def likely_same_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Employees probably entered before under a slightly different name, with the earlier entry."""
    return entered_twice(_employee(spark, folder))


def name_prefix_search(spark: SparkSession, folder: str) -> DataFrame:
    """Employees whose last name starts with 'br', ignoring case and edge spaces."""
    return salaries.name_prefix_search(_employee(spark, folder), "br")


def id_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing ids between the smallest and largest id."""
    return salaries.id_gaps(_employee(spark, folder))


def lookup_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: lookup requests, hits and NULL keys."""
    req = _table(spark, folder, "lookup_keys")
    answered = keyed.lookup_by_key(req, _employee(spark, folder).select("id"))
    return answered.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("found").alias("found"),
        F.count_if(F.col("id").isNull()).alias("null_keys"),
    )


# ---- change log -------------------------------------------------------------

def change_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every distinct change; rejected rows are written to a quarantine folder."""
    checked = ch.validate_changes(_changes(spark, folder))
    checked.filter(F.col("status") != "ok").write.parquet(new_work_dir(spark, "change_quarantine"))
    return checked.select("change_id", "batch_id", "op_norm", "status")


def change_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The change log with re-delivered copies dropped."""
    return ch.dedup_changes(_changes(spark, folder)).select(*CHANGE_COLUMNS)


def apply_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The employee table after all valid change batches, written to a new location."""
    work = new_work_dir(spark, "apply_change_log")
    out = jobs.apply_change_log_job(
        spark, f"{folder}/employee.parquet", f"{folder}/employee_changes.parquet", f"{work}/applied"
    )
    return table_scan(spark, out.table_path, EMPLOYEE_SCHEMA)


def apply_change_log_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The change log applied in resumable steps, stopped once and resumed."""
    work = new_work_dir(spark, "apply_resume")
    src, log = f"{folder}/employee.parquet", f"{folder}/employee_changes.parquet"
    jobs.apply_change_log_resumable(spark, src, log, work, batches_per_step=8, max_steps=1)
    final = jobs.apply_change_log_resumable(spark, src, log, work, batches_per_step=8)
    return table_scan(spark, final, EMPLOYEE_SCHEMA)


def missing_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid updates and deletes aimed at ids absent from the table."""
    return ch.missing_key_changes(_employee(spark, folder), _changes(spark, folder))


def latest_change_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """The last valid update or delete per id."""
    return ch.latest_change_per_id(_changes(spark, folder))


def salary_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every applied salary update with its old and new value."""
    return ch.apply_change_log(_employee(spark, folder), _changes(spark, folder)).audit


def change_counts_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: changes, ok, rejected, deliveries and time span."""
    return ch.change_counts_by_batch(_changes(spark, folder))


def late_change_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Changes received more than an hour after they were made; also written out."""
    late = ch.late_changes(_changes(spark, folder), 3_600_000_000)
    late.write.parquet(new_work_dir(spark, "late_changes"))
    return late.select("change_id", "batch_id", "delay_us")


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every employee row under the change log, with its batch span."""
    return ch.employee_history(_employee(spark, folder), _changes(spark, folder))


def lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup request answered with the employee row as it stood at the time of the request."""
    return timeline.lookup_as_of(_table(spark, folder, "lookup_keys"), _employee(spark, folder), _changes(spark, folder))


def payroll_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month: employees who joined and left, head count and salary total at its end."""
    return timeline.payroll_by_month(_employee(spark, folder), _changes(spark, folder))


def change_log_replay_by_received_order(spark: SparkSession, folder: str, reports: str | None = None) -> DataFrame:
    """The employee table if batches apply in order of arrival; how many ids that adds, removes or changes is written as ``difference``."""
    table, changes = _employee(spark, folder), _changes(spark, folder)
    arrived = ch.apply_change_log(table, timeline.in_order_of_arrival(changes)).table
    difference = snapshot_diff(ch.apply_change_log(table, changes).table, arrived)
    _write_reports(spark, reports, "arrival_reports", difference=difference.groupBy("kind").agg(F.count(F.lit(1)).alias("ids")))
    return arrived


def roll_back_batches(spark: SparkSession, folder: str, after: int | None = None, dest: str | None = None) -> DataFrame:
    """The row changes that take back each batch; the table as it stood after batch ``after`` (by default the first) is written to ``dest``."""
    table, changes = _employee(spark, folder), _changes(spark, folder)
    work = new_work_dir(spark, "roll_back")
    timeline.undo_batches(table, changes).write.parquet(f"{work}/undo")
    undo = spark.read.parquet(f"{work}/undo")
    first = changes.agg(F.min("batch_id")).first()[0] if after is None else after
    if first is not None:
        timeline.rolled_back(ch.apply_change_log(table, changes).table, undo, first).write.parquet(dest or f"{work}/table")
    return undo


def employee_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids added, removed or changed by applying the change log."""
    before = _employee(spark, folder)
    after = ch.apply_change_log(before, _changes(spark, folder)).table
    return snapshot_diff(before, after)


def snapshot_diff(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Rows only in ``after`` (added), only in ``before`` (removed) or different (changed)."""
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in before.columns])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in after.columns])
    j = b.join(a, b[f"b_{key}"] == a[f"a_{key}"], "full_outer")
    same = None
    for c in before.columns:
        if c == key:
            continue
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        same = eq if same is None else same & eq
    kind = (
        F.when(F.col(f"b_{key}").isNull(), F.lit("added"))
        .when(F.col(f"a_{key}").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return j.select(F.coalesce(f"b_{key}", f"a_{key}").alias(key), kind.alias("kind")).filter(F.col("kind").isNotNull())


def conform_employee_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging records with a status; bad records written to a quarantine folder."""
    conformed = staging.conform_staging(_table(spark, folder, "employee_staging"))
    conformed.filter(F.col("status") != "ok").write.parquet(new_work_dir(spark, "staging_quarantine"))
    return conformed.select("record_id", "id", "first_name", "last_name", "salary", "loaded_at", "status")


def reconcile_employee_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every disagreement between the table after its change log and the latest export of each employee."""
    life = ch.lifecycle(_employee(spark, folder), _changes(spark, folder))
    conformed = staging.conform_staging(_table(spark, folder, "employee_staging"))
    return staging.export_disagreements(ch.table_after(life), life.rows, conformed)


def upsert_employee_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The table merged with the latest valid staging record per id, written anew."""
    conformed = staging.conform_staging(_table(spark, folder, "employee_staging"))
    merged = staging.upsert_staging(_employee(spark, folder), conformed)
    dest = new_work_dir(spark, "upsert")
    merged.write.parquet(dest)
    return table_scan(spark, dest, EMPLOYEE_SCHEMA)


# ---- DuckDB statements stating the same results ------------------------------
# Each runs over the tables registered as views under their names and is used
# by the tests to check the Spark queries above.

_TOKENS_CTE = """
WITH toks AS (
  SELECT path, "offset", unnest(parts) AS word, unnest(range(1, len(parts) + 1)) AS pos
  FROM (SELECT path, "offset", string_split(rtrim(line, ' '), ' ') AS parts
        FROM text_lines WHERE line = '' OR rtrim(line, ' ') <> '')),
counts AS (SELECT word, count(*) AS "count" FROM toks GROUP BY word)
"""

TOKENS_SQL = _TOKENS_CTE + 'SELECT path, "offset", CAST(pos AS INTEGER) AS pos, word FROM toks'

WORD_COUNTS_SQL = _TOKENS_CTE + "SELECT word, \"count\" FROM counts"

DOCUMENT_WORD_COUNTS_SQL = r"""
WITH lines AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM documents WHERE text <> ''),
words AS (
  SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM lines WHERE line = '' OR rtrim(line, ' ') <> '')
SELECT word, count(*) AS "count" FROM words GROUP BY word
"""

LINES_PER_PATH_SQL = 'SELECT path, count(*) AS "count" FROM text_lines GROUP BY path'

SORTED_WORD_COUNTS_SQL = _TOKENS_CTE + (
    'SELECT row_number() OVER (ORDER BY word) AS pos, word, "count" FROM counts'
)

TAB_SEPARATED_COUNTS_SQL = _TOKENS_CTE + "SELECT word || chr(9) || \"count\" AS value FROM counts"

REPLACED_COUNTS_SQL = _TOKENS_CTE + (
    "SELECT word || chr(9) || \"count\" AS value FROM counts WHERE \"count\" > 1"
)

FILE_STATS_SQL = _TOKENS_CTE + """
SELECT l.path, l.lines, l.empty_lines, l.tokens, coalesce(v.distinct_words, 0) AS distinct_words, l.bytes
FROM (SELECT path, count(*) AS lines,
             sum(CASE WHEN line = '' THEN 1 ELSE 0 END) AS empty_lines,
             sum(CASE WHEN line = '' OR rtrim(line, ' ') <> ''
                      THEN len(string_split(rtrim(line, ' '), ' ')) ELSE 0 END) AS tokens,
             sum(strlen(line)) AS bytes
      FROM text_lines GROUP BY path) l
LEFT JOIN (SELECT path, count(DISTINCT word) AS distinct_words FROM toks GROUP BY path) v USING (path)
"""

TOP_WORDS_SQL = _TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, word) AS INTEGER) AS rank, word, "count"
FROM counts ORDER BY "count" DESC, word LIMIT 100
"""

HAPAX_WORDS_SQL = _TOKENS_CTE + """
SELECT word, min(path) AS path, min("offset") AS "offset" FROM toks GROUP BY word HAVING count(*) = 1
"""

WORD_LENGTH_HISTOGRAM_SQL = _TOKENS_CTE + """
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS tokens, count(DISTINCT word) AS words
FROM toks GROUP BY length(word)
"""

DOCUMENT_FREQUENCY_SQL = _TOKENS_CTE + """
SELECT word, count(DISTINCT path) AS files, count(*) AS "count" FROM toks GROUP BY word
"""

TF_IDF_SQL = _TOKENS_CTE + """,
pw AS (SELECT path, word, count(*) AS n FROM toks GROUP BY path, word),
ft AS (SELECT path, sum(n) AS total FROM pw GROUP BY path),
df AS (SELECT word, count(*) AS df FROM pw GROUP BY word),
nf AS (SELECT count(DISTINCT path) AS n_files FROM text_lines)
SELECT pw.path, pw.word, pw.n / ft.total AS tf, ln(nf.n_files / df.df) AS idf,
       (pw.n / ft.total) * ln(nf.n_files / df.df) AS tf_idf
FROM pw JOIN ft USING (path) JOIN df USING (word), nf
"""

WORD_BIGRAMS_SQL = _TOKENS_CTE + """
SELECT first, second, count(*) AS "count" FROM (
  SELECT word AS first, lead(word) OVER (PARTITION BY path, "offset" ORDER BY pos) AS second,
         lead(pos) OVER (PARTITION BY path, "offset" ORDER BY pos) AS next_pos
  FROM toks) WHERE next_pos IS NOT NULL GROUP BY first, second
"""

DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS occurrences, count(DISTINCT path) AS files
FROM text_lines GROUP BY line HAVING count(*) >= 2
"""

DUPLICATE_FILES_SQL = """
WITH g AS (SELECT content, count(*) AS copies, min(path) AS first_path FROM text_files GROUP BY content)
SELECT f.path, g.first_path, g.copies FROM text_files f JOIN g USING (content) WHERE g.copies >= 2
"""

EMPLOYEE_ROWS_SQL = "SELECT id, first_name, last_name, salary FROM employee"

ENTITY_FIELDS_SQL = (
    "SELECT id, first_name AS firstName, last_name AS lastName, salary FROM employee"
)

LOOKUP_ANSWERS_SQL = """
SELECT k.request_id, k.id, e.id IS NOT NULL AS found, e.first_name, e.last_name, e.salary
FROM lookup_keys k LEFT JOIN employee e ON k.id = e.id
"""

_CHANGES_CTE = """
WITH dedup AS (SELECT DISTINCT * FROM employee_changes),
checked AS (
  SELECT *, CASE
      WHEN op_norm IS NULL OR op_norm NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_op'
      WHEN op_norm IN ('UPDATE', 'DELETE') AND id IS NULL THEN 'null_id'
      WHEN op_norm IN ('INSERT', 'UPDATE') AND salary IS NULL THEN 'null_salary'
      ELSE 'ok' END AS status
  FROM (SELECT *, translate(trim(op, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS op_norm
        FROM dedup)),
ok AS (SELECT * FROM checked WHERE status = 'ok')
"""

CHANGE_STATUS_SQL = _CHANGES_CTE + "SELECT change_id, batch_id, op_norm, status FROM checked"

DEDUPLICATED_CHANGES_SQL = _CHANGES_CTE + (
    "SELECT change_id, batch_id, seq, op, id, first_name, last_name, salary, changed_at, received_at FROM dedup"
)

INSERTED_ROWS_SQL = _CHANGES_CTE + """
SELECT id, first_name, last_name, salary FROM employee
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM employee) + row_number() OVER (ORDER BY batch_id, seq, change_id),
       first_name, last_name, salary
FROM ok WHERE op_norm = 'INSERT'
"""

UPDATED_ROWS_SQL = _CHANGES_CTE + """,
ranked AS (SELECT id, salary, rank() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) AS r
           FROM ok WHERE op_norm = 'UPDATE'),
win AS (SELECT id, count(*) AS n, any_value(salary) AS salary FROM ranked WHERE r = 1 GROUP BY id)
SELECT e.id, e.first_name, e.last_name,
       CASE WHEN win.n = 1 THEN win.salary ELSE e.salary END AS salary
FROM employee e LEFT JOIN win ON e.id = win.id
"""

DELETED_ROWS_SQL = _CHANGES_CTE + """
SELECT * FROM employee WHERE id NOT IN (SELECT id FROM ok WHERE op_norm = 'DELETE')
"""

SALARY_BELOW_1000_DELETED_SQL = "SELECT * FROM employee WHERE (salary < 1000) IS NOT TRUE"

NO_EMPLOYEES_SQL = "SELECT * FROM employee WHERE false"

_LISTING = (
    "'First Name: ' || coalesce(first_name, 'null') || '  Last Name: ' || coalesce(last_name, 'null')"
    " || '  Salary: ' || salary"
)

LISTING_LINES_SQL = f"SELECT {_LISTING} AS line FROM employee"

DEMO_LISTINGS_SQL = f"""
WITH m AS (SELECT max(id) AS m FROM employee),
s1 AS (SELECT id, first_name, last_name, salary FROM employee
       UNION ALL SELECT m + 1, 'Ana', 'Bell', 1000 FROM m
       UNION ALL SELECT m + 2, 'Cy', 'Dunn', 1000 FROM m
       UNION ALL SELECT m + 3, 'Eve', 'Fox', 1000 FROM m),
s2 AS (SELECT id, first_name, last_name, CASE WHEN id = (SELECT m + 1 FROM m) THEN 3000 ELSE salary END AS salary
       FROM s1),
s3 AS (SELECT * FROM s2 WHERE id <> (SELECT m + 2 FROM m))
SELECT 1 AS step, {_LISTING} AS line FROM s1
UNION ALL SELECT 2, {_LISTING} FROM s2
UNION ALL SELECT 3, {_LISTING} FROM s3
"""

SALARY_SUMMARY_SQL = """
SELECT count(*) AS employees, sum(CAST(salary AS BIGINT)) AS total, min(salary) AS min_salary,
       max(salary) AS max_salary, sum(CAST(salary AS BIGINT)) / count(*) AS avg_salary
FROM employee
"""

SALARY_BY_LAST_NAME_SQL = """
SELECT last_name, count(*) AS employees, sum(CAST(salary AS BIGINT)) AS total_salary, max(salary) AS max_salary
FROM employee GROUP BY last_name
"""

TOP_PAID_SQL = """
SELECT CAST(row_number() OVER (ORDER BY salary DESC, id) AS INTEGER) AS rank, id, first_name, last_name, salary
FROM employee ORDER BY salary DESC, id LIMIT 100
"""

SALARY_RANKS_SQL = """
SELECT id, last_name, salary,
       CAST(rank() OVER (PARTITION BY last_name ORDER BY salary DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY last_name ORDER BY salary DESC) AS INTEGER) AS dense_rank
FROM employee
"""

NEAREST_RANK_SALARY_PERCENTILES_SQL = """
WITH o AS (SELECT salary, row_number() OVER (ORDER BY salary) AS r, count(*) OVER () AS n FROM employee),
ps AS (SELECT unnest([0.5, 0.9, 0.99]) AS p)
SELECT ps.p, min(o.salary) AS salary FROM ps, o WHERE o.r >= ceil(ps.p * o.n) GROUP BY ps.p
"""

DUPLICATE_NAMES_SQL = """
SELECT first_name, last_name, count(*) AS employees, min(id) AS min_id FROM employee
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY first_name, last_name HAVING count(*) >= 2
"""

LAST_NAME_PREFIX_BR_SQL = """
SELECT * FROM employee WHERE starts_with(lower(trim(last_name, ' ')), 'br')
"""

ID_GAPS_SQL = """
SELECT id + 1 AS gap_start, nxt - 1 AS gap_end, nxt - id - 1 AS missing
FROM (SELECT id, lead(id) OVER (ORDER BY id) AS nxt FROM employee) WHERE nxt - id > 1
"""

LOOKUP_HITS_PER_DAY_SQL = """
SELECT CAST(k.requested_at AS DATE) AS day, count(*) AS requests,
       count(e.id) AS found, count(*) - count(k.id) AS null_keys
FROM lookup_keys k LEFT JOIN employee e ON k.id = e.id GROUP BY 1
"""

MISSING_TARGET_CHANGES_SQL = _CHANGES_CTE + """
SELECT change_id, batch_id, op_norm, id FROM ok
WHERE op_norm IN ('UPDATE', 'DELETE') AND id NOT IN (SELECT id FROM employee)
"""

LATEST_CHANGE_PER_ID_SQL = _CHANGES_CTE + """
SELECT id, w.change_id, w.op_norm, w.salary, w.changed_at FROM (
  SELECT id, arg_max({'change_id': change_id, 'op_norm': op_norm,
                      'salary': CASE WHEN op_norm = 'DELETE' THEN NULL ELSE salary END,
                      'changed_at': changed_at}, (batch_id, seq, change_id)) AS w
  FROM ok WHERE op_norm IN ('UPDATE', 'DELETE') GROUP BY id)
"""

CHANGE_COUNTS_PER_BATCH_SQL = _CHANGES_CTE + """
SELECT c.batch_id, c.changes, c.ok, c.changes - c.ok AS rejected, r.deliveries, r.first_changed_at, r.last_received_at
FROM (SELECT batch_id, count(*) AS changes, count(*) FILTER (WHERE status = 'ok') AS ok
      FROM checked GROUP BY batch_id) c
JOIN (SELECT batch_id, count(*) AS deliveries, min(changed_at) AS first_changed_at,
             max(received_at) AS last_received_at FROM employee_changes GROUP BY batch_id) r USING (batch_id)
"""

LATE_CHANGES_SQL = _CHANGES_CTE + """
SELECT change_id, batch_id, epoch_us(received_at) - epoch_us(changed_at) AS delay_us
FROM dedup WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000
"""

_STAGING_CTE = """
WITH rec AS (SELECT DISTINCT * FROM employee_staging),
typed AS (
  SELECT record_id, first_name, last_name, loaded_at,
         CASE WHEN regexp_full_match(trim(emp_id, ' '), '[0-9]+')
                   AND try_cast(trim(emp_id, ' ') AS DECIMAL(38, 0)) BETWEEN 1 AND 9223372036854775807
              THEN CAST(trim(emp_id, ' ') AS DECIMAL(38, 0)) END AS id_dec,
         CASE WHEN regexp_full_match(trim(salary, ' '), '[+-]?[0-9]+')
                   AND try_cast(trim(salary, ' ') AS DECIMAL(38, 0)) BETWEEN -2147483648 AND 2147483647
              THEN CAST(CAST(trim(salary, ' ') AS DECIMAL(38, 0)) AS INTEGER) END AS salary
  FROM rec),
conformed AS (
  SELECT record_id, CAST(id_dec AS BIGINT) AS id, first_name, last_name, salary, loaded_at,
         CASE WHEN id_dec IS NULL THEN 'bad_id' WHEN salary IS NULL THEN 'bad_salary' ELSE 'ok' END AS status
  FROM typed)
"""

CONFORMED_STAGING_SQL = _STAGING_CTE + "SELECT * FROM conformed"

UPSERTED_STAGING_SQL = _STAGING_CTE + """,
win AS (SELECT id, w.f, w.l, w.s FROM (
          SELECT id, arg_max({'f': first_name, 'l': last_name, 's': salary}, (loaded_at, record_id)) AS w
          FROM conformed WHERE status = 'ok' GROUP BY id))
SELECT coalesce(e.id, w.id) AS id,
       CASE WHEN w.id IS NOT NULL THEN w.f ELSE e.first_name END AS first_name,
       CASE WHEN w.id IS NOT NULL THEN w.l ELSE e.last_name END AS last_name,
       CASE WHEN w.id IS NOT NULL THEN w.s ELSE e.salary END AS salary
FROM employee e FULL OUTER JOIN win w ON e.id = w.id
"""

# The folders of a path: '' and what stands before each '/'.
FOLDER_LEVEL_COUNTS_SQL = f"""
WITH levels AS (
    SELECT path, unnest(list_distinct(list_concat([''], list_transform(
        range(1, len(string_split(path, '/'))), lambda i: array_to_string(string_split(path, '/')[1:i], '/'))))) AS folder
    FROM (SELECT DISTINCT path FROM text_lines)
)
SELECT folder, word, count(*) AS count FROM ({TOKENS_SQL}) JOIN levels USING (path) GROUP BY ALL
"""
