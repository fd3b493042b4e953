"""Word-frequency operators over a table of lines.

Every operator takes a DataFrame of lines (``path``, optionally ``offset``,
and ``line``) and returns a lazy DataFrame.  Counting always aggregates
before the shuffle (Spark's partial aggregation), so a very frequent word or
a very large file costs one partial row per task, not one row per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.tokens import fold_word, split_words
from tallyfold.operators.ordering import add_order_position


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("path", "offset")) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based, INT) and ``word``."""
    return lines.select(*keep, F.posexplode(split_words(line_col)).alias("_p", "word")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("pos"), "word"
    )


def words(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Just the tokens (and ``keep`` columns), for counting.

    Tokens are never NULL; saying so explicitly keeps the optimizer from
    inferring different NULL filters in different branches of one plan,
    which would stop Spark from reusing a shared shuffle.
    """
    return lines.select(*keep, F.explode(split_words(line_col)).alias("word")).filter(F.col("word").isNotNull())


def _keyed_words(lines: DataFrame, key: str) -> DataFrame:
    """Tokens with a non-NULL ``key`` column (rows without it cannot be grouped by it)."""
    return words(lines.filter(F.col(key).isNotNull()), keep=(key,))


def count_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Exact number of rows per distinct key: key columns plus ``count`` (BIGINT)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every distinct token: word, count."""
    return count_by_key(words(lines, line_col), "word")


def sort_by_key(counts: DataFrame, key: str = "word") -> DataFrame:
    """Rows in ascending byte order of ``key`` with ``pos``, their place in that order.

    Spark compares strings by their UTF-8 bytes, unsigned, which is the
    required order.  ``pos`` is read off the sorted partitions themselves.
    """
    return add_order_position(counts, [F.col(key).asc()], out_col="pos").select("pos", *counts.columns)


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words (count descending, then word ascending), ranked.

    ``orderBy(...).limit(n)`` becomes a per-task top-n followed by a merge of
    those small lists, so no task sees more than ``n`` rows per partition.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    # The window sees at most n rows, so its single partition stays small.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())).cast("int")
    )
    return ranked.select("rank", "word", "count")


def path_codes(lines: DataFrame) -> DataFrame | None:
    """Distinct paths with a 64-bit code (``path_id``), or None if two paths share a code.

    Grouping and shuffling a number instead of a path string keeps hash
    aggregation on fixed-width buffers and shrinks shuffle rows.  The code is
    a hash of the path, so the token side needs no join; one small
    aggregation over the distinct paths proves the codes unique.
    """
    codes = lines.select("path").filter(F.col("path").isNotNull()).distinct().withColumn("path_id", F.xxhash64("path"))
    check = codes.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("path_id").alias("k")).first()
    return codes if check["n"] == check["k"] else None


def hapax_words(lines: DataFrame) -> DataFrame:
    """Words occurring exactly once, with the path and offset of that line."""
    codes = path_codes(lines)
    if codes is None:
        toks = words(lines, keep=("path", "offset"))
        # any_value is exact here: a word kept below has exactly one occurrence.
        agg = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.any_value(F.struct("path", "offset")).alias("at"))
        return agg.filter(F.col("n") == 1).select("word", "at.path", "at.offset")
    toks = words(lines.withColumn("path_id", F.xxhash64("path")), keep=("path_id", "offset"))
    # min is exact here: a word kept below has exactly one occurrence.  Both
    # buffers are numbers, so Spark keeps to hash aggregation.
    agg = toks.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.min("path_id").alias("path_id"), F.min("offset").alias("offset")
    )
    return agg.filter(F.col("n") == 1).join(codes, "path_id").select("word", "path", "offset")


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """Per token length in code points: number of tokens and of distinct words."""
    per_word = count_by_key(words(lines), "word")
    return (
        per_word.groupBy(F.char_length("word").cast("int").alias("length"))
        .agg(F.sum("count").cast("long").alias("tokens"), F.count(F.lit(1)).alias("words"))
    )


def document_frequency(lines: DataFrame) -> DataFrame:
    """Per word: number of files (distinct paths) holding it and total occurrences."""
    # One distinct aggregate: Spark merges (word, path) partials after a
    # single shuffle on the word.
    return _keyed_words(lines, "path").groupBy("word").agg(
        F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("count")
    )


def tf_idf(lines: DataFrame) -> DataFrame:
    """Term frequency times inverse document frequency for every (path, word).

    tf = occurrences in the file / tokens in the file; idf = ln(N / df) where
    N is the number of files and df the number of files holding the word.

    df is counted from the (path, word) counts with partial aggregation per
    word, so a word found in every file costs one partial row per task, and
    the join back on the word is split by the adaptive skew-join handling (a
    window per word would hold one row per file in a single task).  File token totals
    come straight from the lines, and N is a scalar subquery, so the plan has
    no cross join.
    """
    keyed = lines.filter(F.col("path").isNotNull())
    per_file = count_by_key(words(keyed, keep=("path",)), ["path", "word"])
    # Reading the count, which is never 0, keeps both uses of per_file alike, so
    # that Spark splits and shuffles the lines once for both.
    doc_freq = per_file.groupBy("word").agg(F.count_if(F.col("count") > 0).alias("df"))
    file_tokens = keyed.groupBy("path").agg(F.sum(F.size(split_words("line"))).alias("file_tokens"))
    n_files = keyed.select(F.count_distinct("path")).scalar()
    joined = per_file.join(doc_freq, "word").join(file_tokens, "path")
    tf = F.col("count") / F.col("file_tokens")
    idf = F.ln(n_files.cast("double") / F.col("df"))
    return joined.select(
        "path", "word", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf")
    )


def word_bigrams(lines: DataFrame) -> DataFrame:
    """Counts of adjacent token pairs within a line: first, second, count.

    Each line's token array is indexed directly (positions 1..n-1 and the
    token after each), so no array of pairs is built.
    """
    toks = lines.select(split_words("line").alias("_t")).filter(F.size("_t") > 1)
    pairs = toks.select("_t", F.explode(F.sequence(F.lit(1), F.size("_t") - 1)).alias("_i")).select(
        F.element_at("_t", F.col("_i")).alias("first"), F.element_at("_t", F.col("_i") + 1).alias("second")
    )
    return count_by_key(pairs, ["first", "second"])


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts occurring in two or more rows: occurrences and distinct files."""
    agg = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("path").alias("files")
    )
    return agg.filter(F.col("occurrences") >= 2)


def file_stats(lines: DataFrame) -> DataFrame:
    """Per path: lines, empty lines, tokens, distinct words and UTF-8 bytes."""
    per_line = lines.select(
        "path",
        (F.col("line") == "").cast("long").alias("empty"),
        F.size(split_words("line")).cast("long").alias("tokens"),
        F.octet_length("line").cast("long").alias("bytes"),
    )
    sizes = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("empty").alias("empty_lines"),
        F.sum("tokens").alias("tokens"),
        F.sum("bytes").alias("bytes"),
    )
    vocab = count_by_key(words(lines, keep=("path",)), ["path", "word"]).groupBy("path").agg(
        F.count(F.lit(1)).alias("distinct_words")
    )
    return sizes.join(vocab, "path", "left").select(
        "path",
        "lines",
        "empty_lines",
        "tokens",
        F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"),
        "bytes",
    )


def case_folded_word_count(lines: DataFrame) -> DataFrame:
    """Word counts after full lower-casing and stripping edge punctuation.

    Exact counts per token come first; the folding (a regular expression)
    then runs once per distinct token instead of once per occurrence, and
    the counts of tokens that fold alike are added up.
    """
    exact = word_count(lines)
    folded = exact.select(fold_word("word").alias("word"), "count").filter(F.col("word") != "")
    return folded.groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def file_extension(path_col: str = "path"):
    """Lower-cased text after the last '.' of the path's last segment.

    A final '.gz' is removed first; a segment without '.' gives ''.
    """
    seg = F.substring_index(F.col(path_col), "/", -1)
    base = F.when(F.endswith(seg, F.lit(".gz")), F.expr("substr(substring_index({0}, '/', -1), 1, char_length(substring_index({0}, '/', -1)) - 3)".format(path_col))).otherwise(seg)
    return F.when(F.contains(base, F.lit(".")), F.lower(F.substring_index(base, ".", -1))).otherwise(F.lit(""))


def word_count_by_extension(lines: DataFrame) -> DataFrame:
    """Word counts per file type (``ext``) for lines carrying a ``path``."""
    toks = lines.select(file_extension("path").alias("ext"), F.explode(split_words("line")).alias("word"))
    return count_by_key(toks, ["ext", "word"])


def path_folders(path: str = "path") -> Column:
    """All folders that a path lies in: '' and what stands before each '/', each once."""
    parts = F.split(path, "/")
    above = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda _, i: F.array_join(F.slice(parts, F.lit(1), i + 1), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("")), above))


def word_count_by_folder_level(lines: DataFrame) -> DataFrame:
    """folder, word and count for every folder at every level, each with all folders below it.

    Words are counted per directly enclosing folder first, so that the levels
    above add up counts, not tokens.
    """
    folder = F.when(F.contains("path", F.lit("/")), F.left("path", F.char_length("path") - F.char_length(F.substring_index("path", "/", -1))))
    direct = count_by_key(words(lines.withColumn("_folder", F.coalesce(folder, F.lit(""))), keep=("_folder",)), ["_folder", "word"])
    levels = direct.select(F.explode(path_folders("_folder")).alias("folder"), "word", "count")
    return levels.groupBy("folder", "word").agg(F.sum("count").alias("count"))
