"""The single-space token rule, checked on fixed cases and generated strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold.functions.tokens import ascii_upper, fold_word, split_words


def java_split(line: str) -> list[str]:
    """Splitting on ' ' and dropping trailing empty pieces, written out plainly."""
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    if not pieces:
        return [""] if line == "" else []
    return pieces


CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("a\u00a0", ["a\u00a0"]),
    ('q"x', ['q"x']),
]


def test_fixed_cases(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "i INT, line STRING")
    got = {r["i"]: r["t"] for r in df.select("i", split_words("line").alias("t")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


def test_null_line_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "line STRING")
    assert df.select(split_words("line").alias("t")).first()["t"] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab \t\u00a0", max_size=6), min_size=1, max_size=40))
def test_matches_plain_rule(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i INT, line STRING")
    got = {r["i"]: r["t"] for r in df.select("i", split_words("line").alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == java_split(line), repr(line)


def test_ascii_upper_leaves_other_letters(spark):
    df = spark.createDataFrame([(" insert ",), ("ınsert",), ("Update",)], "op STRING")
    got = [r[0] for r in df.select(ascii_upper(F.trim("op"))).collect()]
    assert got == ["INSERT", "ıNSERT", "UPDATE"]


def test_fold_word(spark):
    words = ["The,", "(hello)", "İx", "...", "don't", "café!", "café"]
    df = spark.createDataFrame([(w,) for w in words], "w STRING")
    got = [r[0] for r in df.select(fold_word("w")).collect()]
    assert got == ["the", "hello", "i̇x", "", "don't", "café", "café"]


def test_counts_sum_to_tokens_and_ignore_partitioning(spark, sf_small):
    from tallyfold.operators.words import word_count, words

    lines = spark.read.parquet(f"{sf_small}/text_lines.parquet")
    one = sorted(tuple(r) for r in word_count(lines.repartition(1)).collect())
    seven = sorted(tuple(r) for r in word_count(lines.repartition(7, "path")).collect())
    assert one == seven
    assert sum(c for _, c in one) == words(lines).count()


def test_case_folded_counts_match_plain_python(spark, sf_small):
    import collections
    import unicodedata

    import pyarrow.parquet as pq

    from tallyfold.operators.words import case_folded_word_count

    def fold(word):
        word = word.lower()
        start, end = 0, len(word)
        while start < end and unicodedata.category(word[start]).startswith("P"):
            start += 1
        while end > start and unicodedata.category(word[end - 1]).startswith("P"):
            end -= 1
        return word[start:end]

    path = f"{sf_small}/text_lines.parquet"
    lines = [r["line"] for r in pq.read_table(path, columns=["line"]).to_pylist() if r["line"] is not None]
    expected = collections.Counter(f for line in lines for w in java_split(line) for f in [fold(w)] if f)
    got = dict(tuple(r) for r in case_folded_word_count(spark.read.parquet(path)).collect())
    assert got == dict(expected)
