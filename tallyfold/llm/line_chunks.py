"""Repeated passages removed from a text collection.

A passage is a run of neighbouring lines with more than 50 words (or 500
characters, as not all scripts put spaces between words), or a whole text.
A line goes if it lies in a passage that already stands, line for line, in an
earlier place; of every passage the first occurrence stays.  Shorter runs, such
as the closing braces of a program or a "Yes." in a dialogue, are never touched.

To find all such runs without comparing texts, each line opens a chunk that
ends as soon as it is long enough, and closes one that starts as late as that
allows.  Both depend on the lines of the chunk alone, so inserted text elsewhere
moves no boundary, and the chunks inside a repeated passage cover all of it.

Blank lines belong to the line above them: they neither separate a passage nor
make one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import join_per_document, read_table, text_key
from tallyfold.session import checkpoint_root

#: A passage has more words or more characters than this.
LONG_WORDS, LONG_CHARS = 50, 500
#: Ends a line if text follows, so that blank lines stay with the line above.
LINE_END = r"\n(?=[^\S\n]*\S)"
#: Bytes of a digest: equal ones mean equal lines in collections of any size.
DIGEST = 16


def passage_chunks(lines: list[str]) -> Iterator[tuple[int, int, bytes]]:
    """(first line, number of lines, digest) of every chunk that is just long enough, or of the whole text.

    A blank line, which only the start of a text can be, belongs to no chunk.
    """
    shown = [line.rstrip(" \t\r\n\f\v") for line in lines]
    begin = 0 if shown[0] else 1
    if begin == len(shown):
        return
    words = [0, *accumulate(len(line.split()) for line in shown)]
    chars = [0, *accumulate(map(len, shown))]
    digests = b"".join(blake2b(line.encode(), digest_size=DIGEST).digest() for line in shown)
    long = lambda i, j: words[j] - words[i] > LONG_WORDS or chars[j] - chars[i] > LONG_CHARS
    # For each end, the latest start; for each start, the earliest end.
    chunks, start, end = set(), begin, begin
    for j in range(begin + 1, len(shown) + 1):
        if long(start, j):
            while long(start + 1, j):
                start += 1
            chunks.add((start, j))
    for i in range(begin, len(shown)):
        while end < len(shown) and not long(i, end):
            end += 1
        if not long(i, end):
            break
        chunks.add((i, end))
    for i, j in chunks or {(begin, len(shown))}:
        yield i, j - i, blake2b(digests[i * DIGEST:j * DIGEST], digest_size=DIGEST).digest()


def _chunks_of(batches):
    import pyarrow as pa

    for batch in batches:
        texts = batch.column(2)
        found = [(row, *c) for row in range(len(batch)) if texts[row].is_valid for c in passage_chunks(texts[row].as_py())]
        if found:
            row, at, lines, passage = zip(*found)
            own = batch.select([0, 1]).take(pa.array(row))
            columns = [*own.columns, pa.array(at, pa.int32()), pa.array(lines, pa.int32()), pa.array(passage, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "text_key", "at", "lines", "passage"])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines that belong to a passage which already stands earlier, apart from it.

    ``documents`` has doc_id, text_key and text.  Returns doc_id, text_key and
    gone, the numbers of these lines, for every text that has any.  Earlier
    means smaller by doc_id, text_key and place in the text.
    """
    checkpoint_root(documents.sparkSession)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    passages = (
        documents.select("doc_id", "text_key", F.split("text", LINE_END).alias("lines"))
        .mapInArrow(_chunks_of, f"doc_id {id_type}, text_key BIGINT, at INT, lines INT, passage BINARY")
        .checkpoint(eager=True)
    )
    place = F.struct("doc_id", "text_key", "at")
    again = (
        passages.groupBy("passage").agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first"))
        .filter(F.col("_n") > 1).drop("_n")
    )
    first = F.col("_first")
    overlaps = (
        first["doc_id"].eqNullSafe(F.col("doc_id")) & (first["text_key"] == F.col("text_key"))
        & (F.col("at") < first["at"] + F.col("lines"))
    )
    return (
        passages.join(again, "passage").filter(~overlaps)
        .select("doc_id", "text_key", F.explode(F.sequence("at", F.col("at") + F.col("lines") - 1)).alias("at"))
        .groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("gone"))
    )


def without_repeated_lines(documents: DataFrame, count_as: str = "removed_lines") -> DataFrame:
    """The documents with passages that stand earlier taken out of ``text``.

    Only doc_id and text are used; all other columns stay as they are, whatever
    their names.  Adds a column ``count_as``, the number of lines removed.  A
    null text stays null; a text whose passages all occur earlier becomes empty.
    """
    own = F.struct(*[documents[f"`{c}`"] for c in documents.columns if c != "text"])
    docs = documents.select(own.alias("row"), "text", text_key(F.col("text")).alias("text_key"), F.col("doc_id"))
    joined = join_per_document(docs, repeated_lines(docs.select("doc_id", "text_key", "text")))

    def rest(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.transform(stay, lambda i: F.get(lines, i))

    left = F.get(F.transform(F.array(F.split("text", LINE_END)), rest), F.lit(0))
    out = joined.withColumn("left", F.when(F.col("gone").isNotNull(), left))
    text = F.coalesce(F.array_join("left", "\n"), F.col("text"))
    count = lambda t: F.size(F.split(t, "\n"))
    removed = count(F.col("text")) - F.when(F.size("left") > 0, count(F.array_join("left", "\n"))).otherwise(0)
    return out.select(
        *[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in documents.columns],
        F.when(F.col("left").isNotNull(), removed).otherwise(0).alias(count_as),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that already stand in an earlier one: doc_id, text, removed_lines."""
    return without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
