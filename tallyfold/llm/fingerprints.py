"""Document fingerprints: hash trees over sections, paragraphs and short pieces.

A text is cut after blank lines into sections and after line ends into
paragraphs; nothing is lost, so the root hash is equal only for equal texts.
Below its root hash a fingerprint keeps a short digest for every piece of a
paragraph, in the tree's shape, so two fingerprints show which branches differ
and how much of the texts is alike.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import read_table, text_key

#: A piece ends with the first fitting word end after 24 code points: one before a to m or before anything but a to z.
#: Words set the cuts, so pieces soon fall together again after an edit.  Text without such places is cut by length.
PIECE = r"(?is).{24,160}?[^\p{L}\p{N}\p{M}](?![n-z])|.{1,160}"
#: Hex digits of a piece's digest.
DIGITS = 8


def tree_fingerprint(text: Column) -> Column:
    """Root hash, then ``:``, sections joined by ``/``, paragraphs by ``.`` and piece digests.

    A null text has the fingerprint of an empty one.
    """
    pieces = lambda p: F.array_join(
        F.transform(F.regexp_extract_all(p, F.lit(PIECE), F.lit(0)), lambda q: F.left(F.md5(q), F.lit(DIGITS))), ""
    )
    paragraph = lambda p: F.struct(F.md5(p).alias("hash"), pieces(p).alias("pieces"))
    sections = F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)(?=[^\n])")
    tree = F.transform(sections, lambda s: F.transform(F.split(s, r"(?<=\n)"), paragraph))
    root = lambda t: F.sha2(F.array_join(F.transform(t, lambda s: F.md5(F.array_join(s["hash"], ""))), ""), 256)
    shape = lambda t: F.array_join(F.transform(t, lambda s: F.array_join(s["pieces"], ".")), "/")
    return F.get(F.transform(F.array(tree), lambda t: F.concat(root(t), F.lit(":"), shape(t))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct pieces that two fingerprints have in common: 1 for equal texts, 0 for unrelated ones."""
    pieces = lambda f: F.array_distinct(
        F.regexp_extract_all(F.substring_index(f, ":", -1), F.lit("[0-9a-f]{%d}" % DIGITS), F.lit(0))
    )
    both = F.size(F.array_intersect(pieces(a), pieces(b)))
    return F.when(a == b, F.lit(1.0)).otherwise(
        F.coalesce(F.try_divide(2.0 * both, F.size(pieces(a)) + F.size(pieces(b))), F.lit(0.0))
    )


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``a`` whose digests differ from those at the same place in ``b``."""
    paragraphs = lambda f: F.split(F.substring_index(f, ":", -1), "[./]")
    other = paragraphs(b)
    marked = F.transform(paragraphs(a), lambda p, i: F.when(~p.eqNullSafe(F.get(other, i)), i))
    return F.filter(marked, lambda i: i.isNotNull())


def _block(key: Column, cuts: list) -> Column:
    """Number of ``cuts`` (ascending) not above ``key``, found in two steps; 0 for null."""
    if not cuts:
        return F.lit(0)
    width = int(len(cuts) ** 0.5) + 1
    runs = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    coarse = F.size(F.filter(F.lit([r[0] for r in runs]), lambda c: c <= key))
    inner = F.get(F.array(*[F.lit(r) for r in runs]), coarse - 1)
    return F.when(coarse > 0, (coarse - 1) * width + F.size(F.filter(inner, lambda c: c <= key))).otherwise(0)


def in_ring_blocks(rows: DataFrame, key: str, tie: str, rows_per_block: int = 10_000) -> DataFrame:
    """Cut ``rows`` into blocks that follow one another by ``key``, then ``tie``.

    Adds ``_block`` and ``_guest``.  Each block also gets the next block's
    first row as a guest (the last block that of the first), so that a window
    over one block sees every row's successor.  Null keys come first.
    """
    count = rows.count()
    parts = -(-count // rows_per_block)
    cuts = sorted(set(rows.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    placed = rows.withColumn("_block", _block(F.col(key), [int(c) for c in cuts]))
    firsts = placed.groupBy("_block").agg(F.min(F.struct(key, tie)).alias("first")).orderBy("_block").collect()
    ring = [(r["first"][0], r["first"][1], firsts[i - 1]["_block"]) for i, r in enumerate(firsts)]
    kinds = {c: rows.schema[c].dataType.simpleString() for c in (key, tie)}
    guests = rows.sparkSession.createDataFrame(ring, f"_first_key {kinds[key]}, _first_tie {kinds[tie]}, _block INT")
    same = F.col(key).eqNullSafe(F.col("_first_key")) & F.col(tie).eqNullSafe(F.col("_first_tie"))
    copies = rows.join(F.broadcast(guests), same).select(*rows.columns, "_block", F.lit(True).alias("_guest"))
    return placed.withColumn("_guest", F.lit(False)).unionByName(copies)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    The edited text has its last half (rounded down, in code points) replaced
    by as much of the start of the next document by doc_id; the last document
    is followed by the first.  A null text counts as empty.  Rows that share a
    doc_id follow one another by a hash of their text.
    """
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    ring = in_ring_blocks(docs.withColumn("_tie", text_key(F.col("text"))), "doc_id", "_tie")
    follow = Window.partitionBy("_block").orderBy("_guest", "doc_id", "_tie")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    compared = (
        ring.withColumn("_next", F.lead("text").over(follow))
        .withColumn("fingerprint", tree_fingerprint(F.col("text")))
        .withColumn("_next_fingerprint", F.lead("fingerprint").over(follow))
        .filter(~F.col("_guest"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("_edited", F.concat(
            F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("_next", F.lit(1), half)
        ))
        .select(
            "doc_id", "n_chars", "fingerprint", "_next_fingerprint", F.sha2("_edited", 256).alias("edited_sha256"),
            tree_fingerprint(F.col("_edited")).alias("edited_fingerprint"),
        )
    )
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next_fingerprint")).alias("near_next"),
    )
