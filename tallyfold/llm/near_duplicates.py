"""Near-duplicate documents by HyperMinHash signatures, confirmed on whole shingle sets.

Documents are linked when their sets of five-word shingles are alike (Jaccard
similarity of 0.75 or more), and groups are what links connect.  A signature
has 128 registers; each keeps the smallest hash of its own hash function as
its number of leading zeros and ten bits behind them.  Four registers form a
band; documents that share a band are compared, first by signature, then by
their sets.

Equal sets are one node from the start, named by their smallest doc_id.  Not every pair of a band's documents
is compared: each is first linked to the band's smallest node, and only pairs
whose documents still lie in different groups and share one of their rarest
shingles are compared after that.  So a large group costs in proportion to its
size, a passage that many documents quote makes no pairs, and no link between
groups is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import read_table
from tallyfold.llm.components import connected
from tallyfold.llm.rare_shingles import pairs_between_groups
from tallyfold.llm.storage import without_old_shuffles
from tallyfold.session import checkpoint_root

REGISTERS, BAND = 128, 4
#: Chance that two unrelated registers are equal, with ten bits behind the leading one.
CHANCE = 0.17 / 1024
#: How far an estimate may lie below the similarity asked for; over five standard deviations.
SLACK = 0.2

SIGNED = "doc_id BIGINT, n_shingles BIGINT, sum_a BIGINT, sum_b BIGINT, bands ARRAY<BIGINT>"


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, bands and two sums that tell shingle sets apart; no bands without words."""

    def sign(batches):
        import numpy as np
        import pyarrow as pa

        from tallyfold.llm.word_hashes import mixed, shingle_sets, text_slices, word_hashes

        chosen = np.random.Generator(np.random.PCG64(5)).integers(1, 2**63, (REGISTERS, 2), dtype=np.uint64)
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in text_slices(batch.column(1)):
                values, ends = shingle_sets(*word_hashes(data, offsets))
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                registers = np.zeros((len(sizes), REGISTERS), np.uint16)
                sums = np.zeros((2, len(sizes)), np.uint64)
                with np.errstate(over="ignore"):
                    if len(full):
                        sums[0, full] = np.add.reduceat(values, ends[:-1][full])
                        sums[1, full] = np.add.reduceat(mixed(values ^ chosen[0, 0]), ends[:-1][full])
                    for r, (flip, factor) in enumerate(chosen):
                        if len(full):
                            least = np.minimum.reduceat((values ^ flip) * (factor | np.uint64(1)), ends[:-1][full])
                            # A double holds the exponent, so the leading zeros, next to the bits behind the leading one.
                            registers[full, r] = (np.maximum(least, 1).astype(np.float64).view(np.uint64) >> np.uint64(42)).astype(np.uint16)
                bands = registers.view(np.int64)
                yield pa.record_batch(
                    [
                        ids.slice(row, len(sizes)), pa.array(sizes, pa.int64()),
                        pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                        pa.array([b if n else None for b, n in zip(bands, sizes)], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "sum_a", "sum_b", "bands"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNED)


def alike_by_signature(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) with ``estimate``, the collision-corrected similarity, where it is not clearly too low."""

    def compare(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            left, right = (
                np.asarray(batch.column(i).flatten()).reshape(-1, REGISTERS // BAND).view(np.uint16) for i in (2, 3)
            )
            estimate = ((left == right).mean(axis=1) - CHANCE) / (1 - CHANCE) if len(left) else np.zeros(0)
            keep = pa.array(estimate >= similarity - SLACK)
            out = pa.record_batch([batch.column(0), batch.column(1), pa.array(estimate, pa.float64())], names=["a", "b", "estimate"])
            yield out.filter(keep)

    a = nodes.select(F.col("node").alias("a"), F.col("bands").alias("a_bands"))
    b = nodes.select(F.col("node").alias("b"), F.col("bands").alias("b_bands"))
    joined = pairs.join(a, "a").join(b, "b").select("a", "b", "a_bands", "b_bands")
    return joined.mapInArrow(compare, "a BIGINT, b BIGINT, estimate DOUBLE")


def confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets have 100 * intersection >= percent * union.

    The sets are worked out anew for the documents in question only.
    """

    def sets(batches):
        import pyarrow as pa

        from tallyfold.llm.word_hashes import shingle_sets, text_slices, word_hashes

        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                values, ends = shingle_sets(*word_hashes(data, offsets))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, len(ends) - 1),
                        pa.array([values[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:])], pa.binary()),
                    ],
                    names=["node", "shingles"],
                )

    def overlap(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    asked = pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(asked, F.col("doc_id") == F.col("_id"), "left_semi")
    found = texts.mapInArrow(sets, "node BIGINT, shingles BINARY")
    a = found.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    b = found.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    both = pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", "a_set", "b_set")
    return both.mapInArrow(overlap, "a BIGINT, b BIGINT")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose nodes are not in one group yet."""
    a = groups.select(F.col("node").alias("a"), F.col("group").alias("_ga"))
    b = groups.select(F.col("node").alias("b"), F.col("group").alias("_gb"))
    both = pairs.join(a, "a", "left").join(b, "b", "left")
    return both.filter(F.coalesce("_ga", "a") != F.coalesce("_gb", "b")).select(*pairs.columns)


def _placed_and_grouped(documents: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their node, and the group of each linked node."""
    similarity = percent / 100
    signed = signatures(documents).checkpoint(eager=True)
    sets = signed.filter(F.col("bands").isNotNull() & F.col("doc_id").isNotNull()).groupBy("sum_a", "sum_b").agg(F.min("doc_id").alias("node"))
    placed = signed.join(sets, ["sum_a", "sum_b"], "left").checkpoint(eager=True)
    nodes = placed.filter(F.col("doc_id") == F.col("node")).select("node", "bands")
    buckets = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    centres = (
        buckets.groupBy("band", "key").agg(F.min("node").alias("a"), F.max("node").alias("_last"))
        .filter(F.col("a") != F.col("_last")).drop("_last")
    )
    shared = buckets.join(centres, ["band", "key"]).checkpoint(eager=True)
    stars = shared.filter(F.col("node") != F.col("a")).select("a", F.col("node").alias("b")).distinct()
    near = alike_by_signature(stars, nodes, similarity).checkpoint(eager=True)

    # First each node with its likeliest centre, then the centres that this leaves apart.
    best = near.groupBy("b").agg(F.max_by("a", "estimate").alias("a")).select("a", "b")
    twice = placed.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a != b").select("a", "b")
    groups = connected(confirmed(best, documents, percent).unionByName(twice))
    more = confirmed(_apart(near, groups).join(best, ["a", "b"], "left_anti"), documents, percent)
    groups = _joined(groups, more)

    # What is left in bands that still hold several groups: only texts that share rare shingles are compared.
    grouped = shared.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")).select("band", "key", "node", "group")
    several = (
        grouped.groupBy("band", "key").agg(F.min("group").alias("_least"), F.max("group").alias("_most"))
        .filter(F.col("_least") != F.col("_most")).select("band", "key")
    )
    open_ = grouped.join(several, ["band", "key"]).select("node", "group").distinct().checkpoint(eager=True)
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(open_, "node", "left_semi")
    rest = pairs_between_groups(texts, open_, percent).join(stars, ["a", "b"], "left_anti").checkpoint(eager=True)
    groups = _joined(groups, confirmed(alike_by_signature(rest, nodes, similarity), documents, percent))
    return placed, groups


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group the documents (doc_id, text) that links of at least ``percent`` similarity connect.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the
    group) and kept (whether the document is that one), a row per document.  A
    document without words is alone; rows that share a doc_id are one document.  One without an id stands for nothing: it
    gets its group's id and is kept only if there is none.
    """
    checkpoint_root(documents.sparkSession)
    with without_old_shuffles(documents.sparkSession):
        placed, groups = _placed_and_grouped(documents, percent)
    return placed.join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("group", "node", "doc_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after adding more links, if there are any."""
    links = links.checkpoint(eager=True)
    if links.isEmpty():
        return groups
    return connected(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).unionByName(links))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents; see :func:`near_duplicate_groups`."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, columns unchanged."""
    dropped = near_duplicate_groups(documents).filter(~F.col("kept")).select("doc_id").distinct()
    same = F.col("document.doc_id") == F.col("dropped.doc_id")
    return documents.alias("document").join(dropped.alias("dropped"), same, "left_anti")
