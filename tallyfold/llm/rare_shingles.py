"""Pairs of texts that may be alike, found by the rarest shingles of each.

Two sets that share most of their shingles also share one of their rarest, if
both are sorted in the same order.  So texts that have only a common passage
are never paired, however many hold it.  Any order finds every pair; counts
that put common shingles last only keep the pairs few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shingles are counted in 2 to this power slots, by hash; the counts only set the order.
SLOT_BITS = 18


def _slot_counts(texts: DataFrame):
    """How many shingles of ``texts`` (node, text) fall into each slot, as an array of fixed size."""
    import numpy as np

    def count(batches):
        import pyarrow as pa

        from tallyfold.llm.word_hashes import shingle_sets, text_slices, word_hashes

        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(1)):
                values, _ = shingle_sets(*word_hashes(data, offsets))
                total += np.bincount((values >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.record_batch([pa.array(slots, pa.int64()), pa.array(total[slots])], names=["slot", "n"])

    found = texts.mapInArrow(count, "slot BIGINT, n BIGINT").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """node, size, shingle and place (from 0, rarest first) of the shingles that a text of ``percent`` similarity may share first."""
    order_of = texts.sparkSession.sparkContext.broadcast(_slot_counts(texts))

    def rarest(batches):
        import numpy as np
        import pyarrow as pa

        from tallyfold.llm.word_hashes import shingle_sets, text_slices, word_hashes

        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                values, ends = shingle_sets(*word_hashes(data, offsets))
                sizes = np.diff(ends)
                text = np.repeat(np.arange(len(sizes)), sizes)
                common = order_of.value[(values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
                values = values[np.lexsort((values, common, text))]
                place, size = np.arange(len(values)) - ends[:-1][text], sizes[text]
                keep = 100 * (size - place) >= percent * size
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, len(sizes)).take(pa.array(text[keep])), pa.array(size[keep], pa.int64()),
                        pa.array(values[keep].view(np.int64)), pa.array(place[keep], pa.int64()),
                    ],
                    names=["node", "size", "shingle", "place"],
                )

    return texts.mapInArrow(rarest, "node BIGINT, size BIGINT, shingle BIGINT, place BIGINT")


def pairs_between_groups(texts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), a < b, of ``texts`` (node, text) in different ``groups`` (node, group) that may be ``percent`` alike.

    Holds every pair that is.  Only members of different groups meet in a
    join, so a large group costs no more than its rows.
    """
    rare = rarest_shingles(texts, percent).join(groups, "node")
    several = (
        rare.groupBy("shingle").agg(F.min("group").alias("_least"), F.max("group").alias("_most"))
        .filter(F.col("_least") != F.col("_most")).select("shingle")
    )
    rare = rare.join(several, "shingle").checkpoint(eager=True)
    # A pair's first common shingle leaves enough of the smaller text for the rest of what they share.
    enough = lambda size, place, both: (100 + percent) * (size - place) >= percent * both
    left = rare.filter(enough(F.col("size"), F.col("place"), 2 * F.col("size")))
    own = left.select("shingle", F.col("group").alias("_ga"), F.col("size").alias("_size")).distinct()
    other = rare.select("shingle", F.col("group").alias("_gb"), "size", "place", F.col("node").alias("_b"))
    met = (
        own.join(other, "shingle")
        .filter((F.col("_ga") != F.col("_gb")) & (F.col("_size") <= F.col("size")) & enough(F.col("size"), F.col("place"), F.col("size") + F.col("_size")))
    )
    mine = left.select("shingle", F.col("group").alias("_ga"), F.col("size").alias("_size"), F.col("place").alias("_place"), F.col("node").alias("_a"))
    return (
        met.join(mine, ["shingle", "_ga", "_size"])
        .filter(enough(F.col("_size"), F.col("_place"), F.col("size") + F.col("_size")))
        .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()
    )
