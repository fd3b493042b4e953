"""Fixed-capacity shards filled by best-fit decreasing, without splitting groups.

Rows with equal text form a group that must stay in one shard.  Groups larger
than a sixty-fourth of a shard are packed one by one (there can be at most 64
per shard); the many small ones are first gathered, by hash, into a fixed
number of bundles whose sizes fall off by halves.  So the packing works on a
bounded list however many rows there are, and the smallest bundles level the
shards.  Placing an item takes the bin with the tightest sufficient remaining
capacity from a balanced tree.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import read_table
from tallyfold.operators.ordering import sorted_checkpoint, with_partition_index
from tallyfold.session import checkpoint_root

#: Groups above this part of a shard are packed on their own.
OWN_ITEM = 64
#: Bundles per shard and level, and levels; each level holds half the rows of the one before.
BUNDLES, LEVELS = 32, 14


class _Bin:
    __slots__ = ("key", "rank", "left", "right")

    def __init__(self, key: tuple[int, int], rank: float):
        self.key, self.rank, self.left, self.right = key, rank, None, None


class RemainingCapacity:
    """Bins ordered by (remaining capacity, number) in a randomly balanced search tree."""

    def __init__(self) -> None:
        self._root: _Bin | None = None
        self._random = random.Random(7)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node.key < key:
            node.right, high = self._split(node.right, key)
            return node, high
        low, node.left = self._split(node.left, key)
        return low, node

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low.rank > high.rank:
            low.right = self._merge(low.right, high)
            return low
        high.left = self._merge(low, high.left)
        return high

    def add(self, remaining: int, number: int) -> None:
        key = (remaining, number)
        low, high = self._split(self._root, key)
        self._root = self._merge(self._merge(low, _Bin(key, self._random.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        node = high
        while node.left is not None:
            node = node.left
        _, rest = self._split(high, (node.key[0], node.key[1] + 1))
        self._root = self._merge(low, rest)
        return node.key


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Bin of each item; a new bin opens only when no open one has room.

    An item larger than ``capacity`` gets a bin of its own.
    """
    bins, place, opened = RemainingCapacity(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = bins.take_tightest(sizes[i])
        if found is None:
            found, opened = (capacity, opened), opened + 1
        place[i] = found[1]
        if found[0] > sizes[i]:
            bins.add(found[0] - sizes[i], found[1])
    return place


def level_bins(sizes: Sequence[int], count: int) -> list[int]:
    """Bins 0 to ``count - 1`` of nearly equal load: the smallest capacity that needs no more bins.

    An item above the average of what is left takes a bin alone.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    place, alone, rest = [0] * len(sizes), 0, sum(sizes)
    while alone < count - 1 and alone < len(order) and sizes[order[alone]] * (count - alone) > rest:
        place[order[alone]] = alone
        rest -= sizes[order[alone]]
        alone += 1
    left = order[alone:]
    if not left:
        return place
    mean = -(-rest // (count - alone))
    capacity, step = mean, max(1, mean // 20_000)
    while max(inner := best_fit_decreasing([sizes[i] for i in left], capacity)) >= count - alone:
        capacity, step = capacity + step, step + step // 2
    for i, b in zip(left, inner, strict=True):
        place[i] = alone + b
    return place


def shard_groups(rows: DataFrame, shards: int, group: str = "group", size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``): equal sizes, and one shard for all rows of a group.

    ``group`` is a BIGINT hash, ``size`` a BIGINT of at least 0.  ``rows`` is
    read more than once, so pass a checkpoint if it is costly.  A group larger
    than a shard's share is not split; its shard holds nothing else.
    """
    spark = rows.sparkSession
    groups = rows.groupBy(group).agg(F.sum(size).alias("_size"))
    total = rows.agg(F.sum(size)).first()[0] or 0
    large = max(1, total // (shards * OWN_ITEM))
    unit = (F.pmod(F.xxhash64(group, F.lit("level")), F.lit(1 << 30)) + 1) / float(1 << 30)
    level = F.least(F.lit(LEVELS - 1), F.floor(-F.log2(unit)))
    bundle = (level * (BUNDLES * shards) + F.pmod(F.xxhash64(group, F.lit("bundle")), F.lit(BUNDLES * shards))).cast("int")
    own = groups.filter(F.col("_size") >= large).select(group, "_size").collect()
    small = (
        groups.filter(F.col("_size") < large)
        .groupBy(bundle.alias("_bundle")).agg(F.sum("_size").alias("_size")).collect()
    )
    place = level_bins([r["_size"] for r in own] + [r["_size"] for r in small], shards) if own or small else []
    by_group = spark.createDataFrame([(r[group], p) for r, p in zip(own, place)], "_group BIGINT, _own INT")
    by_bundle = spark.createDataFrame(
        [(r["_bundle"], p) for r, p in zip(small, place[len(own):])], "_bundle INT, _shared INT"
    )
    return (
        rows.join(F.broadcast(by_group), F.col(group) == F.col("_group"), "left")
        .withColumn("_bundle", bundle)
        .join(F.broadcast(by_bundle), "_bundle", "left")
        .withColumn("shard", F.coalesce("_own", "_shared"))
        .drop("_group", "_own", "_bundle", "_shared")
    )


def number_within(rows: DataFrame, key: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of the non-null ``key``, however many rows it has.

    The rows are sorted over all partitions; each partition then counts on
    from a table with one row per partition and key value in it.
    """
    located = with_partition_index(sorted_checkpoint(rows, [key, *order]))
    runs = located.groupBy(key, "_pid").agg(F.min("_idx").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    before: dict = {}
    bases = []
    for r in sorted(runs, key=lambda r: (r[key], r["_pid"])):
        bases.append((r["_pid"], r[key], before.get(r[key], 0) - r["first"]))
        before[r[key]] = before.get(r[key], 0) + r["n"]
    kind = rows.schema[key].dataType.simpleString()
    table = rows.sparkSession.createDataFrame(bases, f"_pid INT, {key} {kind}, _base BIGINT")
    numbered = located.join(F.broadcast(table), ["_pid", key]).withColumn(name, F.col("_idx") + F.col("_base"))
    return numbered.drop("_pid", "_idx", "_base")


def balanced_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Equal texts share a shard.  A null text counts as empty.  Returns doc_id,
    size (UTF-8 bytes plus 8 for the id), text_crc32, law ("bytes"), shard,
    slot (position in the shard, from 0) and grown_shard (null: a packed
    layout has no rule for one more shard).
    """
    checkpoint_root(spark)
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    ).checkpoint(eager=True)
    placed = number_within(shard_groups(rows, shards), "shard", ["doc_id", "group"], "slot")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
