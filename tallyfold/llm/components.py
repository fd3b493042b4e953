"""Connected groups of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_on_least(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours (or only the smaller ones and itself) to the least among them."""
    high, low = F.greatest("a", "b"), F.least("a", "b")
    if smaller_only:
        sides = links.select(high.alias("u"), low.alias("v"))
    else:
        sides = links.select(F.explode(F.array(F.struct(high.alias("u"), low.alias("v")), F.struct(low.alias("u"), high.alias("v"))))).select("col.*")
    joined = sides.join(sides.groupBy("u").agg(F.min("v").alias("_m")), "u").withColumn("m", F.least("_m", "u"))
    if smaller_only:
        pairs = joined.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    else:
        pairs = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return pairs.filter(F.col("a") != F.col("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """node and group for every id in ``links`` (a, b) that is not the smallest of its group.

    Links are turned in alternation until each node hangs on its group's
    smallest id; every step costs in proportion to the links, whatever the
    size of a group.
    """
    links, before = links.filter(F.col("a") != F.col("b")), None
    while True:
        links = _hang_on_least(_hang_on_least(links, False), True).checkpoint(eager=True)
        state = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
        before = state
