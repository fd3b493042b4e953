"""Spelling variants of a vocabulary, found by walking all words through a trie at once.

The trie is a table of edges.  A frontier of (word, position, node, edited)
states is joined with it level by level: a state follows its own letters, or
spends the one edit it has (a letter inserted, deleted or replaced).  States
that end on a word after one edit are its neighbours.

* Chains of nodes without a fork are one edge, so there are no more levels
  than forks on a path.
* Two words one edit apart share at least half of their letters at the start or
  at the end.  Words are walked forwards and backwards, and each walk starts
  behind the half that must agree, where the trie is no longer dense.

The frontier is saved after every level, so a lost executor repeats one level.
Saved tables are compressed and look small enough to broadcast when their rows
would fill the driver's memory, so all joins ask for a merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import ascii_lower
from tallyfold.llm.storage import Saved

#: Everything but lower-case ASCII letters and the letters of Latin-1.
BETWEEN_LETTERS = r"[^a-zÀ-ÿ]+"


def letter_runs(documents: DataFrame, shortest: int = 1) -> DataFrame:
    """doc_id and word of every run of at least ``shortest`` letters, A-Z lower-cased; a null text has none."""
    runs = F.explode(F.split(ascii_lower(F.col("text")), BETWEEN_LETTERS))
    return documents.select("doc_id", runs.alias("word")).filter(F.char_length("word") >= max(shortest, 1))


def _prefix_nodes(words: DataFrame) -> DataFrame:
    """Adds ``steps``, a node for each prefix of ``letters`` from the empty one on and the letter after it, and ``last``.

    Nodes are hashes of the prefix and the direction; the letter is a code
    point, -1 at the end, whose node is also ``last``.
    """

    def hashed(batches):
        import numpy as np
        import pyarrow as pa

        from tallyfold.llm.word_hashes import mixed

        for batch in batches:
            letters = batch.column("letters").to_pylist()
            sizes = np.array([len(x) for x in letters], np.int64)
            codes = np.frombuffer("".join(letters).encode("utf-32-le"), "<u4").astype(np.uint64)
            first, word = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes + 1)
            place = np.arange(1, len(codes) + 1) - np.repeat(first, sizes)
            with np.errstate(over="ignore"):
                # A prefix is the sum of its letters' values, which depend on their places.
                values = mixed(codes + (place.astype(np.uint64) << np.uint64(32)))
                sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
                own = sums[np.arange(len(word)) - word] - sums[first][word]
                nodes = mixed(own + batch.column("back").to_numpy(zero_copy_only=False).astype(np.uint64)[word] + np.uint64(1)).view(np.int64)
            ends = np.cumsum(sizes + 1)
            after = np.full(len(word), -1, np.int32)
            after[np.delete(np.arange(len(word)), ends - 1)] = codes
            steps = pa.StructArray.from_arrays([pa.array(nodes), pa.array(after)], names=["node", "next"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), steps)
            yield pa.record_batch([*batch.columns, lists, pa.array(nodes[ends - 1])], names=[*batch.schema.names, "steps", "last"])

    kinds = "word STRING, back BOOLEAN, letters STRING, steps ARRAY<STRUCT<node: BIGINT, next: INT>>, last BIGINT"
    return words.mapInArrow(hashed, kinds)


def word_paths(vocabulary: DataFrame) -> DataFrame:
    """The way of each ``word`` through the trie, forwards and backwards.

    Returns word, letters (in walking order), back and path, the (at, node)
    where the trie forks or a word ends, from the root on.
    """
    turned = vocabulary.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("back")).select(
        "word", "back", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")).alias("letters")
    )
    nodes = _prefix_nodes(turned)
    # Words stay behind while their nodes are dealt out, or long ones would be copied for every letter.
    placed = nodes.select("last", F.posexplode("steps").alias("at", "_step")).select("last", "at", "_step.node", "_step.next")
    forks = (
        placed.groupBy("node").agg(F.min("next").alias("_least"), F.max("next").alias("_most"), F.min("at").alias("_at"))
        .filter((F.col("_least") != F.col("_most")) | (F.col("_least") == -1) | (F.col("_at") == 0)).select("node")
    )
    paths = placed.select("last", "at", "node").join(forks.hint("merge"), "node").groupBy("last").agg(
        F.sort_array(F.collect_list(F.struct("at", "node"))).alias("path")
    )
    return nodes.select("word", "back", "letters", "last").join(paths.hint("merge"), "last").drop("last")


def trie_edges(paths: DataFrame) -> DataFrame:
    """node, child, label (the letters between them) and ends_word, the word that ends at the child, if any."""
    step = lambda p, i: F.struct(
        p["node"].alias("node"), F.get("path", i + 1)["node"].alias("child"),
        F.substring("letters", p["at"] + 1, F.get("path", i + 1)["at"] - p["at"]).alias("label"),
        (i + 2 == F.size("path")).alias("last"),
    )
    steps = F.transform(F.slice("path", 1, F.size("path") - 1), step)
    return paths.select("word", F.inline(steps)).groupBy("node", "child").agg(
        F.min("label").alias("label"), F.max(F.when(F.col("last"), F.col("word"))).alias("ends_word")
    )


def _advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """The frontier one edge further; states that match no edge end here.

    An unedited state is on its word's own path, so an edge either holds the
    word's next letters or differs in the first one, where the edit belongs.
    """
    rest = F.substring("letters", F.col("at") + 1, F.length("letters"))
    behind, size = F.substring("label", F.lit(2), F.length("label")), F.char_length("label")
    fits = F.startswith(rest, F.col("label"))
    after = F.substring("letters", F.col("at") + 2, F.length("letters"))
    to = lambda consumed, edited: F.struct((F.col("at") + consumed).alias("at"), F.lit(edited).alias("edited"))
    edit = F.array(
        F.when((rest != "") & F.startswith(after, behind), to(size, True)),
        F.when(F.startswith(rest, behind), to(size - 1, True)),
        F.when((rest != "") & F.startswith(after, F.col("label")), to(size + 1, True)),
    )
    moves = (
        F.when(F.col("edited"), F.array(F.when(fits, to(size, True))))
        .when(fits, F.array(to(size, False))).otherwise(edit)
    )
    return (
        frontier.join(edges.hint("merge"), "node").select("word", "letters", F.col("child").alias("node"), "ends_word", F.explode(moves).alias("_to"))
        .filter(F.col("_to").isNotNull()).select("word", "letters", "node", "ends_word", "_to.at", "_to.edited")
    )


def one_edit_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Every ordered pair (word, neighbour) of different words one inserted, deleted or replaced letter apart.

    ``vocabulary`` has one row per ``word``, none of them null or empty.
    """
    paths = Saved(word_paths(vocabulary), "word-paths").table
    edges = Saved(trie_edges(paths), "trie-edges").table
    size = F.char_length("letters")
    # The longer half may be the last one, so the backward walk starts one letter later for odd lengths.
    agreed = F.greatest(F.lit(0), F.least(F.floor((size + F.col("back").cast("int")) / 2), size - 2))
    start = F.element_at(F.filter("path", lambda p: p["at"] <= agreed), -1)
    frontier = paths.select("word", "letters", start["node"].alias("node"), start["at"].alias("at"), F.lit(False).alias("edited"))
    found = None
    while True:
        reached = Saved(_advance(frontier, edges), "frontier").table
        left = F.char_length("letters") - F.col("at")
        ends = reached.filter(F.col("ends_word").isNotNull() & (left == F.when(F.col("edited"), 0).otherwise(1)))
        near = ends.select("word", F.col("ends_word").alias("neighbour"))
        found = near if found is None else found.unionByName(near)
        frontier = reached.filter(~F.col("edited") | (left > 0)).drop("ends_word")
        if frontier.isEmpty():
            return found.distinct()


def spelling_groups(words: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spellings of a corpus under the word each is likely meant to be.

    ``words`` has a row per occurrence of a ``word``; null words and those of
    fewer than ``shortest`` letters or ``least`` occurrences are left out.
    Returns word, n, n_near (words one edit away), form (the most frequent of
    these, the first in code-point order on a tie, if it is at least ``ratio``
    times as frequent; else null), form_n and root, the word that following
    forms leads to.  An empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could run in circles")
    counted = words.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = Saved(counted.filter(F.col("n") >= least), "vocabulary").table
    near = (
        one_edit_neighbours(vocabulary).join(vocabulary.select(F.col("word").alias("neighbour"), F.col("n").alias("m")).hint("merge"), "neighbour")
        .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.max("m").alias("m"), F.min(F.struct((-F.col("m")).alias("m"), "neighbour")).alias("best"))
    )
    meant = F.col("m") >= ratio * F.col("n")
    grouped = Saved(
        vocabulary.join(near.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(meant, F.col("best.neighbour")).alias("form"), F.when(meant, F.col("m")).alias("form_n"),
        ),
        "spellings",
    ).table
    return grouped.join(_roots(grouped).hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(grouped: DataFrame) -> DataFrame:
    """word and root of every word that has a form.

    Each step makes every link twice as long; a form is more frequent than its
    word by the ratio, so chains are short.
    """
    links = grouped.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = Saved(links.join(onward.hint("merge"), "root", "left"), "roots").table
        links = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.filter(F.col("_next").isNotNull()).isEmpty():
            return links
