"""File similarity: exact copies, near-duplicates, families and topics.

Near-duplicates use MinHash with banded locality-sensitive hashing: only
files that agree on a whole band of signature values become candidates, so
files are never compared all-against-all.  Families are connected components
of a bipartite file/line graph, found by iterated minimum-label propagation
over the edge table; no file-to-file pairs are ever materialised for a
shared line.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyfold.functions.tokens import split_words, trim_spaces
from tallyfold.operators.ordering import running_total_before, sorted_checkpoint
from tallyfold.session import checkpoint_root


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose content bytes equal another file's: path, first_path, copies.

    Contents are grouped by SHA-256 plus length (the bytes themselves never
    travel through the shuffle), which are read and hashed once; per content the copy count and smallest
    path are aggregated and joined back.
    """
    checkpoint_root(files.sparkSession)
    keyed = files.select("path", F.sha2("content", 256).alias("_h"), F.octet_length("content").alias("_len")).checkpoint(eager=True)
    groups = keyed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"))
    return (
        keyed.join(groups.filter(F.col("copies") >= 2), ["_h", "_len"])
        .select("path", "first_path", "copies")
    )


def file_tokens_in_order(lines: DataFrame) -> DataFrame:
    """Tokens of each file numbered through the file: path, t (0-based), word.

    Needs ``path``, ``line_no`` and ``line``.  Token counts per line are
    summed over earlier lines with a two-level running total, so a very
    large file is not held by one task.
    """
    per_line = lines.select("path", "line_no", split_words("line").alias("_w")).withColumn(
        "_n", F.size("_w").cast("long")
    )
    based = running_total_before(per_line, ["path"], "line_no", "_n", "_before")
    return based.select("path", F.posexplode("_w").alias("_p", "word"), "_before").select(
        "path", (F.col("_before") + F.col("_p")).alias("t"), "word"
    )


def file_tokens(lines: DataFrame) -> DataFrame:
    """Tokens with their place in the file: path, line_no, pos, word (needs line numbers)."""
    return lines.select("path", "line_no", F.posexplode(split_words("line")).alias("pos", "word"))


def scan_tokens(raw: DataFrame) -> DataFrame:
    """Tokens of raw scanned lines in file order: path, block_start, row_id, pos, word.

    (block_start, row_id, pos) orders a file's tokens without numbering its
    lines, so shingles can be built straight from the scan.
    """
    return raw.select("path", "block_start", "row_id", F.posexplode(split_words("line")).alias("pos", "word"))


def shingles(tokens: DataFrame, n: int = 5, order: tuple[str, ...] = ("line_no", "pos")) -> DataFrame:
    """Distinct runs of ``n`` consecutive tokens per file, as a 64-bit hash: path, sh.

    ``tokens`` holds every token of each file with columns that order them
    within the file (``order``).  Tokens are hashed to 64 bits,
    range-partitioned and sorted by path and order, and checkpointed; in
    that order a file's tokens are contiguous, so a run is ``n`` rows of the
    same path.  Each task hashes the runs that start in its partition with
    numpy, holding one batch and the ``n - 1`` tokens before it at a time;
    runs crossing into the next partitions are completed with the first
    ``n - 1`` tokens of those partitions (at most ``n - 1`` rows per
    partition).  No token is copied ``n`` times and no global token number
    is needed.
    """
    hashed = tokens.select("path", *order, F.xxhash64("word").alias("wh"))
    ordered = sorted_checkpoint(hashed, ["path", *order]).select("path", "wh")
    pid = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    heads_rows = (
        ordered.select(pid.alias("pid"), index.alias("idx"), "path", "wh")
        .filter(F.col("idx") < n - 1)
        .collect()
    )
    heads: dict[int, list[tuple[str, int]]] = {}
    for r in sorted(heads_rows, key=lambda r: (r["pid"], r["idx"])):
        heads.setdefault(int(r["pid"]), []).append((r["path"], int(r["wh"])))
    last_pid = max(heads) if heads else -1
    schema = StructType([StructField("path", StringType()), StructField("sh", LongType())])

    def runs(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        def following():
            tail = [row for pid in range(TaskContext.get().partitionId() + 1, last_pid + 1) for row in heads.get(pid, [])]
            yield pd.DataFrame(tail[: n - 1], columns=["path", "wh"])

        kept = None
        for pdf in chain(batches, following()):
            if pdf.empty:
                continue
            own = pdf if kept is None else pd.concat([kept, pdf], ignore_index=True)
            kept = own.iloc[max(len(own) - n + 1, 0):]
            starts = np.arange(max(len(own) - n + 1, 0))
            paths = own["path"].to_numpy()
            # Sorted by path, so equal paths at both ends mean one file throughout.
            starts = starts[paths[starts] == paths[starts + n - 1]]
            w = own["wh"].to_numpy().astype(np.int64).view(np.uint64)
            h = np.zeros(len(starts), dtype=np.uint64)
            with np.errstate(over="ignore"):
                for j in range(n):
                    h = h * np.uint64(0x100000001B3) + w[starts + j]
                h ^= h >> np.uint64(33)
                h *= np.uint64(0xFF51AFD7ED558CCD)
                h ^= h >> np.uint64(33)
            yield pd.DataFrame({"path": paths[starts], "sh": h.view(np.int64)})

    return ordered.mapInPandas(runs, schema).distinct()


def minhash_signatures(sh: DataFrame, num_hashes: int = 256, seed: int = 7) -> DataFrame:
    """MinHash signature rows: path, i, m = min over the file's shingles of hash_i.

    hash_i(x) = mix(a_i * x + b_i) with odd 64-bit multipliers, evaluated for
    a whole Arrow batch at once with numpy; each task emits its per-file
    minima and Spark's partial aggregation merges them.
    """
    import numpy as np

    rng = np.random.default_rng(seed)
    a = (rng.integers(1, 2**63, size=num_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)).astype(np.uint64)
    b = rng.integers(0, 2**63, size=num_hashes, dtype=np.uint64)
    schema = StructType(
        [StructField("path", StringType()), StructField("i", IntegerType()), StructField("m", LongType())]
    )

    def partial_minima(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf["sh"].to_numpy().astype(np.int64).view(np.uint64)
            with np.errstate(over="ignore"):
                h = x[:, None] * a[None, :] + b[None, :]
                h ^= h >> np.uint64(31)
                h *= np.uint64(0x9E3779B97F4A7C15)
                h ^= h >> np.uint64(29)
            frame = pd.DataFrame(h.view(np.int64))
            frame["path"] = pdf["path"].to_numpy()
            mins = frame.groupby("path", sort=False).min()
            long = mins.stack().reset_index()
            long.columns = ["path", "i", "m"]
            yield long.astype({"i": "int32", "m": "int64"})

    return sh.mapInPandas(partial_minima, schema).groupBy("path", "i").agg(F.min("m").alias("m"))


def near_duplicate_pairs(
    sh: DataFrame, num_hashes: int = 256, rows_per_band: int = 8, min_similarity: float = 0.7
) -> DataFrame:
    """Pairs of files (path_a < path_b) whose estimated Jaccard similarity reaches ``min_similarity``.

    Files with identical signatures (copies, above all) are first collapsed
    to one representative, so a large group of copies does not land in the
    same bucket of every band.  Candidates are representatives sharing all
    ``rows_per_band`` values of some band; they are scored on their full
    signatures.  The answer is then expanded to member files: every pair
    inside a group of identical signatures (similarity 1.0) and every member
    pair of two similar groups.  Those pairs are the answer itself, each
    produced once.
    """
    # The signatures feed several branches below; checkpoint them so the
    # hashing runs once.
    checkpoint_root(sh.sparkSession)
    sig = minhash_signatures(sh, num_hashes).checkpoint(eager=True)
    whole = sig.groupBy("path").agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "m")))).alias("_sig"))
    reps = whole.groupBy("_sig").agg(F.min("path").alias("rep"))
    members = whole.join(reps, "_sig").select("path", "rep")
    rep_sig = sig.join(reps.select(F.col("rep").alias("path")), "path")

    bands = (
        rep_sig.withColumn("_band", (F.col("i") / rows_per_band).cast("int"))
        .groupBy("path", "_band")
        .agg(F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "m")))).alias("_bucket"))
    )
    a = bands.select(F.col("path").alias("rep_a"), "_band", "_bucket")
    b = bands.select(F.col("path").alias("rep_b"), "_band", "_bucket")
    cand = a.join(b, ["_band", "_bucket"]).filter(F.col("rep_a") < F.col("rep_b")).select("rep_a", "rep_b").distinct()
    sa = rep_sig.select(F.col("path").alias("rep_a"), "i", F.col("m").alias("ma"))
    sb = rep_sig.select(F.col("path").alias("rep_b"), "i", F.col("m").alias("mb"))
    scored = (
        cand.join(sa, "rep_a")
        .join(sb, ["rep_b", "i"])
        .groupBy("rep_a", "rep_b")
        .agg((F.count_if(F.col("ma") == F.col("mb")) / F.lit(num_hashes)).alias("est_similarity"))
        .filter(F.col("est_similarity") >= min_similarity)
    )
    ma = members.select(F.col("path").alias("pa"), F.col("rep").alias("rep_a"))
    mb = members.select(F.col("path").alias("pb"), F.col("rep").alias("rep_b"))
    across = scored.join(ma, "rep_a").join(mb, "rep_b").select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "est_similarity"
    )
    inside = (
        members.select(F.col("path").alias("path_a"), "rep")
        .join(members.select(F.col("path").alias("path_b"), "rep"), "rep")
        .filter(F.col("path_a") < F.col("path_b"))
        .select("path_a", "path_b", F.lit(1.0).alias("est_similarity"))
    )
    return across.unionByName(inside)


def line_links(lines: DataFrame, min_length: int = 40) -> DataFrame:
    """Edges (node, path) between files that share a trimmed line of at least ``min_length`` code points.

    Most lines stand in one file only.  A 64-bit hash per line and file is
    enough to leave those out; the others are told apart by SHA-256.  A line's
    node is the smallest path that has it, so files sharing many lines are
    linked once.
    """
    trimmed = trim_spaces("line")
    long = lines.filter(F.char_length(trimmed) >= min_length)
    coded = long.select(F.xxhash64(trimmed).alias("_code"), "path")
    several = coded.distinct().groupBy("_code").agg(F.count(F.lit(1)).alias("_files")).filter(F.col("_files") > 1)
    hashed = long.select(F.xxhash64(trimmed).alias("_code"), F.unhex(F.sha2(trimmed, 256)).alias("_line"), "path")
    shared = hashed.join(several.select("_code"), "_code", "left_semi").select("_line", "path").distinct()
    first = shared.groupBy("_line").agg(F.min("path").alias("node"))
    return shared.join(first, "_line").select("node", "path").distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """Connected components of the bipartite (node, path) graph: path, group_path, files.

    Each path starts with itself as label.  A round gives every node the
    smallest label of its paths and every path the smallest label of its
    nodes, then lets every path jump to its label's label (pointer jumping),
    which halves long chains each round.  Rounds repeat until no label
    changes; each round is checkpointed so lineage stays short.  Labels are
    paths of the same component and only ever decrease, so they end at the
    component's smallest path.  Only paths with at least one edge appear.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("path").distinct().select("path", F.col("path").alias("label"))
    labels = labels.checkpoint(eager=True)
    while True:
        node_label = edges.join(labels, "path").groupBy("node").agg(F.min("label").alias("nl"))
        proposed = edges.join(node_label, "node").groupBy("path").agg(F.min("nl").alias("pl"))
        spread = labels.join(proposed, "path", "left").select(
            "path", F.least("label", F.coalesce("pl", "label")).alias("label")
        )
        hop = spread.select(F.col("path").alias("label"), F.col("label").alias("hop"))
        jumped = (
            spread.join(hop, "label", "left")
            .select("path", F.least("label", F.coalesce("hop", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "path").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if not changed:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("files"))
    return (
        labels.join(sizes, "label")
        .filter(F.col("files") >= 2)
        .select("path", F.col("label").alias("group_path"), "files")
    )
