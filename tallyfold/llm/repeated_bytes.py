"""Long byte strings that occur more than once, removed from every text that has them.

A string of 200 bytes repeats if its suffix has a neighbour in the sorted
suffixes that agrees for 200 bytes.  All suffixes of a collection are too many
to sort, so the work follows the construction of suffix arrays in blocks with
a difference cover:

* Positions whose remainder modulo 133 is in the cover are ranked first.  Any
  two positions reach cover positions by the same step of at most 132 bytes,
  so two equal strings of 200 bytes share a cover string of 68 bytes.
* Only suffixes that reach a repeated cover string can tie for long.  They are
  dealt into buckets, and a few buckets at a time are sorted on their own.

Strings are ordered and compared by 64-bit rolling hashes, not byte by byte.
Buckets answer with one bit per key, in the order in which a block of texts
sent them, so neither positions nor texts travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import read_table
from tallyfold.llm.storage import Saved, without_old_shuffles

#: A perfect difference set: every remainder modulo 133 is a difference of two of these.
PERIOD = 133
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
#: Bytes of text in a block and for each bucket, and steps in which the buckets are sorted.
BLOCK_BYTES, BUCKET_BYTES, STEPS = 1_000_000, 16_000_000, 4


def rolling_hashes(data, length: int):
    """Hash of the ``length`` bytes from each position of a byte array on."""
    import numpy as np

    from tallyfold.llm.word_hashes import mixed

    n, window = len(data) - length + 1, 1 << 18
    if n <= 0:
        return np.zeros(0, np.uint64)
    values = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    size = min(window, n) + length
    out = np.empty(n, np.uint64)
    with np.errstate(over="ignore"):
        up = np.multiply.accumulate(np.full(size, base, np.uint64))
        down = np.multiply.accumulate(np.full(size, pow(base, -1, 1 << 64), np.uint64))
        for at in range(0, n, window):
            part = values[data[at:at + window + length - 1]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)], dtype=np.uint64)])
            count = min(window, n - at)
            out[at:at + count] = mixed((sums[length:length + count] - sums[:count]) * down[:count])
    return out


def _room(ends, length: int):
    """Marks the positions of a block with ``length`` bytes left in their text."""
    import numpy as np

    marks = np.zeros(int(ends[-1]) + 1, np.int32)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    long = ends - starts >= length
    np.add.at(marks, starts[long], 1)
    np.add.at(marks, ends[long] - length + 1, -1)
    return np.cumsum(marks[:-1]) > 0


def _reached(positions, n: int, before: int):
    """Marks positions of which one in ``positions`` lies at most ``before`` ahead."""
    import numpy as np

    marks = np.zeros(n + 1, np.int32)
    np.add.at(marks, np.maximum(positions - before, 0), 1)
    np.add.at(marks, positions + 1, -1)
    return np.cumsum(marks[:-1]) > 0


class _Keys:
    """Hashes at some positions of a block, as its buckets see them: distinct and sorted."""

    def __init__(self, data, positions, length: int):
        import numpy as np

        hashes = rolling_hashes(data, length)
        self.positions = positions
        self.distinct, self._place, counts = np.unique(hashes[positions], return_inverse=True, return_counts=True)
        self._own = counts > 1

    def repeated(self, answers: list) -> object:
        """Positions whose string occurs again here or, by the buckets' answers, in another block."""
        import numpy as np

        bits = [np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["n"]) for a in sorted(answers or [], key=lambda a: a["bucket"])]
        elsewhere = np.concatenate(bits).astype(bool) if bits else np.zeros(len(self.distinct), bool)
        return self.positions[(elsewhere | self._own)[self._place]]


def _cover_keys(data, ends, length: int):
    import numpy as np

    short = length - PERIOD + 1
    here = np.zeros(PERIOD, bool)
    here[list(COVER)] = True
    return _Keys(data, np.flatnonzero(_room(ends, short) & here[np.arange(len(data)) % PERIOD]), short)


def _suffix_keys(data, ends, length: int, cover_answers):
    import numpy as np

    ranked = _cover_keys(data, ends, length).repeated(cover_answers)
    return _Keys(data, np.flatnonzero(_room(ends, length) & _reached(ranked, len(data), PERIOD - 1)), length)


def text_blocks(documents: DataFrame) -> DataFrame:
    """Texts (doc_id, text) put together as UTF-8 blocks of about a million bytes: ids, ends and data."""

    def gather(batches):
        import pyarrow as pa

        names = ["ids", "ends", "data"]
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        ids, ends, parts, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append((text.as_py() or "").encode("utf-8", "replace"))
                size += len(parts[-1])
                ids.append(doc_id)
                ends.append(size)
                if size >= BLOCK_BYTES:
                    yield pa.record_batch([pa.array([x], k) for x, k in zip((ids, ends, b"".join(parts)), kinds)], names=names)
                    ids, ends, parts, size = [], [], [], 0
        if ids:
            yield pa.record_batch([pa.array([x], k) for x, k in zip((ids, ends, b"".join(parts)), kinds)], names=names)

    blocks = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, "ids ARRAY<BIGINT>, ends ARRAY<BIGINT>, data BINARY")
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _send(blocks: DataFrame, length: int, buckets: int, first: int, last: int, suffixes: bool) -> DataFrame:
    """The keys of buckets ``first`` to ``last - 1``: a row per block and bucket."""

    def send(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row in range(len(batch)):
                data = np.frombuffer(batch.column("data")[row].as_buffer(), np.uint8)
                ends = np.array(batch.column("ends")[row].as_py(), np.int64)
                if suffixes:
                    keys = _suffix_keys(data, ends, length, batch.column("cover")[row].as_py()).distinct
                else:
                    keys = _cover_keys(data, ends, length).distinct
                cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(first, last + 1))
                yield pa.record_batch(
                    [
                        pa.array(np.full(last - first, batch.column("block")[row].as_py())), pa.array(np.arange(first, last), pa.int32()),
                        pa.array([keys[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    ],
                    names=["block", "bucket", "keys"],
                )

    return blocks.mapInArrow(send, "block BIGINT, bucket INT, keys BINARY").filter(F.length("keys") > 0)


def _sort_bucket(table):
    """Sort one bucket's keys; answers each block with a bit per key: does another block have it?"""
    import numpy as np
    import pyarrow as pa

    parts = [np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return pa.table({
        "block": table.column("block"), "bucket": table.column("bucket"), "n": pa.array([len(p) for p in parts], pa.int32()),
        "bits": pa.array([np.packbits(a).tobytes() for a in np.split(again, cuts)], pa.binary()),
    })


def _answers(blocks: DataFrame, length: int, buckets: int, steps: int, suffixes: bool, name: str) -> DataFrame:
    """block and ``name``, the answers of all its buckets; the buckets are sorted in ``steps`` jobs."""
    found = None
    for s in range(steps):
        sent = _send(blocks, length, buckets, buckets * s // steps, buckets * (s + 1) // steps, suffixes)
        part = sent.groupBy("bucket").applyInArrow(_sort_bucket, "block BIGINT, bucket INT, n INT, bits BINARY")
        part = Saved(part, name).table
        found = part if found is None else found.unionByName(part)
    return found.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "bits")).alias(name))


def without_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts anywhere else.

    All occurrences go, in the same text too, and are judged on the texts as
    given.  Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept
    (the remaining bytes) for every row; null texts are empty.
    """
    if length < PERIOD + 32:
        raise ValueError(f"length must be at least {PERIOD + 32}")
    with without_old_shuffles(documents.sparkSession):
        plain = Saved(text_blocks(documents), "text-blocks")
        total = plain.table.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
        buckets = max(STEPS, -(-total // BUCKET_BYTES))
        covered = _answers(plain.table, length, buckets, 1, False, "cover")
        ranked = Saved(plain.table.join(covered, "block", "left"), "ranked-blocks").table
        plain.remove()
        suffixes = _answers(ranked, length, buckets, STEPS, True, "suffixes")

    def remove(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row in range(len(batch)):
                data = np.frombuffer(batch.column("data")[row].as_buffer(), np.uint8)
                ends = np.array(batch.column("ends")[row].as_py(), np.int64)
                keys = _suffix_keys(data, ends, length, batch.column("cover")[row].as_py())
                starts = keys.repeated(batch.column("suffixes")[row].as_py())
                marks = np.zeros(len(data) + 1, np.int32)
                np.add.at(marks, starts, 1)
                np.add.at(marks, starts + length, -1)
                gone = np.cumsum(marks[:-1]) > 0
                cuts = np.concatenate([[0], ends])
                runs = [gone[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
                yield pa.record_batch(
                    [
                        batch.column("ids")[row].values, pa.array(np.diff(cuts)), pa.array([int(r.sum()) for r in runs], pa.int64()),
                        pa.array([int((r[1:] & ~r[:-1]).sum() + r[:1].sum()) for r in runs], pa.int64()),
                        pa.array([data[i:j][~r].tobytes() for i, j, r in zip(cuts[:-1], cuts[1:], runs)], pa.binary()),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return ranked.join(suffixes, "block", "left").mapInArrow(
        remove, "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY"
    )


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated strings of 200 bytes from all documents; the remaining bytes are given by their SHA-256."""
    cleaned = without_repeated_bytes(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
