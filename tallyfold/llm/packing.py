"""Token sequences of power-of-two length that never mix documents.

Each document's ids are cut into pieces of the greatest length, then of the
binary parts of what remains (11 ids with a greatest length of 4: 4, 4, 2, 1).
Every piece is a sequence of its own, so nothing is padded and no sequence
crosses documents; training batches take pieces of one length.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.columns import read_table

#: How byte-level BPE vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder recurses along white space and fails on runs of about a million characters.
LONG_SPACE = 100_000
PIECES = "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT"


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Gives a text's ids by a byte-level BPE ``tokenizers`` JSON file, the same as that library.

    A fast encoder does most texts.  Those that hold an added token, such as an
    end-of-text mark, or a very long run of white space go to ``tokenizers``.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(vocabulary, encoding="utf-8") as f:
        described = json.load(f)
    vocab = described["model"]["vocab"]
    added = [t["content"] for t in described.get("added_tokens") or []]
    byte = _printable_bytes()
    ranks = {bytes(byte[c] for c in piece): i for piece, i in vocab.items()}
    fast = tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = lru_cache(maxsize=1)(lambda: Tokenizer.from_file(vocabulary))
    long_space = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if any(t in text for t in added) or (len(text) >= LONG_SPACE and long_space.search(text)):
            return exact().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, longest first; ``longest`` is one itself."""
    lengths = [longest] * (n // longest)
    rest = n % longest
    return lengths + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(documents: DataFrame, vocabulary: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents (doc_id, text) into power-of-two pieces.

    Each document's ids end with ``end_id``, so a null or empty text is one
    piece of one id.  Returns a row per piece: doc_id, start (ids before it in
    the document), length, ids (little-endian unsigned 32-bit), doc_tokens and
    sequence_id.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches):
        import numpy as np
        import pyarrow as pa

        encode = load_encoder(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                start = 0
                for n in piece_lengths(len(ids), longest):
                    rows.append((doc_id, start, n, ids[start:start + n].tobytes(), len(ids)))
                    start += n
                held += ids.nbytes
                if held > 8_000_000:
                    yield _batch(pa, rows)
                    rows, held = [], 0
            if rows:
                yield _batch(pa, rows)

    pieces = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def _batch(pa, rows):
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64()}
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=list(kinds))


def write_length_buckets(packed: DataFrame, dest: str) -> None:
    """Write the pieces as Parquet with one folder per length, ready for batches of equal length."""
    packed.write.partitionBy("length").parquet(dest)


def packed_pieces(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """All documents in pieces of at most 2048 ids: see :func:`pack_documents`.

    Adds offset, a piece's place in its sequence, which is always 0.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents, path).withColumn("offset", F.lit(0).cast("long"))


def power_of_two_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the folder; ids are given by their CRC-32."""
    return packed_pieces(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
