"""Checking uploaded files before their words are counted.

A damaged archive ends a whole counting job, and a compressed file without its
extension is counted as noise.  Both are found here file by file, so that one
bad upload says nothing about the others.
"""

from __future__ import annotations

import codecs
import zlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from tallyfold.session import checkpoint_root

REPORT_SCHEMA = "path STRING, status STRING, bytes BIGINT, lines BIGINT"
#: Compressed bytes unpacked at a time; they can grow about a thousandfold.
STEP = 1 << 15


def unpacked(data: bytes) -> Iterator[bytes]:
    """The contents of one or more gzip members, in pieces.

    Raises ``zlib.error`` if anything is missing, wrong or left over.
    """
    left, at = memoryview(data), 0
    while at < len(left) or not data:
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            piece = left[at:at + STEP]
            if not piece:
                raise zlib.error("the last member is incomplete")
            yield member.decompress(piece)
            at += len(piece) - len(member.unused_data)


def measure(pieces: Iterable[bytes]) -> tuple[int, int, bool]:
    """Bytes, lines and whether all is valid UTF-8.

    LF, CR and CRLF end a line, a last line needs no terminator, and a
    byte-order mark alone is no line.
    """
    size = lines = 0
    head = last = b""
    decoder, valid = codecs.getincrementaldecoder("utf-8")(), True
    for piece in filter(None, pieces):
        lines += piece.count(b"\n") + piece.count(b"\r") - piece.count(b"\r\n") - (last == b"\r" and piece[:1] == b"\n")
        head, last, size = (head + piece[:3])[:3], piece[-1:], size + len(piece)
        try:
            valid and decoder.decode(piece)
        except UnicodeDecodeError:
            valid = False
    try:
        valid and decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        valid = False
    unfinished = size > (3 if head == codecs.BOM_UTF8 else 0) and last not in (b"\n", b"\r")
    return size, lines + unfinished, valid


def check_file(path: str, content: bytes) -> tuple[str, int | None, int | None]:
    """status, bytes and lines of one file; see :func:`check_uploads`."""
    packed = path.endswith(".gz")
    try:
        size, lines, valid = measure(unpacked(content) if packed else [content])
    except zlib.error:
        return "damaged", None, None
    if not packed and content.startswith(b"\x1f\x8b"):
        return "compressed", size, lines
    return ("ok" if valid else "invalid_text"), size, lines


def check_uploads(files: DataFrame, report: str) -> DataFrame:
    """One row per file (path, content), as ``spark.read.format("binaryFile")`` gives them: path, status, bytes, lines.

    status is 'damaged' for a path ending in '.gz' that isn't whole gzip data,
    'compressed' for gzip data under another name, 'invalid_text' for bytes
    that aren't UTF-8 after unpacking, else 'ok'.  bytes and lines are those
    of the unpacked file, null if damaged.  A null content counts as an empty
    file (``binaryFile`` itself leaves out files without a byte).  Rows of all
    files that aren't ok are written to the new folder ``report``; the files
    themselves are only read.
    """

    def check(batches):
        import pyarrow as pa

        for batch in batches:
            for path, content in zip(*batch.columns):
                name = path.as_py()
                found = (name, *check_file(name or "", content.as_py() or b""))
                yield pa.record_batch(
                    [pa.array([v], t) for v, t in zip(found, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["path", "status", "bytes", "lines"],
                )

    checkpoint_root(files.sparkSession)
    checked = files.select("path", "content").mapInArrow(check, REPORT_SCHEMA).distinct().checkpoint(eager=True)
    checked.filter("status != 'ok'").write.parquet(report)
    return checked
