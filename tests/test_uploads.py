"""Upload checks on made-up files: whole, damaged, misnamed and badly encoded ones."""

from __future__ import annotations

import gzip
import os

from conftest import rows
from tallyfold.plans import folder_jobs
from tallyfold.sources.uploads import check_uploads

BOM = b"\xef\xbb\xbf"
TEXT = "één\r\ntwo\rthree\n\nlast".encode()
PACKED = gzip.compress(TEXT)

# Made-up uploads: content, status, bytes, lines.
UPLOADS = {
    "/plain.txt": (TEXT, "ok", len(TEXT), 5),
    "/empty.txt": (b"", "ok", 0, 0),
    "/mark.txt": (BOM, "ok", 3, 0),
    "/mark_and_line.txt": (BOM + b"\n", "ok", 4, 1),
    "/latin.txt": (b"caf\xe9\n", "invalid_text", 5, 1),
    "/cut.txt": (b"a\n\xc3", "invalid_text", 3, 2),
    "/packed.txt": (PACKED, "compressed", len(PACKED), None),
    "/PACKED.GZ": (PACKED, "compressed", len(PACKED), None),
    "/one.gz": (PACKED, "ok", len(TEXT), 5),
    "/two.gz": (gzip.compress(b"a\r") + gzip.compress(b"\nb"), "ok", 4, 2),
    "/nothing.gz": (gzip.compress(b""), "ok", 0, 0),
    "/large.gz": (gzip.compress(b"line\n" * 3_000_000), "ok", 15_000_000, 3_000_000),
    "/latin.gz": (gzip.compress(b"caf\xe9"), "invalid_text", 4, 1),
    "/zero.gz": (b"", "damaged", None, None),
    "/short.gz": (PACKED[:-3], "damaged", None, None),
    "/sum.gz": (PACKED[:-8] + b"\0\0\0\0" + PACKED[-4:], "damaged", None, None),
    "/rest.gz": (PACKED + b"rest", "damaged", None, None),
    "/padded.gz": (PACKED + b"\0" * 20, "damaged", None, None),
    "/text.gz": (TEXT, "damaged", None, None),
}


def test_each_kind_of_file(spark, scratch):
    files = spark.createDataFrame([(p, bytearray(c[0])) for p, c in UPLOADS.items()] * 2, "path STRING, content BINARY")
    out = {r["path"]: tuple(r)[1:] for r in check_uploads(files, f"{scratch}/report").collect()}
    for path, (_, status, size, lines) in UPLOADS.items():
        assert out[path][:2] == (status, size), path
        assert status == "compressed" or out[path][2] == lines, path
    bad = {r["path"] for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert bad == {p for p, c in UPLOADS.items() if c[1] != "ok"}


def test_empty_table(spark, scratch):
    assert rows(check_uploads(spark.createDataFrame([], "path STRING, content BINARY"), f"{scratch}/report")) == []


def test_whole_folder(spark, sf_small):
    out = folder_jobs.check_upload_folder(spark, sf_small)
    assert out.count() == spark.read.parquet(f"{sf_small}/text_files.parquet").select("path").distinct().count()
