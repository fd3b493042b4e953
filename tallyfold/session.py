"""Session-level helpers: shared scratch folders and Hadoop file-system calls.

Intermediate tables and checkpoints go under the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster must be shared storage
(HDFS, object store).  A local session without that setting gets a fresh
temporary folder, which is only ever done for local masters.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a private one only for local masters."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="tallyfold-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/work/{label}-{uuid.uuid4().hex[:12]}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (for example ``file:/data/x``), as file scans report it."""
    uri = _fs(spark, path).makeQualified(_jvm_path(spark, path)).toUri()
    authority = uri.getRawAuthority()
    # File scans print a URI without an empty authority ("file:/x", not "file:///x").
    if authority:
        text = f"{uri.getScheme()}://{authority}{uri.getRawPath()}"
    else:
        text = f"{uri.getScheme()}:{uri.getRawPath()}"
    return text.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Files and folders below ``path`` that Spark's readers pass over because of their names.

    These are names with a leading '.' or '_'; the empty marker of a finished
    write is no data and left out.
    """
    fs, level, found = _fs(spark, path), path.rstrip("/"), []
    while True:
        for status in fs.globStatus(_jvm_path(spark, f"{level}/[._]*")) or []:
            name = str(status.getPath().getName())
            if name != "_SUCCESS" and not (name.startswith("_") and "=" in name):
                found.append(str(status.getPath().toString()))
        level += "/*"
        # Only folders have anything below them, so the walk ends after the deepest one.
        if not fs.globStatus(_jvm_path(spark, level)):
            return found


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``; ``dst`` must not exist.  Atomic on HDFS."""
    fs = _fs(spark, src)
    parent = _jvm_path(spark, dst).getParent()
    if parent is not None:
        fs.mkdirs(parent)
    if not fs.rename(_jvm_path(spark, src), _jvm_path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _records(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, location) of every complete record of ``path``, oldest first."""
    found = _fs(spark, path).globStatus(_jvm_path(spark, f"{path}.v*"))
    names = [str(f.getPath().toString()) for f in found or []]
    return sorted((int(n.rsplit(".v", 1)[1]), n) for n in names if n.rsplit(".v", 1)[1].isdigit())


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new version of a small UTF-8 text (a state record).

    Each version is a file of its own, ``path.v<number>``, which appears
    complete by a rename; earlier ones stay, so a stop at any point leaves the
    last complete version to be read.
    """
    fs = _fs(spark, path)
    tmp = _jvm_path(spark, f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    earlier = _records(spark, path)
    number = earlier[-1][0] + 1 if earlier else 1
    if not fs.rename(tmp, _jvm_path(spark, f"{path}.v{number:012d}")):
        raise OSError(f"could not publish {path}")


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The last complete version of a small UTF-8 text, or None when there is none."""
    versions = _records(spark, path)
    if not versions:
        return None
    jvm = spark.sparkContext._jvm
    stream = _fs(spark, path).open(_jvm_path(spark, versions[-1][1]))
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
