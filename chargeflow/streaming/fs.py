"""Small metadata files and listings through the Hadoop file system of a path.

Stream jobs keep a few numbers per micro-batch (the watermark carried to the
next batch) and list their own batch folders.  These are driver-side metadata
operations on the shared folder, not data: no Spark job is started for them.
Sessions without a JVM gateway (Spark Connect) fall back to the local file
system, which serves local paths only.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def _gateway(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        return None


def _local(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        raise RuntimeError(f"{path} needs the Hadoop file system of a classic session")
    return parsed.path if parsed.scheme else path


def _fs(spark: SparkSession, path: str):
    sc = _gateway(spark)
    if sc is None:
        return None, None
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(sc._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str, mtime_ms: int | None = None) -> None:
    """Write (or replace) a small text file; optionally set its modification time."""
    hpath, fs = _fs(spark, path)
    if fs is None:
        local = _local(path)
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "w", encoding="utf-8") as f:
            f.write(text)
        if mtime_ms is not None:
            os.utime(local, ns=(mtime_ms * 1_000_000, mtime_ms * 1_000_000))
        return
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if mtime_ms is not None:
        fs.setTimes(hpath, mtime_ms, -1)


def set_mtime(spark: SparkSession, path: str, mtime_ms: int) -> None:
    """Set the modification time of one file."""
    hpath, fs = _fs(spark, path)
    if fs is None:
        os.utime(_local(path), ns=(mtime_ms * 1_000_000, mtime_ms * 1_000_000))
        return
    fs.setTimes(hpath, mtime_ms, -1)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    hpath, fs = _fs(spark, path)
    if fs is None:
        local = _local(path)
        if not os.path.exists(local):
            return None
        with open(local, encoding="utf-8") as f:
            return f.readline().rstrip("\n")
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return "" if line is None else line
    finally:
        stream.close()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    hpath, fs = _fs(spark, folder)
    if fs is None:
        local = _local(folder)
        return sorted(os.listdir(local)) if os.path.isdir(local) else []
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Numeric ids of the ``batch=<id>`` entries of ``folder``, ascending."""
    ids = []
    for name in child_names(spark, folder):
        if name.startswith("batch=") and name[6:].isdigit():
            ids.append(int(name[6:]))
    return sorted(ids)
