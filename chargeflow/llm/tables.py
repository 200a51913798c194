"""Shared table helpers of the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.session import run_folder

SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A new path in the session's shared folder."""
    return f"{run_folder(spark, 'text')}/{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor costs a re-read and not a recomputation.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text"):
    """Tells rows with the same document id but different texts apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python in batches of at most ``BATCH_BYTES``."""
    bound = spark.conf.get(_BATCH_BYTES).rstrip("b")
    if not bound.isdigit() or not 0 < int(bound) <= BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES, str(BATCH_BYTES))


def text_function(returns: str):
    """Decorator for an Arrow function over whole texts (``F.arrow_udf``).

    Texts differ in length, so the session hands them over in batches of bounded
    bytes; a smaller bound set before stays.
    """
    bound_batches(SparkSession.active())
    return F.arrow_udf(returns)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of whole texts of about ``most`` bytes each.

    Nulls become empty texts.  A text longer than ``most`` is a slice of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a slice as one array, and where each text starts (plus the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
