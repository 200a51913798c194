"""Written tables and topic folders.

A topic folder holds messages as lines of text, one message per line, which is
the file form of a topic: ``value`` is the message and there is no key.  The
same folder can be read back as a batch table or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_topic(values: DataFrame, path: str, value_col: str = "value",
                mode: str = "errorifexists") -> None:
    """Publish every row's ``value_col`` as one keyless message line in topic folder ``path``."""
    values.select(F.col(value_col).alias("value")).write.mode(mode).text(path)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a topic folder as ``msgKey, value``; the file transport has no keys."""
    return spark.read.text(path).select(F.lit(None).cast("string").alias("msgKey"), "value")
