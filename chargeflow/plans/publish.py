"""Producer jobs: encode rows as JSON messages and publish them to a topic folder.

``to_json`` runs in the JVM; ``ignoreNullFields=false`` writes NULL as null
instead of leaving the field out.  Messages carry no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.plans.bill import bill_minute_metrics_table
from chargeflow.session import run_folder
from chargeflow.sources import tables
from chargeflow.sources.files import read_topic, write_topic

JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode_rows(df: DataFrame) -> DataFrame:
    """One JSON object per row, with every column as a field (NULLs as null)."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
                     .alias("value"))


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Publish every row of ``df`` as a keyless JSON message; return the topic read back."""
    write_topic(encode_rows(df), folder)
    return read_topic(df.sparkSession, folder)


def readings_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every battery reading published as one keyless JSON message."""
    folder = f"{run_folder(spark, 'readings_json_publish')}/topic"
    return publish(tables.bms(spark, data_dir), folder)


def bill_metrics_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bill minute metric published as one keyless JSON message."""
    folder = f"{run_folder(spark, 'bill_metrics_json_publish')}/topic"
    return publish(bill_minute_metrics_table(spark, data_dir), folder)
