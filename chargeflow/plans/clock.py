"""Event-time conversions of the battery readings: timestamps and time text.

Each job is a projection; the session time zone never changes an instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.time import (iso_zoned_text, ms_to_timestamp, unix_time_text,
                                       zone_wall_text)
from chargeflow.sources import tables

SHANGHAI = "Asia/Shanghai"


def reading_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's epoch-ms event time as a millisecond-precise timestamp."""
    return tables.bms(spark, data_dir).select(
        "ingestSeq", "uptTime", ms_to_timestamp("uptTime").alias("uptTs"))


def shanghai_zoned_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's event time as ISO zoned text in the Asia/Shanghai zone."""
    return tables.bms(spark, data_dir).select(
        "ingestSeq", "uptTime", iso_zoned_text("uptTime", SHANGHAI).alias("zoned"))


def unix_time_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's event time as 'yyyy-MM-dd HH:mm:ss' UTC text, whole seconds."""
    return tables.bms(spark, data_dir).select(
        "ingestSeq", "uptTime", unix_time_text("uptTime").alias("timeText"))


UNIX_TIME_TEXT_JOB_SQL = """
SELECT ingestSeq, uptTime,
       strftime(make_timestamp((uptTime - ((uptTime % 1000) + 1000) % 1000) * 1000),
                '%Y-%m-%d %H:%M:%S') AS timeText
FROM bms_readings
"""


def uptime_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firmware time text compared with the event time read as Shanghai wall time."""
    readings = tables.bms(spark, data_dir).where(F.col("uptTimeStr").isNotNull())
    expected = zone_wall_text("uptTime", SHANGHAI, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return readings.select("ingestSeq", "uptTime", "uptTimeStr", expected.alias("expected"),
                           (F.col("uptTimeStr") == expected).alias("matches"))


UPTIME_TEXT_CHECK_SQL = """
SELECT ingestSeq, uptTime, uptTimeStr,
       strftime(make_timestamp((uptTime - ((uptTime % 1000) + 1000) % 1000) * 1000
                               + 28800000000), '%Y-%m-%dT%H:%M:%SZ') AS expected,
       uptTimeStr = strftime(make_timestamp((uptTime - ((uptTime % 1000) + 1000) % 1000) * 1000
                               + 28800000000), '%Y-%m-%dT%H:%M:%SZ') AS matches
FROM bms_readings WHERE uptTimeStr IS NOT NULL
"""
