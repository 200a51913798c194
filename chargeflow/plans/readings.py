"""Clean-up of the battery readings: landing copies and device redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeflow.operators.dedup import first_arrival
from chargeflow.session import run_folder
from chargeflow.sources import tables
from chargeflow.sources.files import write_table

READING_IDENTITY = ["id", "billId", "uptTime", "uptTimeStr", "soc", "tMax", "tMaxCode",
                    "kwhMeter"]


def dedup_readings(bms: DataFrame) -> DataFrame:
    """One row per distinct reading, from its earliest arrival ``(arrivalMs, ingestSeq)``."""
    return first_arrival(bms, READING_IDENTITY, ["arrivalMs", "ingestSeq"])


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery readings without landing copies or redeliveries, written as a table."""
    out = dedup_readings(tables.bms(spark, data_dir))
    return write_table(out, f"{run_folder(spark, 'reading_dedup')}/readings")


READING_DEDUP_SQL = """
SELECT ingestSeq, arrivalMs, id, billId, uptTime, uptTimeStr, soc, tMax, tMaxCode, kwhMeter FROM (
  SELECT *, row_number() OVER (PARTITION BY id, billId, uptTime, uptTimeStr, soc, tMax, tMaxCode, kwhMeter
                               ORDER BY arrivalMs, ingestSeq) AS rn
  FROM bms_readings) WHERE rn = 1
"""
