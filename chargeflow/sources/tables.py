"""Declared schemas of the telemetry tables and a reader that enforces them.

Schemas are fixed and declared, never inferred: a reader passes the schema to
the parquet scan, so only the named columns are decoded and no footer is read
to guess types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BMS_SCHEMA = ("ingestSeq BIGINT, arrivalMs BIGINT, id STRING, billId STRING, uptTime BIGINT, "
              "uptTimeStr STRING, soc DOUBLE, tMax DOUBLE, tMaxCode STRING, kwhMeter DOUBLE")
METER_SCHEMA = ("ingestSeq BIGINT, arrivalMs BIGINT, id STRING, billId STRING, uptTime BIGINT, "
                "kwhMeter DOUBLE")
PILE_SCHEMA = ("ingestSeq BIGINT, arrivalMs BIGINT, id STRING, billId STRING, uptTime BIGINT, "
               "directPower DOUBLE, directCurrent DOUBLE, directVoltage DOUBLE")
MESSAGE_SCHEMA = "msgOffset BIGINT, topic STRING, msgKey STRING, value STRING, publishMs BIGINT"
KV_SCHEMA = "writeSeq BIGINT, writtenMs BIGINT, key STRING, value STRING"
TOPIC_SCHEMA_SCHEMA = "topic STRING, schemaDoc STRING"
EVENTS_SCHEMA = ("event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
                 "value DOUBLE, props STRING")

SCHEMAS = {
    "bms_readings": BMS_SCHEMA,
    "meter_readings": METER_SCHEMA,
    "pile_readings": PILE_SCHEMA,
    "charge_messages": MESSAGE_SCHEMA,
    "kv_writes": KV_SCHEMA,
    "topic_schemas": TOPIC_SCHEMA_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def bms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bms_readings")


def meter(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_readings")


def pile(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pile_readings")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charge_messages")


def kv_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_writes")


def topic_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_schemas")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")
