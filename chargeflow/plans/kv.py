"""Key-value store state: latest value per key and lookups against it.

Keys are compared exactly (case, spaces and tabs count).  The write log folds
into one row per key by ``writeSeq``; a NULL value is a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.time import MINUTE_MS
from chargeflow.operators.latest import latest_by_key, lookup
from chargeflow.operators.windows import window_agg
from chargeflow.sources import tables


def latest_values(kv: DataFrame) -> DataFrame:
    """Current value of every key: key, value, writeSeq, writtenMs of its last write."""
    return latest_by_key(kv, ["key"], "writeSeq", ["value", "writtenMs"]).select(
        "key", "value", "writeSeq", "writtenMs")


def kv_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every key in the store; deletes show as NULL."""
    return latest_values(tables.kv_writes(spark, data_dir))


KV_LATEST_VALUE_SQL = """
SELECT key, value, writeSeq, writtenMs FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY writeSeq DESC) AS rn FROM kv_writes)
WHERE rn = 1
"""


def device_minute_max_soc_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest state of charge per charger minute with the charger's current status."""
    soc = window_agg(tables.bms(spark, data_dir), ["id"], "uptTime", MINUTE_MS,
                     [F.max("soc").alias("maxSoc")])
    status = latest_values(tables.kv_writes(spark, data_dir)).select(
        "key", F.col("value").alias("status"))
    return lookup(soc, status, F.col("id"), "key", ["status"])


DEVICE_MINUTE_MAX_SOC_WITH_STATUS_SQL = """
WITH a AS (SELECT id, uptTime - uptTime % 60000 AS s, max(soc) AS maxSoc
           FROM bms_readings GROUP BY 1, 2),
kv AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key
        ORDER BY writeSeq DESC) AS rn FROM kv_writes) WHERE rn = 1)
SELECT id, s AS uptTimeStart, s + 60000 AS uptTimeEnd, maxSoc, kv.value AS status
FROM a LEFT JOIN kv ON a.id = kv.key
"""


def reading_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every battery reading with its charger's current status, or NULL."""
    readings = tables.bms(spark, data_dir).select("ingestSeq", "id", "uptTime", "soc")
    status = latest_values(tables.kv_writes(spark, data_dir)).select(
        "key", F.col("value").alias("status"))
    return lookup(readings, status, F.col("id"), "key", ["status"])


READING_STATUS_LOOKUP_SQL = """
WITH kv AS (SELECT key, value FROM (SELECT *, row_number() OVER (PARTITION BY key
        ORDER BY writeSeq DESC) AS rn FROM kv_writes) WHERE rn = 1)
SELECT b.ingestSeq, b.id, b.uptTime, b.soc, kv.value AS status
FROM bms_readings b LEFT JOIN kv ON b.id = kv.key
"""


def bill_state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current settlement state of every bill seen in the battery stream."""
    bills = tables.bms(spark, data_dir).select("billId").distinct()
    state = latest_by_key(tables.kv_writes(spark, data_dir), ["key"], "writeSeq", ["value"],
                          extra_aggs=[F.count(F.lit(1)).alias("stateWrites")])
    joined = lookup(bills, state.select("key", F.col("value").alias("state"), "stateWrites"),
                    F.concat(F.lit("bill:"), F.col("billId"), F.lit(":state")), "key",
                    ["state", "stateWrites"])
    return joined.select("billId", "state",
                         F.coalesce(F.col("stateWrites"), F.lit(0).cast("bigint"))
                         .alias("stateWrites"))


BILL_STATE_LOOKUP_SQL = """
WITH kv AS (SELECT key, count(*) OVER (PARTITION BY key) AS n, value AS v,
                   row_number() OVER (PARTITION BY key ORDER BY writeSeq DESC) AS rn
            FROM kv_writes QUALIFY rn = 1),
b AS (SELECT DISTINCT billId FROM bms_readings)
SELECT b.billId, kv.v AS state, coalesce(kv.n, 0) AS stateWrites
FROM b LEFT JOIN kv ON kv.key = 'bill:' || b.billId || ':state'
"""
