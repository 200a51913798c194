"""Window jobs over the shared ``events`` table read as telemetry.

``ts`` is a ``TIMESTAMP_NTZ``; it becomes whole epoch milliseconds read as UTC,
truncated, so no session time zone is involved.  ``user_id`` plays the device
key; a NULL user is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.json import field, parse_object, read_double
from chargeflow.functions.time import DAY_MS, MINUTE_MS, ntz_to_ms, window_start
from chargeflow.operators.cogroup import side_count, window_cogroup
from chargeflow.operators.watermark import arrival_watermark, lateness_class
from chargeflow.operators.windows import peak_label, window_agg
from chargeflow.sources import tables


def events_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a non-NULL ``ts`` and its epoch milliseconds as ``ms``."""
    ev = tables.events(spark, data_dir).where(F.col("ts").isNotNull())
    return ev.withColumn("ms", ntz_to_ms("ts"))


def events_user_minute_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest value per user per 60 s window, bounds in epoch ms."""
    return window_agg(events_ms(spark, data_dir), ["user_id"], "ms", MINUTE_MS,
                      [F.max("value").alias("maxValue")],
                      start="windowStart", end="windowEnd")


EVENTS_USER_MINUTE_MAX_SQL = """
WITH e AS (SELECT *, epoch_us(ts) // 1000 AS ms FROM events WHERE ts IS NOT NULL)
SELECT user_id, ms - ((ms % 60000) + 60000) % 60000 AS windowStart,
       ms - ((ms % 60000) + 60000) % 60000 + 60000 AS windowEnd, max(value) AS maxValue
FROM e GROUP BY 1, 2, 3
"""


def events_user_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: highest value, peak 'k' from props and the type that reported it."""
    ev = events_ms(spark, data_dir).withColumn(
        "k", read_double(field(parse_object("props"), "k")))
    return window_agg(ev, ["user_id"], "ms", DAY_MS, [
        F.max("value").alias("maxValue"), F.max("k").alias("maxK"),
        peak_label("k", "event_type", ["ms", "event_id"]).alias("maxKType")],
        start="dayStart", end="_dayEnd").drop("_dayEnd")


EVENTS_USER_DAY_METRICS_SQL = """
WITH e AS (SELECT *, epoch_us(ts) // 1000 AS ms,
                  CASE WHEN json_type(try_cast(props AS JSON), '$.k') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                       THEN CAST(json_extract(try_cast(props AS JSON), '$.k') AS DOUBLE) END AS k
           FROM events WHERE ts IS NOT NULL),
r AS (SELECT *, ms - ms % 86400000 AS d, row_number() OVER (PARTITION BY user_id, ms - ms % 86400000
        ORDER BY k DESC NULLS LAST, ms, event_id) AS rn FROM e)
SELECT user_id, d AS dayStart, max(value) AS maxValue, max(k) AS maxK,
       max(CASE WHEN rn = 1 AND k IS NOT NULL THEN event_type END) AS maxKType
FROM r GROUP BY user_id, d
"""


def events_day_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """'view' and 'purchase' events co-grouped by user and UTC day."""
    ev = events_ms(spark, data_dir).select("user_id", "ms", "event_type", "value")
    sides = {"view": ev.where(F.col("event_type") == "view").withColumnRenamed("value", "v"),
             "purchase": ev.where(F.col("event_type") == "purchase")
             .withColumnRenamed("value", "p")}
    return window_cogroup(sides, ["user_id"], "ms", DAY_MS, [
        side_count("view").alias("viewRows"), side_count("purchase").alias("purchaseRows"),
        F.max("v").alias("maxViewValue"), F.max("p").alias("maxPurchaseValue")],
        start="dayStart", end="_dayEnd").drop("_dayEnd")


EVENTS_DAY_COGROUP_SQL = """
WITH e AS (SELECT *, epoch_us(ts) // 1000 AS ms FROM events WHERE ts IS NOT NULL)
SELECT user_id, ms - ms % 86400000 AS dayStart,
       count(*) FILTER (WHERE event_type = 'view') AS viewRows,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchaseRows,
       max(value) FILTER (WHERE event_type = 'view') AS maxViewValue,
       max(value) FILTER (WHERE event_type = 'purchase') AS maxPurchaseValue
FROM e WHERE event_type IN ('view', 'purchase') GROUP BY 1, 2
"""

SYNTHETIC_DELAY_MS = 21_600_000
LATENESS_12H_MS = 43_200_000


def events_lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event classified on time, late or dropped for one-day windows under a
    synthetic arrival order (every tenth event delayed by 6 to 42 hours)."""
    ev = events_ms(spark, data_dir)
    e = F.col("event_id")
    delayed = F.pmod(e, F.lit(10)) == 3
    ev = ev.withColumn("arrivalMs", F.col("ms") + F.when(
        delayed, (F.pmod(e, F.lit(7)) + 1) * SYNTHETIC_DELAY_MS).otherwise(0))
    wm = arrival_watermark(ev, "ms", "arrivalMs", "event_id")
    end = window_start("ms", DAY_MS) + DAY_MS
    return wm.select("event_id", "user_id", "ms", "arrivalMs", "watermarkMs",
                     lateness_class("watermarkMs", end, LATENESS_12H_MS).alias("lateness"))


EVENTS_LATENESS_CLASSES_SQL = """
WITH e AS (SELECT event_id, user_id, epoch_us(ts) // 1000 AS ms FROM events WHERE ts IS NOT NULL),
a AS (SELECT *, ms + CASE WHEN ((event_id % 10) + 10) % 10 = 3
                     THEN (((event_id % 7) + 7) % 7 + 1) * 21600000 ELSE 0 END AS arrivalMs FROM e),
p AS (SELECT arrivalMs, event_id, max(ms) AS m FROM a GROUP BY 1, 2),
w AS (SELECT arrivalMs, event_id, max(m) OVER (ORDER BY arrivalMs, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM p)
SELECT a.event_id, a.user_id, a.ms, a.arrivalMs, w.wm AS watermarkMs,
       CASE WHEN w.wm IS NULL OR w.wm < a.ms - a.ms % 86400000 + 86400000 - 1 THEN 'on_time'
            WHEN w.wm < a.ms - a.ms % 86400000 + 86400000 - 1 + 43200000 THEN 'late'
            ELSE 'dropped' END AS lateness
FROM a JOIN w USING (arrivalMs, event_id)
"""
