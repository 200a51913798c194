"""Watermarks, lateness and window close policies over the battery readings.

Arrival order is ascending ``(arrivalMs, ingestSeq)``; a reading's watermark is
the greatest ``uptTime`` among strictly earlier arrivals over all chargers,
minus the delay.  The functions here are the batch definitions of what the
streaming jobs in ``chargeflow.plans.jobs`` emit; they compute the same
results from the whole table at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.time import DAY_MS, MINUTE_MS, window_start
from chargeflow.operators.delta import window_delta
from chargeflow.operators.panes import accepted_rows, classify, lateness_panes, tick_panes
from chargeflow.operators.watermark import DROPPED, LATE, ON_TIME
from chargeflow.plans.device import device_metrics
from chargeflow.sources import tables

ARRIVAL = ["arrivalMs", "ingestSeq"]
LATENESS_MS = 300_000
TRIGGER_DELAY_MS = 120_000
TICK_MS = 1_000

WATERMARK_CTE = """
WITH p AS (SELECT arrivalMs, ingestSeq, max(uptTime) AS m FROM bms_readings GROUP BY 1, 2),
w AS (SELECT arrivalMs, ingestSeq, max(m) OVER (ORDER BY arrivalMs, ingestSeq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wmk FROM p),
c AS (SELECT b.*, w.wmk - {delay} AS wm, b.uptTime - b.uptTime % 60000 AS s,
             b.uptTime - b.uptTime % 60000 + 60000 AS e
      FROM bms_readings b JOIN w USING (arrivalMs, ingestSeq))
"""


def classified_readings(spark: SparkSession, data_dir: str, delay_ms: int = 0,
                        lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Battery readings with window bounds, watermark and lateness class."""
    return classify(tables.bms(spark, data_dir), "uptTime", MINUTE_MS, ARRIVAL,
                    delay_ms=delay_ms, lateness_ms=lateness_ms)


def bms_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark every battery reading sees on arrival (zero delay)."""
    return classified_readings(spark, data_dir).select(
        "ingestSeq", "arrivalMs", "id", "uptTime", "watermarkMs")


BMS_WATERMARK_TRACE_SQL = WATERMARK_CTE.format(delay=0) + """
SELECT ingestSeq, arrivalMs, id, uptTime, wm AS watermarkMs FROM c
"""


def bms_lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading classified on time, late or dropped (60 s windows, 300 s lateness)."""
    return classified_readings(spark, data_dir).select(
        "ingestSeq", "id", "uptTime", "uptTimeEnd", "watermarkMs", "lateness")


LATENESS_CASE = """CASE WHEN wm IS NULL OR wm < e - 1 THEN 'on_time'
     WHEN wm < e - 1 + {lateness} THEN 'late' ELSE 'dropped' END"""

BMS_LATENESS_CLASSES_SQL = WATERMARK_CTE.format(delay=0) + f"""
SELECT ingestSeq, id, uptTime, e AS uptTimeEnd, wm AS watermarkMs,
       {LATENESS_CASE.format(lateness=300000)} AS lateness
FROM c
"""


def late_arrival_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per charger and UTC event day, readings on time, late and dropped."""
    c = classified_readings(spark, data_dir).withColumn(
        "dayStart", window_start("uptTime", DAY_MS))
    cls = F.col("lateness")
    return c.groupBy("id", "dayStart").agg(
        F.count(F.when(cls == ON_TIME, 1)).alias("onTimeRows"),
        F.count(F.when(cls == LATE, 1)).alias("lateRows"),
        F.count(F.when(cls == DROPPED, 1)).alias("droppedRows"))


LATE_ARRIVAL_DAILY_REPORT_SQL = WATERMARK_CTE.format(delay=0) + f"""
, k AS (SELECT id, uptTime - uptTime % 86400000 AS dayStart,
               {LATENESS_CASE.format(lateness=300000)} AS cls FROM c)
SELECT id, dayStart, count(*) FILTER (WHERE cls = 'on_time') AS onTimeRows,
       count(*) FILTER (WHERE cls = 'late') AS lateRows,
       count(*) FILTER (WHERE cls = 'dropped') AS droppedRows
FROM k GROUP BY 1, 2
"""


def window_max_soc(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("id", "uptTimeStart", "uptTimeEnd").agg(F.max("soc").alias("maxSoc"))


def device_minute_final_after_lateness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final charger minute maxima over readings accepted under 300 s lateness."""
    return window_max_soc(accepted_rows(classified_readings(spark, data_dir)))


ACCEPTED_MAX_SOC_SQL = WATERMARK_CTE + """
SELECT id, s AS uptTimeStart, e AS uptTimeEnd, max(soc) AS maxSoc
FROM c WHERE wm IS NULL OR wm < e - 1 + {lateness} GROUP BY 1, 2, 3
"""
DEVICE_MINUTE_FINAL_AFTER_LATENESS_TABLE_SQL = ACCEPTED_MAX_SOC_SQL.format(delay=0,
                                                                           lateness=300000)


def device_minute_max_soc_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger minute maxima over readings that arrived before their window closed
    (zero delay, no lateness): what a watermarked append-mode job emits."""
    return window_max_soc(accepted_rows(classified_readings(spark, data_dir, lateness_ms=0)))


DEVICE_MINUTE_MAX_SOC_ON_TIME_SQL = ACCEPTED_MAX_SOC_SQL.format(delay=0, lateness=0)


def device_minute_fire_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire-and-purge close policy: one maximum per charger minute, 120 s delay."""
    return window_max_soc(accepted_rows(
        classified_readings(spark, data_dir, delay_ms=TRIGGER_DELAY_MS, lateness_ms=0)))


DEVICE_MINUTE_FIRE_PURGE_SQL = ACCEPTED_MAX_SOC_SQL.format(delay=120000, lateness=0)


def device_minute_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent close policy: only the cleanup record of each charger minute, 120 s delay."""
    acc = accepted_rows(classified_readings(spark, data_dir, delay_ms=TRIGGER_DELAY_MS,
                                            lateness_ms=0))
    return acc.select("id", "uptTimeStart", "uptTimeEnd").distinct()


DEVICE_MINUTE_EXPIRY_SQL = WATERMARK_CTE.format(delay=120000) + """
SELECT DISTINCT id, s AS uptTimeStart, e AS uptTimeEnd FROM c WHERE wm IS NULL OR wm < e - 1
"""


def device_minute_early_firing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early panes at each 1 s watermark tick that brought rows, plus the final pane
    (120 s delay, no lateness)."""
    acc = accepted_rows(classified_readings(spark, data_dir, delay_ms=TRIGGER_DELAY_MS,
                                            lateness_ms=0))
    return tick_panes(acc, ["id"], "soc", "maxSoc", TICK_MS)


DEVICE_MINUTE_EARLY_FIRING_SQL = WATERMARK_CTE.format(delay=120000) + """
, k AS (SELECT id, s, e, soc,
               CASE WHEN wm IS NULL THEN s
                    ELSE least(e, greatest(s, wm - ((wm % 1000) + 1000) % 1000 + 1000)) END AS tick
        FROM c WHERE wm IS NULL OR wm < e - 1),
t AS (SELECT id, s, e, tick, max(soc) AS m FROM k GROUP BY 1, 2, 3, 4
      UNION ALL SELECT DISTINCT id, s, e, e, NULL FROM k),
g AS (SELECT id, s, e, tick, max(m) AS m FROM t GROUP BY 1, 2, 3, 4)
SELECT id, s AS uptTimeStart, e AS uptTimeEnd, tick AS tickMs,
       max(m) OVER (PARTITION BY id, s ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS maxSoc
FROM g
"""


def device_minute_lateness_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One on-time pane and one revised pane per late reading, per charger minute."""
    return lateness_panes(classified_readings(spark, data_dir), ["id"], "soc", "maxSoc",
                          ARRIVAL)


DEVICE_MINUTE_LATENESS_PANES_SQL = WATERMARK_CTE.format(delay=0) + f"""
, k AS (SELECT *, {LATENESS_CASE.format(lateness=300000)} AS cls FROM c),
o AS (SELECT id, s, e, max(soc) AS m FROM k WHERE cls = 'on_time' GROUP BY 1, 2, 3),
l AS (SELECT id, s, e, row_number() OVER (PARTITION BY id, s ORDER BY arrivalMs, ingestSeq) AS n,
             max(soc) OVER (PARTITION BY id, s ORDER BY arrivalMs, ingestSeq
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
      FROM k WHERE cls = 'late')
SELECT id, s AS uptTimeStart, e AS uptTimeEnd, 1 AS paneSeq, 'on_time' AS pane, m AS maxSoc FROM o
UNION ALL
SELECT l.id, l.s, l.e, (l.n + CASE WHEN o.id IS NULL THEN 0 ELSE 1 END)::INT, 'late',
       CASE WHEN l.m IS NULL THEN o.m WHEN o.m IS NULL THEN l.m ELSE greatest(l.m, o.m) END
FROM l LEFT JOIN o ON l.id = o.id AND l.s = o.s
"""


def device_minute_delta_late_repair_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final charger minute meter deltas over readings accepted under 300 s lateness."""
    acc = accepted_rows(classified_readings(spark, data_dir))
    agg = acc.groupBy("id", "uptTimeStart", "uptTimeEnd").agg(
        F.max("kwhMeter").alias("maxKwhMeter"))
    return window_delta(agg, ["id"], "uptTimeStart", "maxKwhMeter", "minuteKwh")


DEVICE_MINUTE_DELTA_LATE_REPAIR_TABLE_SQL = WATERMARK_CTE.format(delay=0) + """
, a AS (SELECT id, s, e, max(kwhMeter) AS k FROM c WHERE wm IS NULL OR wm < e - 1 + 300000
        GROUP BY 1, 2, 3)
SELECT id, s AS uptTimeStart, e AS uptTimeEnd, k AS maxKwhMeter,
       k - last_value(k IGNORE NULLS) OVER (PARTITION BY id ORDER BY s
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS minuteKwh
FROM a
"""


def device_minute_metrics_after_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final 8-field charger minute metric over readings accepted under 300 s lateness."""
    acc = accepted_rows(classified_readings(spark, data_dir))
    return device_metrics(acc.drop("uptTimeStart", "uptTimeEnd"))


DEVICE_MINUTE_METRICS_AFTER_LATENESS_SQL = WATERMARK_CTE.format(delay=0) + """
, r AS (SELECT *, row_number() OVER (PARTITION BY id, s
        ORDER BY tMax DESC NULLS LAST, uptTime, arrivalMs, ingestSeq) AS rn
        FROM c WHERE wm IS NULL OR wm < e - 1 + 300000),
a AS (SELECT id, s, max(soc) AS maxSoc, max(tMax) AS maxT,
             max(CASE WHEN rn = 1 AND tMax IS NOT NULL THEN tMaxCode END) AS maxTCode,
             max(kwhMeter) AS maxKwhMeter FROM r GROUP BY id, s)
SELECT id, s AS uptTimeStart, s + 60000 AS uptTimeEnd, maxSoc, maxT, maxTCode, maxKwhMeter,
       maxKwhMeter - last_value(maxKwhMeter IGNORE NULLS) OVER (PARTITION BY id ORDER BY s
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS minuteKwh
FROM a
"""


def device_minute_backfill_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger minutes whose streamed maxima lack readings that came after the 300 s lateness.

    Each is listed with its streamed and its full value, so replacing the first by the second
    gives the full batch result.
    """
    counted = F.col("lateness") != DROPPED
    measures = {"soc": "MaxSoc", "tMax": "MaxT", "kwhMeter": "MaxKwhMeter"}
    aggs = [agg for value, name in measures.items() for agg in (
        F.max(F.when(counted, F.col(value))).alias(f"streamed{name}"),
        F.max(value).alias(f"batch{name}"))]
    minutes = classified_readings(spark, data_dir).groupBy("id", "uptTimeStart", "uptTimeEnd").agg(
        *aggs, F.count_if(~counted).alias("droppedRows"), F.count_if(counted).alias("_counted"))
    wrong = F.col("_counted") == 0
    for name in measures.values():
        wrong = wrong | ~F.col(f"streamed{name}").eqNullSafe(F.col(f"batch{name}"))
    return minutes.where(wrong).drop("_counted")


DEVICE_MINUTE_BACKFILL_LIST_SQL = WATERMARK_CTE.format(delay=0) + """
, k AS (SELECT *, wm IS NULL OR wm < e - 1 + 300000 AS counted FROM c),
g AS (SELECT id, s AS uptTimeStart, e AS uptTimeEnd,
             max(soc) FILTER (WHERE counted) AS streamedMaxSoc, max(soc) AS batchMaxSoc,
             max(tMax) FILTER (WHERE counted) AS streamedMaxT, max(tMax) AS batchMaxT,
             max(kwhMeter) FILTER (WHERE counted) AS streamedMaxKwhMeter,
             max(kwhMeter) AS batchMaxKwhMeter,
             count(*) FILTER (WHERE NOT counted) AS droppedRows, bool_or(counted) AS streamed
      FROM k GROUP BY 1, 2, 3)
SELECT * EXCLUDE (streamed) FROM g
WHERE NOT streamed OR streamedMaxSoc IS DISTINCT FROM batchMaxSoc
   OR streamedMaxT IS DISTINCT FROM batchMaxT
   OR streamedMaxKwhMeter IS DISTINCT FROM batchMaxKwhMeter
"""
