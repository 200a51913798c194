"""Charger (device) minute metrics over the battery, meter and charger readings.

All windows are tumbling, keyed by charger id, with bounds in epoch ms.  Each
job is one ``groupBy(id, window)`` with map-side partial aggregation; the
meter-delta jobs add one window function over the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.functions.time import DAY_MS, MINUTE_MS, window_start
from chargeflow.operators.delta import window_delta
from chargeflow.operators.lists import ordered_list
from chargeflow.operators.windows import first_by, peak_label, window_agg
from chargeflow.sources import tables

ARRIVAL = ["arrivalMs", "ingestSeq"]
PEAK_TIES = ["uptTime", "arrivalMs", "ingestSeq"]


def device_minute_max_soc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest state of charge per charger and 60 s window, over every reading."""
    return window_agg(tables.bms(spark, data_dir), ["id"], "uptTime", MINUTE_MS,
                      [F.max("soc").alias("maxSoc")])


DEVICE_MINUTE_MAX_SOC_SQL = """
SELECT id, uptTime - ((uptTime % 60000) + 60000) % 60000 AS uptTimeStart,
       uptTime - ((uptTime % 60000) + 60000) % 60000 + 60000 AS uptTimeEnd,
       max(soc) AS maxSoc
FROM bms_readings GROUP BY 1, 2, 3
"""


def device_minute_max_soc_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``device_minute_max_soc`` with windows starting 30 s past each minute."""
    return window_agg(tables.bms(spark, data_dir), ["id"], "uptTime", MINUTE_MS,
                      [F.max("soc").alias("maxSoc")], offset_ms=30_000)


DEVICE_MINUTE_MAX_SOC_OFFSET_SQL = """
SELECT id, uptTime - (((uptTime - 30000) % 60000) + 60000) % 60000 AS uptTimeStart,
       uptTime - (((uptTime - 30000) % 60000) + 60000) % 60000 + 60000 AS uptTimeEnd,
       max(soc) AS maxSoc
FROM bms_readings GROUP BY 1, 2, 3
"""


def device_minute_peak_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak battery temperature per charger minute and the sensor code that reported it."""
    return window_agg(tables.bms(spark, data_dir), ["id"], "uptTime", MINUTE_MS,
                      [F.max("tMax").alias("maxT"),
                       peak_label("tMax", "tMaxCode", PEAK_TIES).alias("maxTCode")])


DEVICE_MINUTE_PEAK_TEMPERATURE_SQL = """
WITH w AS (
  SELECT *, uptTime - uptTime % 60000 AS s FROM bms_readings),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id, s
            ORDER BY tMax DESC NULLS LAST, uptTime, arrivalMs, ingestSeq) AS rn
  FROM w)
SELECT id, s AS uptTimeStart, s + 60000 AS uptTimeEnd,
       max(tMax) AS maxT,
       max(CASE WHEN rn = 1 AND tMax IS NOT NULL THEN tMaxCode END) AS maxTCode
FROM r GROUP BY id, s
"""


def device_metrics(bms: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """The 8-field charger window metric over any set of battery rows."""
    agg = window_agg(bms, ["id"], "uptTime", size_ms,
                     [F.max("soc").alias("maxSoc"), F.max("tMax").alias("maxT"),
                      peak_label("tMax", "tMaxCode", PEAK_TIES).alias("maxTCode"),
                      F.max("kwhMeter").alias("maxKwhMeter")])
    return window_delta(agg, ["id"], "uptTimeStart", "maxKwhMeter", "minuteKwh")


def device_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full charger minute metric: state of charge, peak temperature and sensor,
    meter maximum and the energy used since the previous metered minute."""
    return device_metrics(tables.bms(spark, data_dir))


DEVICE_MINUTE_METRICS_SQL = """
WITH w AS (SELECT *, uptTime - uptTime % 60000 AS s FROM bms_readings),
r AS (SELECT *, row_number() OVER (PARTITION BY id, s
        ORDER BY tMax DESC NULLS LAST, uptTime, arrivalMs, ingestSeq) AS rn FROM w),
a AS (SELECT id, s, max(soc) AS maxSoc, max(tMax) AS maxT,
             max(CASE WHEN rn = 1 AND tMax IS NOT NULL THEN tMaxCode END) AS maxTCode,
             max(kwhMeter) AS maxKwhMeter
      FROM r GROUP BY id, s)
SELECT id, s AS uptTimeStart, s + 60000 AS uptTimeEnd, maxSoc, maxT, maxTCode, maxKwhMeter,
       maxKwhMeter - last_value(maxKwhMeter IGNORE NULLS) OVER (PARTITION BY id ORDER BY s
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS minuteKwh
FROM a
"""


def _metered_windows(spark: SparkSession, data_dir: str, size_ms: int,
                     start: str, end: str) -> DataFrame:
    readings = tables.meter(spark, data_dir).where(F.col("kwhMeter").isNotNull())
    return window_agg(readings, ["id"], "uptTime", size_ms,
                      [F.max("kwhMeter").alias("maxKwhMeter")], start=start, end=end)


def device_minute_energy_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per charger minute: meter maximum minus the previous metered minute's."""
    w = _metered_windows(spark, data_dir, MINUTE_MS, "uptTimeStart", "uptTimeEnd")
    return window_delta(w, ["id"], "uptTimeStart", "maxKwhMeter", "minuteKwh")


DEVICE_MINUTE_ENERGY_DELTA_SQL = """
WITH a AS (SELECT id, uptTime - uptTime % 60000 AS s, max(kwhMeter) AS m
           FROM meter_readings WHERE kwhMeter IS NOT NULL GROUP BY 1, 2)
SELECT id, s AS uptTimeStart, s + 60000 AS uptTimeEnd, m AS maxKwhMeter,
       m - lag(m) OVER (PARTITION BY id ORDER BY s) AS minuteKwh
FROM a
"""


def meter_reset_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger minutes whose meter fell below the previous metered minute."""
    w = _metered_windows(spark, data_dir, MINUTE_MS, "uptTimeStart", "uptTimeEnd")
    d = window_delta(w, ["id"], "uptTimeStart", "maxKwhMeter", "minuteKwh",
                     previous="previousMax")
    return (d.where(F.col("maxKwhMeter") < F.col("previousMax"))
            .select("id", "uptTimeStart", "uptTimeEnd", "previousMax", "maxKwhMeter",
                    "minuteKwh"))


METER_RESET_WINDOWS_SQL = """
WITH a AS (SELECT id, uptTime - uptTime % 60000 AS s, max(kwhMeter) AS m
           FROM meter_readings WHERE kwhMeter IS NOT NULL GROUP BY 1, 2),
d AS (SELECT id, s, m, lag(m) OVER (PARTITION BY id ORDER BY s) AS p FROM a)
SELECT id, s AS uptTimeStart, s + 60000 AS uptTimeEnd, p AS previousMax, m AS maxKwhMeter,
       m - p AS minuteKwh
FROM d WHERE m < p
"""


def device_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per charger and UTC day: meter maximum minus the previous metered day's."""
    w = _metered_windows(spark, data_dir, DAY_MS, "dayStart", "dayEnd")
    return window_delta(w, ["id"], "dayStart", "maxKwhMeter", "dayKwh")


DEVICE_DAILY_ENERGY_SQL = """
WITH a AS (SELECT id, uptTime - uptTime % 86400000 AS s, max(kwhMeter) AS m
           FROM meter_readings WHERE kwhMeter IS NOT NULL GROUP BY 1, 2)
SELECT id, s AS dayStart, s + 86400000 AS dayEnd, m AS maxKwhMeter,
       m - lag(m) OVER (PARTITION BY id ORDER BY s) AS dayKwh
FROM a
"""


def pile_minute_peak_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak charger output per charger minute: power, current, voltage and row count."""
    return window_agg(tables.pile(spark, data_dir), ["id"], "uptTime", MINUTE_MS,
                      [F.max("directPower").alias("maxDirectPower"),
                       F.max("directCurrent").alias("maxDirectCurrent"),
                       F.max("directVoltage").alias("maxDirectVoltage"),
                       F.count(F.lit(1)).alias("rowCount")])


PILE_MINUTE_PEAK_POWER_SQL = """
SELECT id, uptTime - uptTime % 60000 AS uptTimeStart, uptTime - uptTime % 60000 + 60000 AS uptTimeEnd,
       max(directPower) AS maxDirectPower, max(directCurrent) AS maxDirectCurrent,
       max(directVoltage) AS maxDirectVoltage, count(*) AS rowCount
FROM pile_readings GROUP BY 1, 2, 3
"""


def device_window_first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first reading to arrive in each charger minute."""
    first = first_by(["ingestSeq", "arrivalMs", "uptTime", "soc"], ARRIVAL, "_f")
    out = window_agg(tables.bms(spark, data_dir), ["id"], "uptTime", MINUTE_MS, [first])
    return out.select("id", "uptTimeStart", "uptTimeEnd",
                      F.col("_f.ingestSeq").alias("firstIngestSeq"),
                      F.col("_f.arrivalMs").alias("firstArrivalMs"),
                      F.col("_f.uptTime").alias("firstUptTime"),
                      F.col("_f.soc").alias("firstSoc"))


DEVICE_WINDOW_FIRST_READING_SQL = """
WITH r AS (SELECT *, uptTime - uptTime % 60000 AS s,
                  row_number() OVER (PARTITION BY id, uptTime - uptTime % 60000
                                     ORDER BY arrivalMs, ingestSeq) AS rn
           FROM bms_readings)
SELECT id, s AS uptTimeStart, s + 60000 AS uptTimeEnd, ingestSeq AS firstIngestSeq,
       arrivalMs AS firstArrivalMs, uptTime AS firstUptTime, soc AS firstSoc
FROM r WHERE rn = 1
"""


READING_FIELDS = ["uptTime", "soc", "tMax", "tMaxCode", "kwhMeter", "ingestSeq"]


def device_minute_reading_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings of each charger minute as one list ordered by event time, then arrival.

    The list is the output, so a busy charger's minute is kept whole, never
    capped; it is built per (charger, minute) group, which bounds it by one
    charger's rate over one minute, whatever the table size.
    """
    lst = ordered_list(READING_FIELDS, ["uptTime", "arrivalMs", "ingestSeq"], "readings")
    out = window_agg(tables.bms(spark, data_dir), ["id"], "uptTime", MINUTE_MS, [lst])
    return out.withColumn("n", F.size("readings").cast("bigint"))


def network_minute_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active bills, active chargers and total output power of the whole network per minute.

    A bill adds its highest power of the minute.  Each reading counts once under its bill and
    once under its charger, so copies fold on the map side and a minute ends as two counts and
    a sum over small groups.
    """
    pile = tables.pile(spark, data_dir)
    members = F.explode(F.array(
        F.struct(F.col("billId").alias("bill"), F.lit(None).cast("string").alias("charger"),
                 F.col("directPower").alias("power")),
        F.struct(F.lit(None).cast("string").alias("bill"), F.col("id").alias("charger"),
                 F.lit(None).cast("double").alias("power")))).alias("m")
    seen = (pile.select(window_start("uptTime", MINUTE_MS).alias("uptTimeStart"), members)
            .groupBy("uptTimeStart", "m.bill", "m.charger").agg(F.max("m.power").alias("power")))
    return seen.groupBy("uptTimeStart").agg(
        (F.col("uptTimeStart") + MINUTE_MS).alias("uptTimeEnd"),
        F.count("bill").alias("bills"), F.count("charger").alias("chargers"),
        F.sum("power").alias("totalDirectPower"))


NETWORK_MINUTE_LOAD_SQL = """
WITH p AS (SELECT *, uptTime - uptTime % 60000 AS s FROM pile_readings),
b AS (SELECT s, billId, max(directPower) AS power FROM p GROUP BY 1, 2),
t AS (SELECT s, sum(power) AS total FROM b GROUP BY 1)
SELECT s AS uptTimeStart, s + 60000 AS uptTimeEnd, count(DISTINCT billId) AS bills,
       count(DISTINCT id) AS chargers, any_value(total) AS totalDirectPower
FROM p JOIN t USING (s) GROUP BY 1
"""
