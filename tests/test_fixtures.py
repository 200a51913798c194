"""Golden tests on the example inputs of the charging telemetry jobs.

Ten battery readings of one charger, 30 s apart; the same readings with one
delayed; and three aligned charging streams of one bill.  Times are written in
seconds and stored in ms.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from chargeflow.operators.windows import window_agg
from chargeflow.plans.device import device_metrics
from tests.helpers import by_key

TIMES = [110, 140, 170, 200, 230, 260, 290, 320, 350, 380]
SOC = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
TMAX = [100, 110, 120, 130, 100, 100, 100, 100, 100, 100]
CODES = ["A", "A", "A", "B", "B", "B", "C", "D", "D", "D"]
BMS = ("ingestSeq BIGINT, arrivalMs BIGINT, id STRING, billId STRING, uptTime BIGINT, "
       "uptTimeStr STRING, soc DOUBLE, tMax DOUBLE, tMaxCode STRING, kwhMeter DOUBLE")


def readings(spark, order=TIMES, base_ms=0):
    """The ten readings, arriving in ``order`` (by event time in seconds)."""
    rows = []
    for seq, t in enumerate(order):
        i = TIMES.index(t)
        ms = base_ms + t * 1000
        rows.append((seq, base_ms + seq * 1000, "A", "billId", ms, None, SOC[i], float(TMAX[i]),
                     CODES[i], 123.0))
    return spark.createDataFrame(rows, BMS)


def test_ordered_readings_device_metrics(spark):
    out = by_key(device_metrics(readings(spark)), "uptTimeStart")
    assert sorted(out) == [(s * 1000,) for s in (60, 120, 180, 240, 300, 360)]
    expected = {60: (0.1, 100, "A", None), 120: (0.3, 120, "A", 0.0), 180: (0.5, 130, "B", 0.0),
                240: (0.7, 100, "B", 0.0), 300: (0.9, 100, "D", 0.0), 360: (1.0, 100, "D", 0.0)}
    for start, (soc, t, code, delta) in expected.items():
        row = out[(start * 1000,)]
        assert row["uptTimeEnd"] == (start + 60) * 1000
        assert (row["maxSoc"], row["maxT"], row["maxTCode"], row["minuteKwh"]) == (
            soc, t, code, delta)
        assert row["maxKwhMeter"] == 123.0


def test_ordered_readings_offset_windows(spark):
    out = window_agg(readings(spark), ["id"], "uptTime", 60_000, [F.max("soc").alias("m")],
                     offset_ms=30_000)
    got = sorted((r.uptTimeStart // 1000, r.m) for r in out.collect())
    assert got == [(90, 0.2), (150, 0.4), (210, 0.6), (270, 0.8), (330, 1.0)]


LATE_ORDER = [110, 140, 200, 230, 260, 290, 170, 320, 350, 380]


def three_streams(spark, drop_meter=()):
    bms = readings(spark).select("billId", "uptTime", "arrivalMs", "ingestSeq", "soc", "tMax",
                                 "tMaxCode")
    meter = spark.createDataFrame(
        [("billId", "A", t * 1000, 101.0 + i) for i, t in enumerate(TIMES) if t not in drop_meter],
        "billId STRING, id STRING, uptTime BIGINT, kwhMeter DOUBLE")
    pile = spark.createDataFrame(
        [("billId", "A", t * 1000, 10000.0, 30.0, 380.0) for t in TIMES],
        "billId STRING, id STRING, uptTime BIGINT, directPower DOUBLE, directCurrent DOUBLE, "
        "directVoltage DOUBLE")
    return bms, meter, pile
