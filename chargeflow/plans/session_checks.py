"""Streaming checks of running charging sessions, by user logic on closed windows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from statistics import median_low

from pyspark.sql import DataFrame, Row, SparkSession

from chargeflow.functions.time import MINUTE_MS
from chargeflow.session import run_folder
from chargeflow.sources import tables
from chargeflow.streaming.arrivals import STREAM, merge_arrivals
from chargeflow.streaming.closed import closed_windows
from chargeflow.streaming.replay import ROWS_PER_BATCH, drain_to_files, open_replay

HEATING_WINDOW_MS = 10 * MINUTE_MS
HEATING_DELAY_MS = 120_000
BMS, METER = 0, 1


def heating_rate(bill: str, start: int, rows: list[Row]) -> Iterator[tuple]:
    """The median slope between any two temperatures of the window, in degrees per minute: a few
    wrong readings don't move it."""
    points = sorted({(r["uptTime"], r["tMax"]) for r in rows if r["tMax"] is not None})
    slopes = [(b[1] - a[1]) / ((b[0] - a[0]) / MINUTE_MS) for a, b in combinations(points, 2) if a[0] != b[0]]
    yield bill, start, start + HEATING_WINDOW_MS, len(points), median_low(slopes) if slopes else None


def heating_rates(readings: DataFrame, folder: str, stop_after: int | None = None) -> DataFrame:
    """Heating rates of all windows closed so far by a stream of battery readings.

    They are printed as they are emitted.  Call it again with the same ``folder`` to go on with
    what arrived since."""
    merged = merge_arrivals({"bms": readings.select("billId", "uptTime", "arrivalMs", "ingestSeq", "tMax")},
                            "uptTime", "arrivalMs", "ingestSeq", folder, stop_after=stop_after)
    rates = closed_windows(merged, "billId", "uptTime", HEATING_WINDOW_MS, ["uptTime", "tMax"], heating_rate,
                           "billId STRING, uptTimeStart BIGINT, uptTimeEnd BIGINT, points BIGINT, heatRate DOUBLE",
                           HEATING_DELAY_MS)
    return drain_to_files(rates, folder, echo=True)


def battery_heating_rate_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                             rows_per_batch: int = ROWS_PER_BATCH, stop_after: int | None = None) -> DataFrame:
    """How fast each session's battery heats up in every 10 minutes; open windows wait for more."""
    folder = folder or run_folder(spark, "battery_heating_rate_job")
    stored = tables.bms(spark, data_dir)
    stream = open_replay(spark, f"{folder}/source", lambda: stored, ["arrivalMs", "ingestSeq"], stored,
                         rows_per_batch).stream(spark)
    return heating_rates(stream, folder, stop_after)


def check_meter(bill: str, start: int, rows: list[Row]) -> Iterator[tuple]:
    """Each meter reading of a bill's minute against the battery stream's meter values around it."""
    known = [(r["uptTime"], r["kwhMeter"]) for r in rows if r[STREAM] == BMS and r["kwhMeter"] is not None]
    for row in rows:
        if row[STREAM] != METER:
            continue
        at, meter = row["uptTime"], row["kwhMeter"]
        low = max((k for t, k in known if t <= at), default=None)
        high = min((k for t, k in known if t >= at), default=None)
        if meter is None or low is None and high is None:
            verdict = "unchecked"
        else:
            verdict = "low" if low is not None and meter < low else "high" if high is not None and meter > high else "ok"
        yield row["ingestSeq"], bill, at, meter, low, high, verdict


def bill_meter_crosscheck_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                              rows_per_batch: int = ROWS_PER_BATCH, stop_after: int | None = None) -> DataFrame:
    """Meter readings that contradict the battery stream, by co-grouped minutes of each bill."""
    folder = folder or run_folder(spark, "bill_meter_crosscheck_job")
    streams = {}
    for name, stored in (("bms", tables.bms(spark, data_dir)), ("meter", tables.meter(spark, data_dir))):
        stream = open_replay(spark, f"{folder}/source-{name}", lambda: stored, ["arrivalMs", "ingestSeq"], stored,
                             rows_per_batch).stream(spark)
        streams[name] = stream.select("billId", "uptTime", "arrivalMs", "ingestSeq", "kwhMeter")
    merged = merge_arrivals(streams, "uptTime", "arrivalMs", "ingestSeq", folder, True, stop_after)
    checked = closed_windows(merged, "billId", "uptTime", MINUTE_MS, ["uptTime", "ingestSeq", "kwhMeter", STREAM],
                             check_meter, "ingestSeq BIGINT, billId STRING, uptTime BIGINT, kwhMeter DOUBLE, "
                                          "lowKwh DOUBLE, highKwh DOUBLE, verdict STRING")
    return drain_to_files(checked, folder)
