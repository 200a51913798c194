"""User logic on closed windows of live streams, against plain passes over all readings."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import Row

from chargeflow.plans import session_checks as checks
from chargeflow.sources import tables


def counted(sides: list[list[dict]], size_ms: int, delay_ms: int) -> tuple[dict, int | None]:
    """On-time readings per bill and window, and the greatest time that every side has reached."""
    rows = sorted((r["arrivalMs"], n, r["ingestSeq"], i) for n, side in enumerate(sides) for i, r in enumerate(side))
    tops, before, last, windows = [None] * len(sides), None, None, collections.defaultdict(list)
    for arrival, n, seq, i in rows:
        row = sides[n][i]
        if (arrival, n, seq) != last:
            before = None if None in tops else min(tops)
            last = (arrival, n, seq)
        start = row["uptTime"] // size_ms * size_ms
        if before is None or before - delay_ms < start + size_ms - 1:
            windows[row["billId"], start].append(Row(**row, _stream=n))
        tops[n] = max(row["uptTime"], tops[n] or 0)
    return windows, min(tops)


def bag(rows) -> collections.Counter:
    return collections.Counter(map(tuple, rows))


@pytest.mark.parametrize("rows_per_batch", [700, 1_000_000])
def test_heating_rates(spark, small_dir, capfd, rows_per_batch):
    windows, top = counted([[r.asDict() for r in tables.bms(spark, small_dir).collect()]], 600_000, 120_000)
    expected = [out for (bill, start), rows in windows.items() if start + 600_000 - 1 <= top - 120_000
                for out in checks.heating_rate(bill, start, rows)]
    assert bag(checks.battery_heating_rate_job(spark, small_dir, rows_per_batch=rows_per_batch).collect()) == bag(expected)
    assert "heatRate" in capfd.readouterr().out


def test_median_slope_of_a_window():
    rows = [Row(uptTime=t * 60_000, tMax=v) for t, v in ((0, 20.0), (1, 21.0), (2, 22.0), (3, 90.0), (3, None), (0, 20.0))]
    assert list(checks.heating_rate("b", 0, rows)) == [("b", 0, 600_000, 4, 1.0)]


def test_meter_crosscheck_resumes(spark, small_dir, work_dir):
    sides = [[r.asDict() for r in read(spark, small_dir).collect()] for read in (tables.bms, tables.meter)]
    windows, _ = counted(sides, 60_000, 0)
    expected = [out for (bill, start), rows in windows.items() for out in checks.check_meter(bill, start, rows)]
    checks.bill_meter_crosscheck_job(spark, small_dir, work_dir, 600, stop_after=1)
    found = checks.bill_meter_crosscheck_job(spark, small_dir, work_dir, 600).collect()
    assert bag(found) == bag(expected)
    assert len({r["verdict"] for r in found}) > 1
