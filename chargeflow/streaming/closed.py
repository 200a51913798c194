"""User logic on the windows of a stream, called once with all rows of a window.

Rows come from ``merge_arrivals``, from one stream or from several that are co-grouped; then a
side may be empty, and ``_stream`` tells the sides apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from chargeflow.operators.watermark import accepted
from chargeflow.functions.time import window_start
from chargeflow.streaming.arrivals import WATERMARK
from chargeflow.streaming.stateful import transform_with_state


class ClosedWindows(StatefulProcessor):
    """Keeps the rows of a key's open windows and hands each window over when it closes."""

    def __init__(self, logic: Callable[[str, int, list[Row]], Iterable[tuple]], kept: T.StructType,
                 output: T.StructType, size_ms: int):
        self.logic, self.kept, self.size_ms = logic, kept, size_ms
        self.item, self.row = Row(*kept.fieldNames()), Row(*output.fieldNames())

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", self.kept)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if key[0] is None:
            return iter([])
        new = list(rows)
        met = max(r["_met"] for r in new)
        return self.settle(key[0], [self.item(*[r[c] for c in self.kept.fieldNames()]) for r in new],
                           max(met, timerValues.getCurrentWatermarkInMs() + 1))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self.settle(key[0], [], timerValues.getCurrentWatermarkInMs() + 1)

    def settle(self, key: str, new: list[Row], now: int) -> Iterator[Row]:
        windows: dict[int, list[Row]] = {}
        for row in [*[self.item(*r) for r in self.rows.get()], *new]:
            windows.setdefault(row["_start"], []).append(row)
        closed = sorted(start for start in windows if start + self.size_ms - 1 <= now)
        found = [self.row(*out) for start in closed for out in self.logic(key, start, windows.pop(start))]
        if windows:
            self.rows.put([tuple(row) for rows in windows.values() for row in rows])
            self.handle.registerTimer(max(min(windows) + self.size_ms - 2, now))
        else:
            self.rows.clear()
        return iter(found)

    def close(self) -> None:
        pass


def closed_windows(merged: DataFrame, key: str, time_col: str, size_ms: int, columns: Sequence[str],
                   logic: Callable[[str, int, list[Row]], Iterable[tuple]], schema: str,
                   delay_ms: int = 0) -> DataFrame:
    """Call ``logic(key, window start, rows)`` for each window of ``merged`` that the watermark,
    ``delay_ms`` behind, has passed.  Rows that come later are dropped; rows hold ``columns``."""
    watermark = F.col(WATERMARK) - delay_ms
    start = window_start(time_col, size_ms)
    rows = merged.select(key, *columns, start.alias("_start"), F.greatest(F.lit(1), watermark).alias("_met"))
    rows = rows.where(F.col(key).isNull() | accepted(F.when(watermark.isNotNull(), F.col("_met")), F.col("_start") + size_ms))
    rows = rows.withColumn("_ts", F.timestamp_millis("_met")).withWatermark("_ts", "1 milliseconds")
    kept = T.StructType([rows.schema[c] for c in (*columns, "_start")])
    output = T.StructType.fromDDL(schema)
    return transform_with_state(rows.groupBy(key), ClosedWindows(logic, kept, output, size_ms), output, "EventTime")
