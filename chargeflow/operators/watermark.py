"""Per-record watermarks along an arrival order, and the lateness rules built on them.

The watermark a record sees is the greatest event time among records strictly
earlier in arrival order, over all keys, minus a delay; NULL for the first
record.  Records that share their arrival position (landing copies) do not see
each other.  This is a running maximum over one global order, taken range by range
(see ``chargeflow.operators.running``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.operators.running import running_maxima
from chargeflow.session import run_folder

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def arrival_watermark(df: DataFrame, event_col: str, arrival_col: str, seq_col: str | None,
                      delay_ms: int = 0, out: str = "watermarkMs") -> DataFrame:
    """Add ``out``: the watermark each row sees on arrival.

    ``seq_col`` may be None when ``arrival_col`` alone is a total order (a topic offset).  Rows
    without a place in the order are left out.  The rows are written once, to a new folder under
    the session's ``spark.checkpoint.dir``; pass only the columns that are needed.
    """
    order = [c for c in (arrival_col, seq_col) if c]
    placed = df.dropna(subset=order)
    seen, _ = running_maxima(placed, order, {out: event_col}, run_folder(df.sparkSession, "watermark"))
    return seen.withColumn(out, F.col(out) - F.lit(delay_ms).cast("bigint"))


def lateness_class(wm: Column | str, end: Column | str, lateness_ms: int) -> Column:
    """'on_time' if the watermark is NULL or below ``end - 1``; 'late' if below
    ``end - 1 + lateness``; else 'dropped'.  The test is on the row's window."""
    w = F.col(wm) if isinstance(wm, str) else wm
    e = F.col(end) if isinstance(end, str) else end
    last = e - 1
    return (F.when(w.isNull() | (w < last), F.lit(ON_TIME))
            .when(w < last + F.lit(lateness_ms).cast("bigint"), F.lit(LATE))
            .otherwise(F.lit(DROPPED)))


def accepted(wm: Column | str, end: Column | str, lateness_ms: int = 0) -> Column:
    """True for rows that enter their window: on time, or late within ``lateness_ms``."""
    return lateness_class(wm, end, lateness_ms) != DROPPED
