"""Change of a cumulative meter between consecutive windows of a key.

The input is already aggregated to one row per key and window, so the window
function partitions at most (time span / window size) rows per key, however
many raw readings a hot key holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def window_delta(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                 out: str, previous: str | None = None) -> DataFrame:
    """``out = value - (value of the key's latest earlier row with a non-NULL value)``.

    NULL when there is no such row or the row's own value is NULL.  Negative
    changes, from a replaced meter, are kept.
    """
    w = (Window.partitionBy(*keys).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last(F.col(value), ignorenulls=True).over(w)
    cols = {out: F.col(value) - prev}
    if previous:
        cols = {previous: prev, **cols}
    return df.withColumns(cols)
