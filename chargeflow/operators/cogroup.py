"""Co-group several streams by key and tumbling window.

The inputs are tagged and unioned, then grouped once by ``(key, start)``: one
shuffle with map-side partial aggregation, whatever the number of inputs.  A
window present in any input gives one row; aggregates of an absent input see
only NULLs.  The same plan is valid on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.operators.windows import with_window

SIDE = "_side"


def tag_sides(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Union the inputs by column name, adding ``_side`` with each input's name."""
    tagged = [df.withColumn(SIDE, F.lit(name)) for name, df in sides.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def on_side(side: str, c: Column | str) -> Column:
    """``c`` on rows of input ``side``, NULL elsewhere; wrap aggregates around it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.col(SIDE) == side, col)


def side_count(side: str) -> Column:
    return F.count(on_side(side, F.lit(1)))


def window_cogroup(sides: Mapping[str, DataFrame], keys: Sequence[str], time_col: str,
                   size_ms: int, aggs: Sequence[Column], offset_ms: int = 0,
                   start: str = "uptTimeStart", end: str = "uptTimeEnd") -> DataFrame:
    """One row per key and window present in any input, with ``aggs`` over all sides."""
    unioned = with_window(tag_sides(sides), time_col, size_ms, offset_ms, start, end)
    return unioned.groupBy(*keys, start, end).agg(*aggs)
