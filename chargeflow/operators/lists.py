"""Hand the rows of a window (or of a co-group) to user logic.

``ordered_list`` is the native form: it collects each window's rows into one
array, sorted by the given order, without leaving the JVM.  ``window_process``
and ``cogroup_process`` call arbitrary pandas logic per key and window through
``applyInPandas``; they hold one group in memory at a time, which is what user
window logic needs by definition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.operators.cogroup import SIDE, tag_sides
from chargeflow.operators.windows import with_window


def ordered_list(fields: Sequence[str], order: Sequence[str], name: str,
                 when: Column | None = None) -> Column:
    """Array of ``struct(fields)`` over the group's rows, sorted by ``order``.

    Rows where ``when`` is false are left out; an empty group gives an empty array.
    """
    keys = [f"_o{i}" for i in range(len(order))]
    item = F.struct(*[F.col(c).alias(k) for c, k in zip(order, keys)],
                    *[F.col(c).alias(c) for c in fields])
    if when is not None:
        item = F.when(when, item)
    ordered = F.array_sort(F.collect_list(item))
    return F.transform(ordered, lambda x: F.struct(*[x[c].alias(c) for c in fields])).alias(name)


def window_process(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
                   fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                   start: str = "uptTimeStart", end: str = "uptTimeEnd") -> DataFrame:
    """Call ``fn`` once per key and window with all of the window's rows."""
    w = with_window(df, time_col, size_ms, start=start, end=end)
    return w.groupBy(*keys, start, end).applyInPandas(fn, schema)


def cogroup_process(sides: Mapping[str, DataFrame], keys: Sequence[str], time_col: str,
                    size_ms: int, fn: Callable[[dict[str, pd.DataFrame]], pd.DataFrame],
                    schema: str, start: str = "uptTimeStart",
                    end: str = "uptTimeEnd") -> DataFrame:
    """Call ``fn`` once per key and window with each side's rows (possibly empty).

    The sides are tagged and unioned, so one shuffle serves every input and a
    window present on either side reaches ``fn``.
    """
    names = list(sides)

    def call(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = {n: pdf[pdf[SIDE] == n].drop(columns=[SIDE]) for n in names}
        return fn(parts)

    w = with_window(tag_sides(sides), time_col, size_ms, start=start, end=end)
    return w.groupBy(*keys, start, end).applyInPandas(call, schema)
