"""Tumbling event-time windows over epoch-millisecond columns.

A window is ``[start, start + size)`` with ``start = ms - pmod(ms - offset, size)``;
an empty window emits nothing.  Aggregation is one ``groupBy(key, start)``:
Spark combines partial aggregates on the map side and shuffles once on
``(key, start)``, so even a key holding a large share of the rows is spread
over many reducers by its window starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.functions.time import window_start


def with_window(df: DataFrame, time_col: str, size_ms: int, offset_ms: int = 0,
                start: str = "uptTimeStart", end: str = "uptTimeEnd") -> DataFrame:
    """Add the bounds of the tumbling window holding ``time_col`` (epoch ms)."""
    s = window_start(time_col, size_ms, offset_ms)
    return df.withColumns({start: s, end: s + F.lit(size_ms).cast("bigint")})


def window_agg(df: DataFrame, keys: Sequence[str], time_col: str, size_ms: int,
               aggs: Sequence[Column], offset_ms: int = 0,
               start: str = "uptTimeStart", end: str = "uptTimeEnd") -> DataFrame:
    """Aggregate ``aggs`` per key and tumbling window; bounds are epoch ms."""
    w = with_window(df, time_col, size_ms, offset_ms, start, end)
    return w.groupBy(*keys, start, end).agg(*aggs)


def peak_label(value: str, label: str, tie_cols: Sequence[str]) -> Column:
    """Label of the row holding the highest non-NULL ``value``.

    Ties go to the smallest ``tie_cols`` in order (earliest event time, then
    arrival).  NULL values never win, so the label is NULL only when every
    value is NULL or the winning row's label is NULL.  ``max_by`` keeps one
    candidate per group, so this is a mergeable aggregate.
    """
    order = F.struct(F.col(value), *[F.negative(F.col(c)) for c in tie_cols])
    return F.max_by(F.col(label), F.when(F.col(value).isNotNull(), order))


def first_by(cols: Sequence[str], order_cols: Sequence[str], name: str) -> Column:
    """Struct of ``cols`` from the row with the smallest ``order_cols``."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]),
                    F.struct(*[F.col(c) for c in order_cols])).alias(name)
