"""Latest value per key and lookups against it.

The write log of a key-value store folds into one row per key with
``max_by``, a mergeable aggregate: map-side partial aggregation means a key
that receives a large share of the writes still ships one candidate per map
task.  Lookups are left joins; adaptive execution turns them into broadcast
joins when the folded table measures small at run time and splits skewed
partitions of the looked-up side otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str,
                  value_cols: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key with ``value_cols`` of its row with the greatest ``order_col``."""
    carried = [c for c in value_cols if c != order_col]
    last = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order_col))
    out = df.groupBy(*keys).agg(last.alias("_last"), F.max(order_col).alias(order_col),
                                *extra_aggs)
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in carried], order_col,
                      *[c for c in out.columns if c not in (*keys, "_last", order_col)])


def lookup(df: DataFrame, table: DataFrame, left_key: Column, right_key: str,
           value_cols: Sequence[str]) -> DataFrame:
    """Left join ``df`` to ``table`` on ``left_key == right_key``, adding ``value_cols``."""
    right = table.select(F.col(right_key).alias("_lookup_key"),
                         *[F.col(c) for c in value_cols])
    return (df.join(right, left_key == F.col("_lookup_key"), "left")
            .drop("_lookup_key"))
