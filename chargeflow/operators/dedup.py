"""Keep the first arrival of each distinct record.

Records are equal when the identity columns are equal, NULL matching NULL
(grouping semantics).  The surviving row is chosen with ``min_by`` on the
arrival order, a mergeable aggregate, so a record repeated many times is
collapsed on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(df: DataFrame, identity: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per distinct ``identity``: the row with the smallest ``order_cols``.

    The identity travels once, as the grouping key; only the other columns are aggregated.
    """
    others = [c for c in df.columns if c not in identity]
    first = F.min_by(F.struct(*others), F.struct(*order_cols)).alias("_first")
    kept = {c: F.col(f"_first.{c}") for c in others}
    return df.groupBy(*identity).agg(first).select(
        *[kept[c].alias(c) if c in kept else F.col(c) for c in df.columns])
