"""Running maxima along one global order, without bringing the rows to one task.

The rows are dealt by ranges of their order, each task goes over its own range once, and a
row per task tells what the ranges before it held.  So there is one scan and one shuffle of
the rows, ranges are even however bursty the order is, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"
_NONE = np.iinfo(np.int64).min


def range_maxima(df: DataFrame, order: Sequence[str], maxima: Mapping[str, str]) -> DataFrame:
    """Add to each row the number of its range and, for each ``out: column`` of ``maxima``, the
    greatest value among rows of the range that stand strictly earlier in ``order``.

    All of these are integer columns.  Rows that share a place don't see each other.
    """
    outs = [*maxima, PART]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen = dict.fromkeys(maxima, _NONE)  # over all rows so far
        here = dict.fromkeys(maxima, _NONE)  # for rows at the place of the last one
        last = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            place = np.stack([_numbers(batch.column(c)) for c in order])
            new = np.ones(n, bool)
            new[1:] = (place[:, 1:] != place[:, :-1]).any(axis=0)
            new[0] = last is None or (place[:, 0] != last).any()
            last, first = place[:, -1], np.maximum.accumulate(np.where(new, np.arange(n), -1))
            columns = []
            for out, column in maxima.items():
                before = np.maximum.accumulate(np.concatenate(([seen[out]], _numbers(batch.column(column)))))
                value = np.where(first >= 0, before[first], here[out])
                seen[out], here[out] = before[-1], value[-1]
                columns.append(pa.array(value, mask=value == _NONE))
            yield pa.record_batch([*batch.columns, *columns, pa.array(np.full(n, part, np.int32))],
                                  [*batch.schema.names, *outs])

    added = [*[T.StructField(out, T.LongType()) for out in maxima], T.StructField(PART, T.IntegerType())]
    return (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(scan, T.StructType([*df.schema.fields, *added])))


def _numbers(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(_NONE).to_numpy()


def running_maxima(df: DataFrame, order: Sequence[str], maxima: Mapping[str, str], path: str,
                   initial: Mapping[str, int | None] | None = None) -> tuple[DataFrame, dict[str, int | None]]:
    """``df`` with the running maxima of ``range_maxima`` over all rows, and the final maxima.

    The rows are written to ``path`` on the way.  ``initial`` holds maxima of earlier rows.
    """
    spark = df.sparkSession
    ranges = range_maxima(df, order, maxima)
    ranges.write.mode("overwrite").parquet(path)
    rows = spark.read.schema(ranges.schema).parquet(path)
    # One row per range: as many as the shuffle has partitions.
    tops = rows.groupBy(PART).agg(*[F.max(c).alias(out) for out, c in maxima.items()]).orderBy(PART).collect()
    so_far = {out: (initial or {}).get(out) for out in maxima}
    before = []
    for top in tops:
        before.append((top[PART], *so_far.values()))
        so_far = {out: max((v for v in (so_far[out], top[out]) if v is not None), default=None) for out in maxima}
    carried = spark.createDataFrame(before, f"{PART} int, " + ", ".join(f"_before_{out} bigint" for out in maxima))
    full = rows.join(F.broadcast(carried), PART)
    return full.select(*df.columns, *[F.greatest(out, f"_before_{out}").alias(out) for out in maxima]), so_far
