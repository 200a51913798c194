"""Event time on any table: promote a column to event time with a watermark.

A stream can carry one watermark definition; a second ``withWatermark`` on
the same stream fails the query.  ``promote_event_time`` therefore checks the
schema for an existing event-time column first and leaves such a table as it
is.  Durations always carry a unit (seconds here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WATERMARK_META = "spark.watermarkDelayMs"


def event_time_column(df: DataFrame) -> str | None:
    """Name of the column that already carries a watermark, if any."""
    for f in df.schema.fields:
        if WATERMARK_META in f.metadata:
            return f.name
    return None


def promote_event_time(df: DataFrame, column: str | None, delay_seconds: int = 0) -> DataFrame:
    """Make ``column`` the event time of ``df`` with a watermark ``delay_seconds`` behind.

    A missing or blank name returns ``df`` unchanged, and so does a table that
    already has an event-time column.  An epoch-millisecond BIGINT column is
    replaced by the TIMESTAMP it denotes (same name), a TIMESTAMP is used as is.
    """
    if column is None or not column.strip() or event_time_column(df) is not None:
        return df
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        df = df.withColumn(column, F.timestamp_millis(F.col(column)))
    elif not isinstance(dtype, T.TimestampType):
        raise TypeError(f"{column} is {dtype.simpleString()}, not epoch ms or a timestamp")
    return df.withWatermark(column, f"{int(delay_seconds)} seconds")
