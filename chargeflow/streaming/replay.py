"""Replay a stored table as a bounded stream in arrival order, and drain such streams.

The table is dealt by ranges of its arrival order into files of about equal row
counts, written in parallel, so a burst of arrivals is split like any other
stretch.  The files get increasing modification times and the stream reads the same
number of them in every micro-batch: each micro-batch is exactly one contiguous arrival
range, read by several tasks.

A replay belongs to its job's folder.  Its description is written last, so a job
that stopped while writing it starts the copy anew, and a job that stopped later
goes on with the same files and its stream checkpoint.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.session import STATE_STORE_CONF, session_conf
from chargeflow.streaming.fs import child_names, read_text, set_mtime, write_text

FIRST_FILE_MS = 1_000_000_000_000
FILE_STEP_MS = 1_000
#: A micro-batch costs seconds whatever it holds, so it takes many rows.
ROWS_PER_BATCH = 4_000_000
ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Replay:
    """A table prepared for replay: its files, row schema and number of micro-batches."""
    data_path: str
    schema: str
    batches: int
    files_per_batch: int = 1

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Replay | None":
        """The replay finished earlier in ``folder``, or None."""
        text = read_text(spark, f"{folder}/replay.json")
        return Replay(**json.loads(text)) if text else None

    def stream(self, spark: SparkSession) -> DataFrame:
        """The rows as a stream, one arrival range per micro-batch, earliest first."""
        return spark.readStream.schema(self.schema).options(**self.options()).parquet(self.data_path)

    def options(self) -> dict[str, str]:
        """What a file stream over ``data_path`` needs to take one arrival range at a time."""
        return {"maxFilesPerTrigger": str(self.files_per_batch)}


def prepare_replay(df: DataFrame, folder: str, order: Sequence[str], batches: int,
                   files_per_batch: int = 1) -> Replay:
    """Write ``df`` for replay by the ``order`` columns in at most ``batches`` micro-batches."""
    spark = df.sparkSession
    data_path = f"{folder}/data-{uuid.uuid4().hex}"
    df.repartitionByRange(max(1, batches) * files_per_batch, *order).write.parquet(data_path)
    files = sorted(n for n in child_names(spark, data_path) if n.endswith(".parquet"))
    for n, name in enumerate(files):
        set_mtime(spark, f"{data_path}/{name}", FIRST_FILE_MS + n * FILE_STEP_MS)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    replay = Replay(data_path, schema, -(-len(files) // files_per_batch), files_per_batch)
    write_text(spark, f"{folder}/replay.json", json.dumps(dataclasses.asdict(replay)))
    return replay


def open_replay(spark: SparkSession, folder: str, build: Callable[[], DataFrame],
                order: Sequence[str], sized_by: DataFrame, rows_per_batch: int) -> Replay:
    """The replay in ``folder``, or a new one of the rows that ``build`` gives.

    There is one micro-batch per ``rows_per_batch`` rows of ``sized_by``, the stored
    table behind the rows, whose count comes from file footers.
    """
    done = Replay.load(spark, folder)
    if done is not None:
        return done
    rows = sized_by.count()
    files = -(-min(rows, rows_per_batch) // ROWS_PER_FILE)
    return prepare_replay(build(), folder, order, -(-rows // rows_per_batch), max(1, files))


def with_end_row(rows: DataFrame, source: DataFrame, time_col: str, arrival_col: str,
                 ahead_ms: int) -> DataFrame:
    """``rows`` and a last one, without a key, ``ahead_ms`` after the latest event time of
    ``source``: it moves the watermark past every window that is open when the input ends."""
    last = source.agg((F.max(time_col) + ahead_ms).alias(time_col),
                      (F.max(arrival_col) + 1).alias(arrival_col))
    return rows.unionByName(last.where(F.col(time_col).isNotNull()), allowMissingColumns=True)


class StopReplay(Exception):
    """Raised inside a batch to stop a query on purpose, as after a lost driver."""


def drain(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
          mode: str = "append", stop_after: int | None = None) -> None:
    """Hand every micro-batch to ``handle`` until the source is exhausted.

    A later call with the same checkpoint goes on where this one ended.  ``stop_after``
    breaks off before the micro-batch after that many new ones.  State is kept in RocksDB,
    whatever store the session names.
    """
    done = {"n": 0}

    def step(rows: DataFrame, batch_id: int) -> None:
        if stop_after is not None and done["n"] >= stop_after:
            raise StopReplay()
        handle(rows, batch_id)
        done["n"] += 1

    # A query takes its settings from the session when it starts.
    with session_conf(stream.sparkSession, STATE_STORE_CONF):
        query = (stream.writeStream.outputMode(mode).foreachBatch(step)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as exc:
        if stop_after is None or "StopReplay" not in str(exc):
            raise


def drain_to_files(stream: DataFrame, folder: str, name: str = "out", mode: str = "append",
                   stop_after: int | None = None, echo: bool = False) -> DataFrame:
    """Write every micro-batch under ``folder``/``name`` and return all of them.

    A repeated micro-batch replaces its own files, so each row is there once.  ``echo`` also
    prints the first rows of each micro-batch as it is written.
    """
    out = f"{folder}/{name}"

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        if echo:
            rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/batch={batch_id}").show(truncate=False)

    drain(stream, f"{folder}/{name}-checkpoint", write, mode, stop_after)
    spark = stream.sparkSession
    if not child_names(spark, out):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(f"{out}/batch=*")


def drain_to_table(stream: DataFrame, keys: Sequence[str], folder: str, mode: str = "append",
                   stop_after: int | None = None) -> DataFrame:
    """Write every micro-batch of new or changed rows and return the newest row of each key.

    A micro-batch holds a key at most once.  It only adds its own rows, whatever the table holds.
    """
    changes = drain_to_files(stream, folder, mode=mode, stop_after=stop_after)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/[^/]*$", 1).cast("long")
    if not child_names(stream.sparkSession, f"{folder}/out"):
        return changes
    newest = F.max_by(F.struct(*[c for c in changes.columns if c not in keys]), "_batch").alias("_row")
    return changes.withColumn("_batch", batch).groupBy(*keys).agg(newest).select(*keys, "_row.*")
