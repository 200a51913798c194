"""Cleaning the charging topic as its messages arrive.

Each micro-batch is sorted into messages to publish, repeats and messages that can't be used.
It has a folder of its own in every output; a micro-batch that is repeated after a failure
replaces them, so nothing is published twice.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from chargeflow.functions import json as J
from chargeflow.functions.time import timestamp_to_ms
from chargeflow.plans.messages import CHARGING, CHARGING_FIELDS, mixed_time
from chargeflow.plans.publish import encode_rows
from chargeflow.plans.topics import topic_stream
from chargeflow.session import run_folder
from chargeflow.sources.files import write_topic
from chargeflow.streaming.fs import child_names
from chargeflow.streaming.replay import drain
from chargeflow.streaming.stateful import transform_with_state

MALFORMED, REPEAT, NO_TIME, NO_BILL, CLEAN = "malformed", "repeat", "no_time", "no_bill", "clean"
SORTED_SCHEMA = ("msgOffset BIGINT, outcome STRING, UptTimeMs BIGINT, BillID STRING, SOC DOUBLE, "
                 "HighestVoltage DOUBLE, value STRING")


class MarkRepeats(StatefulProcessor):
    """Marks all messages of a key but the first.  The state is one flag per distinct message."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen BOOLEAN")
        self.columns = [field.split()[0] for field in SORTED_SCHEMA.split(", ")]
        self.row = Row(*self.columns)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        seen, first = self.seen.exists(), None
        if not seen:
            self.seen.update((True,))
        for row in rows:
            if row["outcome"] == MALFORMED:
                yield self.row(row["msgOffset"], MALFORMED, None, None, None, None, row["value"])
                continue
            if not seen and (first is None or row["msgOffset"] < first["msgOffset"]):
                first, row = row, first
            if row is not None:
                yield self.row(row["msgOffset"], REPEAT, *[None] * 5)
        if first is not None:
            yield self.row(*[first[c] for c in self.columns])

    def close(self) -> None:
        pass


def sort_messages(messages: DataFrame) -> DataFrame:
    """Each message of a stream with its ``outcome``, the fields of clean ones and the ``value`` of
    those to set aside."""
    df = J.with_fields(J.with_object(messages), CHARGING_FIELDS)
    bill = J.read(J.read_string, "BillID")
    df = df.select("msgOffset", "msgKey", "value", "obj",
                   timestamp_to_ms(J.read(mixed_time, "UptTimeMs")).alias("UptTimeMs"),
                   F.when(bill != "", bill).alias("BillID"), J.read(J.coerce_double, "SOC").alias("SOC"),
                   J.read(J.coerce_double, "HighestVoltage").alias("HighestVoltage"))
    outcome = (F.when(F.col("obj").isNull(), MALFORMED).when(F.col("UptTimeMs").isNull(), NO_TIME)
               .when(F.col("BillID").isNull(), NO_BILL).otherwise(CLEAN))
    # The digest of key and value stands for the message; the key's length keeps the two apart.
    identity = F.sha2(F.concat(F.coalesce(F.concat(F.length("msgKey"), F.lit(":"), "msgKey"), F.lit("-")),
                               F.coalesce("value", F.lit(""))), 256)
    df = df.select(identity.alias("message"), "msgOffset", outcome.alias("outcome"), "value", *CHARGING_FIELDS)
    clean = F.col("outcome") == CLEAN
    df = df.select("message", "msgOffset", "outcome", *[F.when(clean, F.col(c)).alias(c) for c in CHARGING_FIELDS],
                   F.when(~clean, F.col("value")).alias("value"))
    return transform_with_state(df.groupBy("message"), MarkRepeats(), SORTED_SCHEMA, "None")


def clean_topic(messages: DataFrame, folder: str, stop_after: int | None = None) -> DataFrame:
    """Publish the clean messages of a stream to ``folder``/topic as JSON objects, write unusable
    ones to ``folder``/aside with the reason, and return the outcome of every message so far.

    Call it again with the same ``folder`` to go on with what arrived since."""
    spark, outcomes = messages.sparkSession, f"{folder}/out"

    def publish(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{outcomes}/batch={batch}")
        done = spark.read.schema(SORTED_SCHEMA).parquet(f"{outcomes}/batch={batch}")
        aside = done.where(F.col("outcome").isin(MALFORMED, NO_TIME, NO_BILL))
        aside.select("msgOffset", "value", "outcome").write.mode("overwrite").parquet(f"{folder}/aside/batch={batch}")
        clean = done.where(F.col("outcome") == CLEAN).select(*CHARGING_FIELDS)
        write_topic(encode_rows(clean), f"{folder}/topic/batch={batch}", mode="overwrite")

    drain(sort_messages(messages), f"{folder}/checkpoint", publish, stop_after=stop_after)
    found = (spark.read.schema(SORTED_SCHEMA).parquet(f"{outcomes}/batch=*") if child_names(spark, outcomes)
             else spark.createDataFrame([], SORTED_SCHEMA))
    return found.drop("value")


def charging_topic_clean_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                             stop_after: int | None = None) -> DataFrame:
    """Clean the charging topic from its earliest message: one outcome per message."""
    folder = folder or run_folder(spark, "charging_topic_clean_job")
    return clean_topic(topic_stream(spark, data_dir, CHARGING, folder), folder, stop_after)
