"""A topic declared in one descriptor: connector, format and schema together.

``TopicSource`` names where the messages live (a Kafka topic, a topic folder
of JSON lines, or a stored message table), says they are JSON, and gives the
declared schema.  ``read`` returns the decoded, append-only table of readable
messages; ``register`` names it in the catalog so that SQL can query it.  A source may
also declare which field is its event time and the watermark delay; a stream
read from it then carries that watermark.
Messages that are not one JSON object are set aside by ``unreadable``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.functions import json as J
from chargeflow.functions.schema_doc import LOOSE_SCALARS, STRICT_SCALARS, decode_fields
from chargeflow.sources.tables import MESSAGE_SCHEMA
from chargeflow.streaming.eventtime import promote_event_time

CONNECTORS = ("table", "files", "kafka")


@dataclass
class TopicSource:
    connector: str
    location: str
    topic: str
    schema: T.StructType
    format: str = "json"
    allow_missing_fields: bool = True
    loose_numbers: bool = True
    options: dict[str, str] = field(default_factory=dict)
    event_time: str | None = None
    delay_seconds: int = 0

    def __post_init__(self) -> None:
        if self.connector not in CONNECTORS:
            raise ValueError(f"connector must be one of {CONNECTORS}")
        if self.format != "json":
            raise ValueError("only the json format is supported")

    def messages(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """Raw messages as ``msgOffset, value``, from the earliest offset."""
        if self.connector == "kafka":
            reader = spark.readStream if streaming else spark.read
            df = (reader.format("kafka").option("kafka.bootstrap.servers", self.location)
                  .option("subscribe", self.topic).option("startingOffsets", "earliest")
                  .options(**self.options).load())
            return df.select(F.col("offset").alias("msgOffset"),
                             F.col("value").cast("string").alias("value"))
        if self.connector == "files":
            reader = spark.readStream if streaming else spark.read
            return reader.format("text").options(**self.options).load(self.location).select(
                F.lit(None).cast("bigint").alias("msgOffset"), "value")
        reader = (spark.readStream.schema(MESSAGE_SCHEMA) if streaming
                  else spark.read.schema(MESSAGE_SCHEMA))
        df = reader.options(**self.options).parquet(self.location)
        return df.where(F.col("topic") == self.topic).select("msgOffset", "value")

    def decode(self, messages: DataFrame) -> DataFrame:
        """Readable messages decoded into the declared fields, ``msgOffset`` first."""
        obj = J.with_object(messages, readable_only=True)
        scalars = LOOSE_SCALARS if self.loose_numbers else STRICT_SCALARS
        out = obj.select("msgOffset", *decode_fields(F.col("obj"), self.schema, scalars))
        if not self.allow_missing_fields:
            present = F.lit(True)
            for f in self.schema.fields:
                present = present & J.field(F.col("obj"), f.name).isNotNull()
            out = obj.where(present).select("msgOffset",
                                            *decode_fields(F.col("obj"), self.schema, scalars))
        return out

    def read(self, spark: SparkSession, streaming: bool = False) -> DataFrame:
        """The decoded topic; a stream gets ``event_time`` as its watermarked column."""
        df = self.decode(self.messages(spark, streaming))
        if streaming and self.event_time:
            df = promote_event_time(df, self.event_time, self.delay_seconds)
        return df

    def register(self, spark: SparkSession, name: str, streaming: bool = False) -> DataFrame:
        """Register the decoded topic as the append-only table ``name``."""
        df = self.read(spark, streaming)
        df.createOrReplaceTempView(name)
        return df


def unreadable(messages: DataFrame) -> DataFrame:
    """Messages set aside because their value is not one JSON object."""
    parsed = J.with_object(messages)
    return parsed.withColumn("reason", J.quarantine_reason("value", F.col("obj"))).where(
        F.col("reason").isNotNull()).drop("obj")
