"""SQL jobs over the message topics: registered functions, named views and
windowed SQL aggregates, in batch and over streams.

A message's watermark is the greatest event time of earlier kept messages in
offset order (minus the delay); a message is dropped when that watermark has
reached its window's last instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.functions import json as J
from chargeflow.functions.time import (ms_to_ntz, rfc3339_utc_to_ms, unix_time_text,
                                       window_start)
from chargeflow.operators.watermark import accepted, arrival_watermark
from chargeflow.plans.messages import CHARGING, CHARGING_SCHEMA, SAMPLE_EPOCH, SAMPLE_TEXT
from chargeflow.session import run_folder
from chargeflow.sources import tables
from chargeflow.sources.topics import TopicSource, unreadable
from chargeflow.streaming.eventtime import promote_event_time
from chargeflow.streaming.replay import ROWS_PER_BATCH, Replay, drain_to_files, open_replay, with_end_row

SAMPLE_EPOCH_SCHEMA = T.StructType([
    T.StructField("UptTime", T.LongType()), T.StructField("UptTimeStr", T.StringType()),
    T.StructField("Name", T.StringType()), T.StructField("Hight", T.IntegerType()),
    T.StructField("AB", T.LongType())])

SAMPLE_TEXT_SCHEMA = T.StructType([
    T.StructField("UptTime", T.TimestampType()), T.StructField("Name", T.StringType()),
    T.StructField("Hight", T.IntegerType()), T.StructField("AB", T.LongType())])

TIME_FUNCTION = "epoch_ms_to_timestamp"
MESSAGES_PER_BATCH = ROWS_PER_BATCH


def register_time_function(spark: SparkSession, name: str = TIME_FUNCTION) -> str:
    """Register a SQL scalar function from epoch ms to TIMESTAMP.

    It is a SQL-bodied function, so Catalyst inlines it: no Python runs per row.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ms BIGINT) RETURNS TIMESTAMP "
              "RETURN timestamp_millis(ms)")
    return name


def topic_rows(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return tables.messages(spark, data_dir).where(F.col("topic") == topic)


# sample_epoch -----------------------------------------------------------

def decode_sample_epoch(messages: DataFrame) -> DataFrame:
    """Readable sample_epoch messages with a time, decoded loosely into five fields."""
    src = TopicSource("table", "", SAMPLE_EPOCH, SAMPLE_EPOCH_SCHEMA)
    return src.decode(messages).where(F.col("UptTime").isNotNull())


def sample_epoch_sql_time_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch-time sample topic projected through SQL, where a registered scalar
    function turns UptTime into a timestamp."""
    decode_sample_epoch(topic_rows(spark, data_dir, SAMPLE_EPOCH)).createOrReplaceTempView(
        "sample_epoch_messages")
    fn = register_time_function(spark)
    return spark.sql(f"SELECT msgOffset, {fn}(UptTime) AS UptTime, UptTimeStr, Name, Hight, AB "
                     "FROM sample_epoch_messages")


# sample_text ------------------------------------------------------------

def decode_sample_text(messages: DataFrame) -> DataFrame:
    """Readable sample_text messages with RFC 3339 UTC time ``t`` (epoch ms), Name, Hight."""
    obj = J.with_object(messages, readable_only=True)
    obj = obj.select("msgOffset", "value",
                     rfc3339_utc_to_ms(J.read_string(J.field(F.col("obj"), "UptTime"))).alias("t"),
                     J.read_string(J.field(F.col("obj"), "Name")).alias("Name"),
                     J.coerce_int(J.field(F.col("obj"), "Hight")).alias("Hight"))
    return obj.where(F.col("t").isNotNull())


def on_time_messages(decoded: DataFrame, size_ms: int, delay_ms: int = 0) -> DataFrame:
    """Decoded messages with event time ``t`` that enter their window of ``size_ms``, by the
    watermark each one meets in offset order."""
    seen = arrival_watermark(decoded, "t", "msgOffset", None, delay_ms=delay_ms)
    return seen.where(accepted("watermarkMs", window_start("t", size_ms) + size_ms))


def sample_text_window_max(spark: SparkSession, data_dir: str, size_ms: int) -> DataFrame:
    """Highest Hight per Name in tumbling windows of ``size_ms``, over messages not
    dropped by the zero-delay watermark, as a windowed SQL aggregate."""
    kept = on_time_messages(decode_sample_text(topic_rows(spark, data_dir, SAMPLE_TEXT)), size_ms)
    kept.withColumn("ts", F.timestamp_millis("t")).createOrReplaceTempView("sample_text_kept")
    return spark.sql(f"""
        SELECT unix_millis(window.start) AS windowStartMs, Name, max(Hight) AS maxHight
        FROM sample_text_kept GROUP BY window(ts, '{size_ms} milliseconds'), Name""")


def sample_text_ten_second_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch definition of ``sample_text_ten_second_max_job``."""
    return sample_text_window_max(spark, data_dir, 10_000)


def sample_text_ten_minute_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest Hight per Name in 10 minute windows, labelled by window start."""
    return sample_text_window_max(spark, data_dir, 600_000)


SAMPLE_TEXT_TEN_MINUTE_MAX_SQL = """
WITH m AS (SELECT msgOffset, try_cast(trim(value, ' \t\n\r') AS JSON) AS j
           FROM charge_messages WHERE topic = 'sample_text'),
o AS (SELECT * FROM m WHERE json_type(j) = 'OBJECT'),
d AS (SELECT msgOffset, json_extract_string(j, '$."UptTime"') AS u,
             CASE WHEN json_type(j, '$."Name"') = 'VARCHAR' THEN json_extract_string(j, '$."Name"') END AS Name,
             CASE WHEN json_type(j, '$."Hight"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN TRY_CAST(trunc(CAST(json_extract(j, '$."Hight"') AS DOUBLE)) AS INTEGER)
                  WHEN json_type(j, '$."Hight"') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string(j, '$."Hight"'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                    THEN TRY_CAST(trunc(CAST(json_extract_string(j, '$."Hight"') AS DECIMAL(38, 9))) AS INTEGER) END AS Hight
      FROM o WHERE json_type(j, '$."UptTime"') = 'VARCHAR'),
t AS (SELECT *, epoch_ms(strptime(regexp_replace(u, 'Z$', ''), ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f'])) AS t
      FROM d WHERE regexp_full_match(u, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z')),
w AS (SELECT *, max(t) OVER (ORDER BY msgOffset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM t WHERE t IS NOT NULL)
SELECT t - t % 600000 AS windowStartMs, Name, max(Hight) AS maxHight
FROM w WHERE wm IS NULL OR wm < t - t % 600000 + 600000 - 1 GROUP BY 1, 2
"""


def on_time_topic(spark: SparkSession, data_dir: str, folder: str, topic: str, decode,
                  end_message: Column, size_ms: int, delay_ms: int = 0) -> Replay:
    """The messages of ``topic`` that enter their window, prepared for replay.

    ``end_message`` is the text of a last message at time ``t``, which closes the windows that
    are open when the input ends and belongs to none of them.
    """
    def build() -> DataFrame:
        decoded = decode(topic_rows(spark, data_dir, topic))
        kept = with_end_row(on_time_messages(decoded, size_ms, delay_ms), decoded, "t",
                            "msgOffset", 2 * size_ms + delay_ms)
        return kept.select("msgOffset", F.lit(topic).alias("topic"),
                           F.coalesce("value", end_message).alias("value"))

    return open_replay(spark, f"{folder}/source", build, ["msgOffset"],
                       topic_rows(spark, data_dir, topic), MESSAGES_PER_BATCH)


def sample_text_ten_second_max_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                                   stop_after: int | None = None) -> DataFrame:
    """Streaming SQL job: highest Hight per Name in 10 s windows, labelled by start,
    with UptTime declared as event time with a zero-delay watermark."""
    folder = folder or run_folder(spark, "sample_text_ten_second_max_job")
    end_time = F.date_format(ms_to_ntz("t"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    replay = on_time_topic(spark, data_dir, folder, SAMPLE_TEXT, decode_sample_text,
                           F.to_json(F.struct(end_time.alias("UptTime"))), 10_000)
    TopicSource("table", replay.data_path, SAMPLE_TEXT, SAMPLE_TEXT_SCHEMA, event_time="UptTime",
                options=replay.options()).register(spark, "sample_text_stream", streaming=True)
    windows = spark.sql("""
        SELECT unix_millis(window.start) AS windowStartMs, Name, max(Hight) AS maxHight
        FROM sample_text_stream GROUP BY window(UptTime, '10 seconds'), Name""")
    return drain_to_files(windows, folder, stop_after=stop_after)


# charging ---------------------------------------------------------------

def decode_charging_time(messages: DataFrame) -> DataFrame:
    """Readable charging messages with a time ``t`` (epoch ms), BillID and SOC."""
    obj = J.with_object(messages, readable_only=True)
    return obj.select("msgOffset", "value",
                      J.long_or_digits(J.field(F.col("obj"), "UptTimeMs")).alias("t"),
                      J.read_string(J.field(F.col("obj"), "BillID")).alias("BillID"),
                      J.coerce_double(J.field(F.col("obj"), "SOC")).alias("SOC"),
                      ).where(F.col("t").isNotNull())


def charging_topic_second_max_by_bill_job(spark: SparkSession, data_dir: str,
                                          folder: str | None = None,
                                          stop_after: int | None = None) -> DataFrame:
    """Streaming SQL job: highest SOC per bill per 1 s window, labelled by the window end.

    A registered SQL function makes UptTimeMs a timestamp, and a named view promotes it to
    event time with a 10 s watermark delay.
    """
    folder = folder or run_folder(spark, "charging_topic_second_max_by_bill_job")
    replay = on_time_topic(spark, data_dir, folder, CHARGING, decode_charging_time,
                           F.to_json(F.struct(F.col("t").alias("UptTimeMs"))), 1_000, 10_000)
    TopicSource("table", replay.data_path, CHARGING, CHARGING_SCHEMA,
                options=replay.options()).register(spark, "charging_stream", streaming=True)
    fn = register_time_function(spark)
    timed = spark.sql(f"SELECT {fn}(UptTimeMs) AS UptTimeMs, BillID, SOC FROM charging_stream")
    promote_event_time(timed, "UptTimeMs", 10).createOrReplaceTempView("charging_rowtime")
    windows = spark.sql("""
        SELECT unix_millis(window.end) AS windowEndMs, BillID, max(SOC) AS maxSOC
        FROM charging_rowtime GROUP BY window(UptTimeMs, '1 second'), BillID""")
    return drain_to_files(windows, folder, stop_after=stop_after)


def charging_second_max_by_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch definition of ``charging_topic_second_max_by_bill_job``."""
    decoded = decode_charging_time(topic_rows(spark, data_dir, CHARGING))
    end = window_start("t", 1_000) + 1_000
    return (on_time_messages(decoded, 1_000, 10_000).withColumn("windowEndMs", end)
            .groupBy("windowEndMs", "BillID").agg(F.max("SOC").alias("maxSOC")))


def declared_charging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charging topic declared in one descriptor, registered as a named
    append-only table and queried with SQL."""
    source = TopicSource(connector="table", location=tables.table_path(data_dir, "charge_messages"),
                         topic=CHARGING, schema=CHARGING_SCHEMA, allow_missing_fields=True)
    source.register(spark, "charging_topic")
    return spark.sql("SELECT * FROM charging_topic")


def scan_charging(messages: DataFrame) -> DataFrame:
    """Readable charging messages with the declared four fields and the epoch time as text."""
    obj = J.with_object(messages, readable_only=True)
    o = F.col("obj")
    return obj.select(
        "msgOffset", J.long_or_digits(J.field(o, "UptTimeMs")).alias("UptTimeMs"),
        J.read_string(J.field(o, "BillID")).alias("BillID"),
        J.coerce_double(J.field(o, "SOC")).alias("SOC"),
        J.coerce_double(J.field(o, "HighestVoltage")).alias("HighestVoltage"),
    ).withColumn("uptTimeText", unix_time_text("UptTimeMs"))


def topic_stream(spark: SparkSession, data_dir: str, topic: str, folder: str) -> DataFrame:
    """All messages of ``topic`` as a stream in offset order, from the earliest."""
    messages = topic_rows(spark, data_dir, topic)
    return open_replay(spark, f"{folder}/source", lambda: messages, ["msgOffset"], messages,
                       MESSAGES_PER_BATCH).stream(spark)


def charging_topic_scan_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                            stop_after: int | None = None) -> DataFrame:
    """Scan the charging topic from its earliest offset as a stream: readable messages are
    decoded and written with their epoch time as text, the rest go to ``folder``/aside."""
    folder = folder or run_folder(spark, "charging_topic_scan_job")
    messages = topic_stream(spark, data_dir, CHARGING, folder)
    drain_to_files(unreadable(messages), folder, "aside", stop_after=stop_after)
    return drain_to_files(scan_charging(messages), folder, stop_after=stop_after)


def sample_epoch_topic_scan_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                                stop_after: int | None = None) -> DataFrame:
    """Scan the epoch-time sample topic as a stream through two named SQL views, with event
    time from UptTime (zero delay).  Messages that are unreadable or have no time go to
    ``folder``/aside, with the reason."""
    folder = folder or run_folder(spark, "sample_epoch_topic_scan_job")
    messages = topic_stream(spark, data_dir, SAMPLE_EPOCH, folder)
    drain_to_files(without_time(messages), folder, "aside", stop_after=stop_after)
    decode_sample_epoch(messages).createOrReplaceTempView("sample_epoch_topic")
    rows = spark.sql("""SELECT msgOffset, UptTime, UptTimeStr, Name, Hight, AB,
                               timestamp_millis(UptTime) AS eventTime FROM sample_epoch_topic""")
    promote_event_time(rows, "eventTime").createOrReplaceTempView("sample_epoch_rows")
    return drain_to_files(spark.table("sample_epoch_rows"), folder,
                          stop_after=stop_after).drop("eventTime")


def without_time(messages: DataFrame) -> DataFrame:
    """Sample messages set aside: 'empty', 'malformed' or, without a readable UptTime, 'no time'."""
    parsed = J.with_object(messages)
    time = J.coerce_long(J.field(F.col("obj"), "UptTime"))
    reason = F.coalesce(J.quarantine_reason("value", F.col("obj")),
                        F.when(time.isNull(), F.lit("no time")))
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("obj")
