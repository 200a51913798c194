"""Jobs over the raw JSON message topic ``charge_messages``.

Every message is parsed once into a VARIANT (``try_parse_json`` on the trimmed
text); fields are then read by exact name with the JSON-type checks of
``chargeflow.functions.json``.  All of it is native expressions: no Python runs
per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeflow.functions import json as J
from chargeflow.functions.schema_doc import (LOOSE_SCALARS, decode_fields, has_required,
                                             schema_from_document)
from chargeflow.functions.time import rfc3339_utc_to_timestamp
from chargeflow.operators.dedup import first_arrival
from chargeflow.operators.latest import latest_by_key, lookup
from chargeflow.session import run_folder
from chargeflow.sources import tables
from chargeflow.sources.files import write_table

CHARGING = "charging"
BILL_OPEN = "bill_open"
SAMPLE_EPOCH = "sample_epoch"
SAMPLE_TEXT = "sample_text"

CHARGING_SCHEMA = T.StructType([
    T.StructField("UptTimeMs", T.LongType()), T.StructField("BillID", T.StringType()),
    T.StructField("SOC", T.DoubleType()), T.StructField("HighestVoltage", T.DoubleType())])
CHARGING_FIELDS = [f.name for f in CHARGING_SCHEMA.fields]


def topic_objects(spark: SparkSession, data_dir: str, topic: str | None,
                  readable_only: bool = False) -> DataFrame:
    """Messages of ``topic`` (all topics when None) with ``obj``: the VARIANT of a
    message whose trimmed value is one JSON object, else NULL.  ``readable_only``
    keeps only such messages."""
    msgs = tables.messages(spark, data_dir)
    if topic is not None:
        msgs = msgs.where(F.col("topic") == topic)
    return J.with_object(msgs, readable_only=readable_only)


def _with_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """Add the raw VARIANT ``f_<name>`` and JSON kind ``k_<name>`` of each field."""
    return J.with_fields(df, names)


def charging_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain decode by exact field name; only the declared JSON type fills a column."""
    df = _with_fields(topic_objects(spark, data_dir, CHARGING), CHARGING_FIELDS)
    return df.select("msgOffset", J.read(J.read_long, "UptTimeMs").alias("UptTimeMs"),
                     J.read(J.read_string, "BillID").alias("BillID"),
                     J.read(J.read_double, "SOC").alias("SOC"),
                     J.read(J.read_double, "HighestVoltage").alias("HighestVoltage"))


CHARGING_DECODE_SQL = """
WITH m AS (SELECT msgOffset, try_cast(trim(value, ' \t\n\r') AS JSON) AS t
           FROM charge_messages WHERE topic = 'charging'),
j AS (SELECT msgOffset, CASE WHEN json_type(t) = 'OBJECT' THEN t END AS o FROM m)
SELECT msgOffset,
  CASE WHEN json_type(o, '$."UptTimeMs"') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(o, '$."UptTimeMs"') AS BIGINT) END AS UptTimeMs,
  CASE WHEN json_type(o, '$."BillID"') = 'VARCHAR' THEN json_extract_string(o, '$."BillID"') END AS BillID,
  CASE WHEN json_type(o, '$."SOC"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(o, '$."SOC"') AS DOUBLE) END AS SOC,
  CASE WHEN json_type(o, '$."HighestVoltage"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(o, '$."HighestVoltage"') AS DOUBLE) END AS HighestVoltage
FROM j
"""


def charging_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict decode: the first malformed message, missing field or unreadable value
    is reported in ``error``; an explicit null passes."""
    df = _with_fields(topic_objects(spark, data_dir, CHARGING), CHARGING_FIELDS)
    readers = {"UptTimeMs": J.coerce_long, "BillID": J.read_string,
               "SOC": J.coerce_double, "HighestVoltage": J.coerce_double}
    df = df.withColumns({n: J.read(r, n) for n, r in readers.items()})
    df = df.withColumns({f"s_{n}": J.field_status(F.col(f"f_{n}"), F.col(n), F.col(f"k_{n}"))
                         for n in readers})
    error = F.when(F.col("obj").isNull(), F.lit("malformed"))
    for n in readers:
        s = F.col(f"s_{n}")
        error = error.when(s == "missing", F.lit(f"missing:{n}")).when(s == "bad", F.lit(f"bad:{n}"))
    df = df.withColumn("error", error)
    return df.select("msgOffset", *[F.when(F.col("error").isNull(), F.col(n)).alias(n)
                                    for n in readers], "error")


def charging_coerce_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose decode: numeric text and fractional integers are coerced to the declared type."""
    df = _with_fields(topic_objects(spark, data_dir, CHARGING, readable_only=True),
                      CHARGING_FIELDS)
    bill = J.coerce_string(F.col("f_BillID"), F.col("k_BillID"), J.field_text("value", "BillID"))
    return df.select("msgOffset", J.read(J.coerce_long, "UptTimeMs").alias("UptTimeMs"),
                     bill.alias("BillID"),
                     J.read(J.coerce_double, "SOC").alias("SOC"),
                     J.read(J.coerce_double, "HighestVoltage").alias("HighestVoltage"))


def mixed_time(v: Column, k: Column) -> Column:
    """The instant of a 13-digit epoch (ms), a 10-digit epoch (s) or RFC 3339 UTC text; else NULL."""
    t = F.try_variant_get(v, "$", "string")
    digits = (F.when(J.is_integer(k) & ~t.startswith("-"), t)
              .when(J.is_string(k) & t.rlike(J.DIGITS_TEXT), t))
    n = digits.try_cast("bigint")
    from_epoch = (F.when(F.length(digits) == 13, F.timestamp_millis(n))
                  .when(F.length(digits) == 10, F.timestamp_seconds(n)))
    return F.coalesce(from_epoch, F.when(J.is_string(k), rfc3339_utc_to_timestamp(t)))


def charging_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charging time in any of its forms; other forms and offsets are rejected."""
    df = _with_fields(topic_objects(spark, data_dir, CHARGING, readable_only=True),
                      ["UptTimeMs"])
    v = F.col("f_UptTimeMs")
    df = df.withColumn("uptTs", J.read(mixed_time, "UptTimeMs"))
    status = (F.when(v.isNull() | J.is_null(F.col("k_UptTimeMs")), F.lit("missing"))
              .when(F.col("uptTs").isNotNull(), F.lit("ok")).otherwise(F.lit("rejected")))
    return df.select("msgOffset", "uptTs", status.alias("status"))


OPEN_TIME_TEXT = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])Z\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def bill_open_dates_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill-open messages with the ISO open date and whole-second UTC time of day."""
    df = _with_fields(topic_objects(spark, data_dir, BILL_OPEN, readable_only=True),
                      ["BillID", "PileId", "OpenDate", "OpenTime", "Tariff"])
    df = df.withColumns({"_date": J.read(J.read_string, "OpenDate"),
                         "_time": J.read(J.read_string, "OpenTime")})
    date_text, time_text = F.col("_date"), F.col("_time")
    seconds = (F.regexp_extract(time_text, OPEN_TIME_TEXT, 1).cast("int") * 3600
               + F.regexp_extract(time_text, OPEN_TIME_TEXT, 2).cast("int") * 60
               + F.regexp_extract(time_text, OPEN_TIME_TEXT, 3).cast("int"))
    return df.select(
        "msgOffset", J.read(J.read_string, "BillID").alias("BillID"),
        J.read(J.read_string, "PileId").alias("PileId"),
        F.when(date_text.rlike(ISO_DATE_TEXT),
               F.try_to_date(date_text, "yyyy-MM-dd")).alias("OpenDate"),
        F.when(time_text.rlike(OPEN_TIME_TEXT), seconds).alias("openTimeSec"),
        J.read(J.coerce_double, "Tariff").alias("Tariff"))


def charging_cells(df: DataFrame) -> DataFrame:
    """The ``Cells`` field of charging objects as ``array<struct<v double, t int>>``:
    an object element gives a struct, any other element a NULL element."""
    cells = J.field(F.col("obj"), "Cells")

    def cell(e):
        return F.when(J.is_object(J.kind(e)), F.struct(
            J.read_double(J.field(e, "v")).alias("v"),
            F.when(J.is_number(J.kind(J.field(e, "t"))),
                   F.try_variant_get(J.field(e, "t"), "$", "int")).alias("t")))

    items = F.try_variant_get(cells, "$", "array<variant>")
    return df.withColumn("Cells", F.when(J.is_array(J.kind(cells)), F.transform(items, cell)))


def charging_decode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested parts of charging messages: the cell array and the base64 firmware bytes."""
    df = topic_objects(spark, data_dir, CHARGING, readable_only=True)
    df = charging_cells(df)
    return df.select("msgOffset", J.read_string(J.field(F.col("obj"), "BillID")).alias("BillID"),
                     "Cells", J.read_base64(J.field(F.col("obj"), "Fw")).alias("Fw"))


def charging_cell_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell reading of the charging messages, with its 1-based position."""
    df = charging_cells(topic_objects(spark, data_dir, CHARGING, readable_only=True))
    # the outer form keeps Spark from adding a size(Cells) > 0 filter that would decode
    # the cell array a second time; NULL cells, and the rows of empty arrays, drop below
    df = df.select("msgOffset", J.read_string(J.field(F.col("obj"), "BillID")).alias("BillID"),
                   F.posexplode_outer("Cells").alias("pos", "cell"))
    return df.where(F.col("cell").isNotNull()).select(
        "msgOffset", "BillID", (F.col("pos") + 1).alias("cellIndex"),
        F.col("cell.v").alias("v"), F.col("cell.t").alias("t"))


def bill_latest_soc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported state of charge per bill, by message offset."""
    df = _with_fields(topic_objects(spark, data_dir, CHARGING, readable_only=True),
                      ["BillID", "SOC"])
    df = df.select("msgOffset", J.read(J.read_string, "BillID").alias("billId"),
                   J.read(J.coerce_double, "SOC").alias("soc"))
    # validity is decided inside the aggregate: a filter on decoded fields would be
    # pushed under the projection and decode every message twice
    counts = F.col("soc").isNotNull() & (F.length("billId") > 0)
    latest = F.max_by(F.struct("soc", "msgOffset"), F.when(counts, F.col("msgOffset")))
    out = df.groupBy("billId").agg(latest.alias("_l"))
    return out.where(F.col("_l").isNotNull()).select(
        "billId", F.col("_l.soc").alias("soc"), F.col("_l.msgOffset").alias("msgOffset"))


def quarantined(msgs: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object, with the reason ('empty' or 'malformed')."""
    return (J.with_object(msgs).withColumn("reason", J.quarantine_reason("value", F.col("obj")))
            .where(F.col("reason").isNotNull())
            .select("msgOffset", "topic", "reason", "value"))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets aside every message that is not one JSON object into a quarantine table."""
    out = quarantined(tables.messages(spark, data_dir))
    return write_table(out, f"{run_folder(spark, 'message_quarantine')}/quarantine")


MESSAGE_QUARANTINE_SQL = """
WITH m AS (SELECT *, trim(value, ' \t\n\r') AS t FROM charge_messages)
SELECT msgOffset, topic, CASE WHEN t = '' THEN 'empty' ELSE 'malformed' END AS reason, value
FROM m WHERE t = '' OR coalesce(json_type(try_cast(t AS JSON)), '') <> 'OBJECT'
"""


def charging_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages published again under a new offset, reduced to their first offset;
    written as a table."""
    msgs = tables.messages(spark, data_dir)
    out = first_arrival(msgs, ["topic", "msgKey", "value"], ["msgOffset"])
    return write_table(out, f"{run_folder(spark, 'charging_message_dedup')}/messages")


CHARGING_MESSAGE_DEDUP_SQL = """
SELECT msgOffset, topic, msgKey, value, publishMs FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, msgKey, value ORDER BY msgOffset) AS rn
  FROM charge_messages) WHERE rn = 1
"""


def decode_by_schema_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging messages decoded by the JSON Schema document stored for the topic."""
    doc_row = (tables.topic_schemas(spark, data_dir).where(F.col("topic") == CHARGING)
               .select("schemaDoc").first())
    if doc_row is None:
        raise ValueError("no schema document for topic 'charging'")
    schema, required = schema_from_document(doc_row["schemaDoc"])
    df = topic_objects(spark, data_dir, CHARGING, readable_only=True)
    df = df.where(has_required(F.col("obj"), required))
    return df.select("msgOffset", *decode_fields(F.col("obj"), schema))


def decode_declared(df: DataFrame, schema: T.StructType, loose: bool = True) -> DataFrame:
    """Decode ``obj`` into the fields of a declared schema, keeping ``msgOffset``.

    With ``loose``, integers, numbers and numeric text fill numeric fields.
    """
    scalars = LOOSE_SCALARS if loose else None
    cols = decode_fields(F.col("obj"), schema, scalars) if scalars else \
        decode_fields(F.col("obj"), schema)
    return df.select("msgOffset", *cols)


def bill_cost_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, tariff, cost and settlement state of every bill that was metered or opened."""
    metered = tables.meter(spark, data_dir).groupBy("billId").agg(
        (F.max("kwhMeter") - F.min("kwhMeter")).alias("kwhUsed"))
    opened = _with_fields(topic_objects(spark, data_dir, BILL_OPEN, readable_only=True),
                          ["BillID", "Tariff"])
    opened = opened.select("msgOffset", J.read(J.read_string, "BillID").alias("billId"),
                           J.read(J.coerce_double, "Tariff").alias("tariff"))
    # A bill of "" gives no row: the test sits after the aggregate, so messages are parsed once.
    tariffs = opened.groupBy("billId").agg(
        F.max_by("tariff", F.when(F.col("tariff").isNotNull(), F.col("msgOffset")))
        .alias("tariff")).where(F.col("billId") != "")
    state = latest_by_key(tables.kv_writes(spark, data_dir), ["key"], "writeSeq", ["value"])
    priced = metered.join(tariffs, "billId", "full").withColumn(
        "cost", F.col("kwhUsed") * F.col("tariff"))
    return lookup(priced, state.select("key", F.col("value").alias("state")),
                  F.concat(F.lit("bill:"), F.col("billId"), F.lit(":state")), "key", ["state"])


BILL_COST_STATEMENT_SQL = r"""
WITH m AS (SELECT msgOffset, try_cast(trim(value, E' \t\n\r') AS JSON) AS t
           FROM charge_messages WHERE topic = 'bill_open'),
o AS (SELECT msgOffset, json_extract_string(t, '$."BillID"') AS billId,
             CASE WHEN json_type(t, '$."Tariff"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR (json_type(t, '$."Tariff"') = 'VARCHAR' AND regexp_full_match(
                        json_extract_string(t, '$."Tariff"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
                  THEN try_cast(json_extract_string(t, '$."Tariff"') AS DOUBLE) END AS tariff
      FROM m WHERE json_type(t) = 'OBJECT' AND json_type(t, '$."BillID"') = 'VARCHAR'),
p AS (SELECT billId, arg_max(tariff, msgOffset) FILTER (WHERE tariff IS NOT NULL) AS tariff
      FROM o WHERE billId <> '' GROUP BY 1),
u AS (SELECT billId, max(kwhMeter) - min(kwhMeter) AS kwhUsed FROM meter_readings GROUP BY 1),
kv AS (SELECT key, value FROM kv_writes
       QUALIFY row_number() OVER (PARTITION BY key ORDER BY writeSeq DESC) = 1)
SELECT billId, kwhUsed, tariff, kwhUsed * tariff AS cost, kv.value AS state
FROM u FULL JOIN p USING (billId) LEFT JOIN kv ON kv.key = 'bill:' || billId || ':state'
"""


def declared_fields(docs: DataFrame) -> DataFrame:
    """``topic, field, type, required`` of every top-level property of the JSON Schema
    documents in ``docs`` (``topic, schemaDoc``)."""
    doc = F.try_parse_json("schemaDoc")
    required = F.coalesce(F.try_variant_get(doc, "$.required", "array<string>"),
                          F.array().cast("array<string>"))
    properties = F.try_variant_get(doc, "$.properties", "map<string,variant>")
    return (docs.select("topic", required.alias("_required"),
                        F.explode(properties).alias("field", "_property"))
            .select("topic", "field", F.try_variant_get("_property", "$.type", "string").alias("type"),
                    F.array_contains("_required", F.col("field")).alias("required")))


def topic_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages of each topic leave out, null or mistype each declared field.

    Every message is taken apart once into its fields, which are counted by JSON type; the
    declared fields then look their counts up.  So the work does not grow with the number of
    declared fields, and documents are never collected.  A property without a type takes any.
    """
    declared = declared_fields(tables.topic_schemas(spark, data_dir))
    found = topic_objects(spark, data_dir, None, readable_only=True)
    # The empty name stands for the message itself, next to its fields.
    entries = F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.lit("").alias("key"),
                         F.lit(None).cast("variant").alias("value"))),
        F.transform(F.map_entries(F.try_variant_get("obj", "$", "map<string,variant>")),
                    lambda e: F.struct(F.lit(False).alias("whole"), e["key"].alias("key"),
                                       e["value"].alias("value"))))).alias("e")
    counts = (found.select("topic", entries)
              .select("topic", "e.whole", F.col("e.key").alias("field"),
                      J.json_type(F.col("e.value")).alias("found"))
              .groupBy("topic", "whole", "field", "found").agg(F.count(F.lit(1)).alias("n")))
    readable = counts.where("whole").select("topic", F.col("n").alias("readable"))
    fields = counts.where("NOT whole").select("topic", "field", "found", "n")
    given = F.col("found") != "null"
    fits = F.coalesce((F.col("found") == F.col("type")) | (
        (F.col("type") == "number") & (F.col("found") == "integer")), F.lit(True))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("bigint"))

    checked = (declared.join(fields, ["topic", "field"], "left")
               .groupBy("topic", "field", "required")
               .agg(total(~given).alias("nulls"),
                    total(given & ~fits).alias("mistyped"),
                    total(given & fits).alias("valid")))
    checked = checked.join(readable, "topic", "left").withColumn(
        "readable", F.coalesce("readable", F.lit(0).cast("bigint")))
    missing = F.col("readable") - F.col("nulls") - F.col("mistyped") - F.col("valid")
    return checked.select("topic", "field", "required", "readable", missing.alias("missing"),
                          "nulls", "mistyped", "valid")
