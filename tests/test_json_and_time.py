"""Decoder and time-text rules on hand-written messages.

The messages and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chargeflow.functions import json as J
from chargeflow.functions.schema_doc import decode_value, schema_from_document
from chargeflow.functions.time import iso_zoned_text, rfc3339_utc_to_ms, unix_time_text
from chargeflow.plans import messages
from pyspark.sql import types as T


def values(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, value STRING")


def decoded(spark, reader, *texts):
    df = values(spark, *texts).withColumn("obj", J.parse_object("value"))
    out = df.select("i", reader(J.field(F.col("obj"), "a")).alias("a")).orderBy("i")
    return [r.a for r in out.collect()]


def test_parse_object_and_quarantine(spark):
    df = values(spark, '{"a":1}', '  {"a":1}\n', "{x", "PING", "", "   ", "[1]", "3", "{}")
    got = [(r.ok, r.reason) for r in df.select(
        J.parse_object("value").isNotNull().alias("ok"),
        J.quarantine_reason("value").alias("reason")).collect()]
    assert got == [(True, None), (True, None), (False, "malformed"), (False, "malformed"),
                   (False, "empty"), (False, "empty"), (False, "malformed"),
                   (False, "malformed"), (True, None)]


def test_strict_integer_reader(spark):
    got = decoded(spark, J.read_long, "{}", '{"A":1}', '{"a":null}', '{"a":1,"z":2}',
                  '{"a":"10"}', '{"a":1.9}', '{"a":true}')
    assert got == [None, None, None, 1, None, None, None]


def test_loose_integer_reader(spark):
    got = decoded(spark, J.coerce_long, '{"a":"10"}', '{"a":1.9}', '{"a":-1.9}', '{"a":"x"}',
                  '{"a":" 12"}', '{"a":"-3.5"}', '{"a":1e3}', '{"a":true}')
    assert got == [10, 1, -1, None, None, -3, 1000, None]


def test_loose_double_and_string(spark):
    assert decoded(spark, J.coerce_double, '{"a":"0.43"}', '{"a":"n/a"}', '{"a":2}',
                   '{"a":"2024-06-03"}') == [0.43, None, 2.0, None]
    assert decoded(spark, J.coerce_string, '{"a":"x"}', '{"a":12}', '{"a":null}',
                   '{"a":[1]}') == ["x", "12", None, None]


def test_base64_reader(spark):
    got = decoded(spark, J.read_base64, '{"a":"aGk="}', '{"a":"aGk"}', '{"a":"!!!!"}',
                  '{"a":5}')
    assert [bytes(b) if b is not None else None for b in got] == [b"hi", None, None, None]


def test_nested_array_of_structs(spark):
    dtype = T.ArrayType(T.StructType([T.StructField("b", T.LongType())]))
    got = decoded(spark, lambda v: decode_value(v, dtype), '{"a":[{"b":1},null]}',
                  '{"a":[]}', '{"a":"x"}', '{"a":[{"b":"1"},3]}')
    assert [None if g is None else [None if e is None else e.b for e in g] for g in got] == [
        [1, None], [], None, [None, None]]


def test_schema_document_mapping():
    schema, required = schema_from_document(
        '{"type":"object","properties":{"n":{"type":"integer"},"x":{"type":"number"},'
        '"s":{"type":"string"},"b":{"type":"string","contentEncoding":"base64"},'
        '"arr":{"type":"array","items":{"type":"object","properties":{"v":{"type":"number"}}}}},'
        '"required":["n"]}')
    assert [f.name for f in schema.fields] == ["n", "x", "s", "b", "arr"]
    assert schema.simpleString() == (
        "struct<n:bigint,x:double,s:string,b:binary,arr:array<struct<v:double>>>")
    assert required == ["n"]


def test_epoch_and_text_times_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1552874497000, "2019-03-18T02:01:37Z"),
                                    (1552874497120, "2019-03-18T02:01:37.12Z"),
                                    (1552874497000, "2019-03-18T10:01:37+08:00")],
                                   "ms BIGINT, t STRING")
        rows = df.select(unix_time_text("ms").alias("u"),
                         iso_zoned_text("ms", "Asia/Shanghai").alias("z"),
                         rfc3339_utc_to_ms("t").alias("p")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].u == "2019-03-18 02:01:37"
    assert rows[0].z == "2019-03-18T10:01:37+08:00[Asia/Shanghai]"
    assert rows[1].z == "2019-03-18T10:01:37.12+08:00[Asia/Shanghai]"
    assert [r.p for r in rows] == [1552874497000, 1552874497120, None]


def test_sample_text_windows(spark):
    """Five text-time messages (made up for the test) in 10 s and 10 min windows."""
    from chargeflow.functions.time import window_start
    times = ["10:01:37", "10:02:37", "10:11:37", "10:21:37", "10:32:37"]
    df = spark.createDataFrame([(f"2019-03-18T{t}Z",) for t in times], "t STRING")
    ms = rfc3339_utc_to_ms("t")
    out = df.select(window_start(ms, 10_000).alias("s10"), window_start(ms, 600_000).alias("s600"))
    starts = [(dt.datetime.fromtimestamp(r.s10 / 1000, dt.timezone.utc).strftime("%H:%M:%S"),
               dt.datetime.fromtimestamp(r.s600 / 1000, dt.timezone.utc).strftime("%H:%M"))
              for r in out.collect()]
    assert starts == [("10:01:30", "10:00"), ("10:02:30", "10:00"), ("10:11:30", "10:10"),
                      ("10:21:30", "10:20"), ("10:32:30", "10:30")]


def test_only_one_whole_json_object_is_a_message(spark):
    # The messages are made up for the test.
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}],[2',
             '{"a":1},"end of message"', '[{"a":1}]', '{"a":', "", '{"a":"],["}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    read = {r["i"] for r in J.with_object(df, readable_only=True).select("i").collect()}
    assert read == {0, 1, 11}


def test_numeric_text_is_cut_and_checked_to_its_end(spark):
    # The messages are made up for the test.
    texts = ["0.99999999999", "-7.9", ".5", "+12", "10\\n", "1e3", "9223372036854775807.9"]
    df = J.with_fields(J.with_object(spark.createDataFrame(
        [(i, '{"n":"%s"}' % t) for i, t in enumerate(texts)], "i int, value string")), ["n"])
    found = [r["n"] for r in df.orderBy("i").select(J.read(J.coerce_long, "n").alias("n")).collect()]
    assert found == [0, -7, 0, 12, None, None, 9223372036854775807]


def test_number_in_a_text_field_keeps_its_spelling(spark):
    """The messages are made up for the test."""
    texts = ['{"a":10.50}', '{"a":1e3}', '{"a":"x "}', '{"a":null}', '{"A":7}', '{"a":true}',
             '{"s":"q\\\\\\" 1.0, \\\\\\"a\\\\\\":2.0","o":{"a":3.0},"a":-4.00}']
    df = J.with_object(spark.createDataFrame([(t,) for t in texts], "value STRING"))
    field = J.field(F.col("obj"), "a")
    got = df.select("value", J.coerce_string(field, None, J.field_text("value", "a")).alias("t"))
    assert {r.value: r.t for r in got.collect()} == dict(
        zip(texts, ["10.50", "1e3", "x ", None, None, None, "-4.00"]))


def test_schema_conformance_counts_fields_by_type(spark, tmp_path):
    """The messages are made up for the test: text numbers, nulls, a repeated field, a name in
    the wrong case, and text that is not one object."""
    doc = ('{"type":"object","properties":{"n":{"type":"integer"},"x":{"type":"number"},'
           '"it\'s":{"type":"string"}},"required":["n"]}')
    values = ['{"n":1,"x":1.5,"it\'s":"a"}', '{"n":2.0,"x":3}', '{"n":2.5,"x":"3"}', '{"N":1,"x":null}',
              '{"n":"1","n":1e3}', ' {"n":[1]} ', '{"n":1} {"n":1}', "[1]", ""]
    spark.createDataFrame([("t", doc), ("silent", doc)], "topic STRING, schemaDoc STRING") \
        .write.parquet(f"{tmp_path}/topic_schemas.parquet")
    spark.createDataFrame([(n, "t", None, v, 0) for n, v in enumerate(values)],
                          "msgOffset BIGINT, topic STRING, msgKey STRING, value STRING, "
                          "publishMs BIGINT").write.parquet(f"{tmp_path}/charge_messages.parquet")
    got = {tuple(r) for r in messages.topic_schema_conformance(spark, str(tmp_path)).collect()}
    assert got == {("t", "n", True, 6, 1, 0, 2, 3), ("t", "x", False, 6, 2, 1, 1, 2),
                   ("t", "it's", False, 6, 5, 0, 0, 1), ("silent", "n", True, 0, 0, 0, 0, 0),
                   ("silent", "x", False, 0, 0, 0, 0, 0), ("silent", "it's", False, 0, 0, 0, 0, 0)}
