"""Named jobs on small tables built here, against hand-derived or brute-force results.

Every message, reading and key-value write below is made up for the test; the
messages include truncated text, bare words, arrays, numbers given as text,
wrong-case field names and timestamps in several forms.
"""

from __future__ import annotations

import datetime as dt
import json
import zoneinfo
from collections import defaultdict

import pytest

from chargeflow.plans import clock, messages, publish, topics
from chargeflow.sources.tables import SCHEMAS

UTC = dt.timezone.utc

CHARGING = [
    (1, '{"UptTimeMs":1717375970398,"BillID":"BL-1","SOC":0.5,"HighestVoltage":350.0}'),
    (2, '  {"UptTimeMs":"1717375970","BillID":"BL-1","SOC":"0.6","HighestVoltage":"n/a",'
        '"Cells":[{"v":3.5,"t":20},null,{"v":"x"}],"Fw":"aGk="}\n'),
    (3, '{"UptTimeMs":1717375970.9,"billid":"BL-2","SOC":null}'),
    (4, '{"UptTimeMs":"2024-06-03T07:22:32Z","BillID":"BL-2","SOC":0.7,"HighestVoltage":1,'
        '"Cells":[],"Fw":"!!"}'),
    (5, '{"UptTimeMs":"2024-06-03T07:22:32+08:00","BillID":5,"SOC":"0.8"}'),
    (6, "PING"),
    (7, ""),
    (8, '{"UptTimeMs":1717375970398,"BillID":"BL-1","SOC":0.5'),
    (9, "[1,2]"),
    (10, '{"BillID":"","SOC":0.9,"UptTimeMs":1}'),
]
BILL_OPEN = [
    (11, '{"BillID":"BL-1","PileId":"CP-1","OpenDate":"2024-06-05","OpenTime":"08:59:38Z",'
         '"Tariff":"0.96"}'),
    (12, '{"BillID":"BL-2","PileId":"CP-2","OpenDate":"2024/06/05","OpenTime":"08:59:38.5Z",'
         '"Tariff":0.5}'),
    (13, '{"BillID":"BL-3","OpenDate":"2024-02-30","OpenTime":"24:00:00Z","Tariff":"x"}'),
]
SAMPLE_EPOCH = [
    (20, '{"UptTime":1552874497000,"UptTimeStr":"2019-03-18T10:01:37Z","Name":"zhangsan",'
         '"Hight":10,"AB":2}'),
    (21, '{"UptTime":"1552874557000","Name":"li电","Hight":"10.7","AB":2.9}'),
    (22, '{"UptTimeStr":"x","Name":"no time"}'),
    (23, '{"UptTime":"n/a","Name":"bad"}'),
    (24, "PING"),
]
SCHEMA_DOC = ('{"type":"object","properties":{"UptTimeMs":{"type":"integer"},'
              '"BillID":{"type":"string"},"SOC":{"type":"number"},'
              '"HighestVoltage":{"type":"number"},"Cells":{"type":"array","items":'
              '{"type":"object","properties":{"v":{"type":"number"},"t":{"type":"integer"}}}},'
              '"Fw":{"type":"string","contentEncoding":"base64"}},'
              '"required":["UptTimeMs","BillID"]}')

T0 = 1_717_372_800_000  # 2024-06-03 00:00 UTC
BMS = [  # ingestSeq, arrivalMs, id, billId, uptTime, uptTimeStr, soc, tMax, tMaxCode, kwhMeter
    (1, T0 + 1000, "CP-1", "BL-1", T0 + 500, None, 0.10, 30.0, "T01", 10.0),
    (2, T0 + 2000, "CP-1", "BL-1", T0 + 30_500, "2024-06-03T08:00:30Z", None, 31.0, "T02 ", 10.5),
    (2, T0 + 2000, "CP-1", "BL-1", T0 + 30_500, "2024-06-03T08:00:30Z", None, 31.0, "T02 ", 10.5),
    (3, T0 + 3000, "CP-1", "BL-1", T0 + 500, None, 0.10, 30.0, "T01", 10.0),
    (4, T0 + 900_000, "cp-1", "BL-2", T0 + 61_000, None, 52.0, 6553.5, "t07", None),
    (5, T0 + 5000, "CP-1", "BL-1", T0 + 20_123, None, 0.12, None, None, 10.2),
]
METER = [(1, T0 + 1000, "CP-1", "BL-1", T0 + 10_000, 10.0),
         (2, T0 + 61_000, "CP-1", "BL-1", T0 + 70_000, 11.0)]
PILE = [(1, T0 + 1000, "CP-1", "BL-1", T0 + 5_000, 7000.0, 20.0, 0.0)]
KV = [(1, T0, "CP-1", "IDLE"), (2, T0, " CP-1", "Charging "), (4, T0 + 5, "CP-1", None),
      (3, T0 + 9, "CP-1", "FAULT"), (5, T0 + 1, "cp-1", '{"a":1}'), (6, T0 + 2, "CP-2", "IDLE")]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tiny"))
    msgs = ([(o, "charging", None, v, T0 + o) for o, v in CHARGING]
            + [(o, "bill_open", None, v, T0 + o) for o, v in BILL_OPEN]
            + [(o, "sample_epoch", None, v, T0 + o) for o, v in SAMPLE_EPOCH])
    kv = [(seq, ms, key, value) for seq, ms, key, value in KV]
    data = {"charge_messages": msgs, "bms_readings": BMS, "meter_readings": METER,
            "pile_readings": PILE, "kv_writes": kv,
            "topic_schemas": [("charging", SCHEMA_DOC)], "events": []}
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")
    return root


def rows_by(df, key="msgOffset"):
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in df.collect()}


def test_plain_decode(spark, tiny):
    got = rows_by(messages.charging_decode(spark, tiny))
    assert got[1] == (1717375970398, "BL-1", 0.5, 350.0)
    assert got[2] == (None, "BL-1", None, None)
    assert got[3] == (None, None, None, None)
    assert got[4] == (None, "BL-2", 0.7, 1.0)
    assert got[5] == (None, None, None, None)
    assert all(got[o] == (None, None, None, None) for o in (6, 7, 8, 9))
    assert got[10] == (1, "", 0.9, None)


def test_strict_decode_reports_first_error(spark, tiny):
    got = rows_by(messages.charging_decode_strict(spark, tiny))
    assert got[1] == (1717375970398, "BL-1", 0.5, 350.0, None)
    assert got[2] == (None, None, None, None, "bad:HighestVoltage")
    assert got[3] == (None, None, None, None, "missing:BillID")
    assert got[4][-1] == "bad:UptTimeMs" and got[5][-1] == "bad:UptTimeMs"
    assert all(got[o][-1] == "malformed" for o in (6, 7, 8, 9))
    assert got[10] == (None, None, None, None, "missing:HighestVoltage")


def test_loose_decode(spark, tiny):
    got = rows_by(messages.charging_coerce_scalars(spark, tiny))
    assert sorted(got) == [1, 2, 3, 4, 5, 10]
    assert got[2] == (1717375970, "BL-1", 0.6, None)
    assert got[3] == (1717375970, None, None, None)
    assert got[5] == (None, "5", 0.8, None)


def test_mixed_timestamps(spark, tiny):
    got = rows_by(messages.charging_mixed_timestamps(spark, tiny))
    assert got[1][1] == "ok" and got[2][1] == "ok" and got[4][1] == "ok"
    assert [got[o][1] for o in (3, 5, 10)] == ["rejected"] * 3
    assert got[2][0] == dt.datetime.fromtimestamp(1717375970)
    assert got[4][0] == dt.datetime(2024, 6, 3, 7, 22, 32, tzinfo=UTC).astimezone().replace(
        tzinfo=None)
    assert got[3][0] is None and got[5][0] is None


def test_nested_decode_and_cells(spark, tiny):
    got = rows_by(messages.charging_decode_nested(spark, tiny))
    cells = got[2][1]
    assert [(c.v, c.t) if c is not None else None for c in cells] == [(3.5, 20), None,
                                                                      (None, None)]
    assert bytes(got[2][2]) == b"hi"
    assert got[4][1] == [] and got[4][2] is None and got[1][1] is None
    readings = sorted(tuple(r) for r in messages.charging_cell_readings(spark, tiny).collect())
    assert readings == [(2, "BL-1", 1, 3.5, 20), (2, "BL-1", 3, None, None)]


def test_latest_soc_and_bill_open(spark, tiny):
    latest = {r.billId: (r.soc, r.msgOffset) for r in messages.bill_latest_soc(spark, tiny)
              .collect()}
    assert latest == {"BL-1": (0.6, 2), "BL-2": (0.7, 4)}
    opened = rows_by(messages.bill_open_dates_times(spark, tiny))
    assert opened[11] == ("BL-1", "CP-1", dt.date(2024, 6, 5), 32378, 0.96)
    assert opened[12] == ("BL-2", "CP-2", None, None, 0.5)
    assert opened[13] == ("BL-3", None, None, None, None)


def test_schema_document_and_declared_table(spark, tiny):
    doc = rows_by(messages.decode_by_schema_document(spark, tiny))
    assert sorted(doc) == [1, 2, 4, 5, 10]
    assert doc[2][:4] == (None, "BL-1", None, None) and bytes(doc[2][5]) == b"hi"
    assert [(c.v, c.t) if c else None for c in doc[2][4]] == [(3.5, 20), None, (None, None)]
    declared = rows_by(topics.declared_charging_table(spark, tiny))
    assert declared == {1: (1717375970398, "BL-1", 0.5, 350.0),
                        2: (1717375970, "BL-1", 0.6, None), 3: (1717375970, None, None, None),
                        4: (None, "BL-2", 0.7, 1.0), 5: (None, None, 0.8, None),
                        10: (1, "", 0.9, None)}


def test_sample_epoch_views_and_function(spark, tiny):
    got = rows_by(topics.sample_epoch_sql_time_function(spark, tiny))
    assert sorted(got) == [20, 21]
    assert got[20][1:] == ("2019-03-18T10:01:37Z", "zhangsan", 10, 2)
    assert got[21][1:] == (None, "li电", 10, 2)
    assert got[20][0] == dt.datetime.fromtimestamp(1552874497)
    scanned = rows_by(topics.sample_epoch_topic_scan_job(spark, tiny))
    assert scanned == {20: (1552874497000, "2019-03-18T10:01:37Z", "zhangsan", 10, 2),
                       21: (1552874557000, None, "li电", 10, 2)}


def test_charging_topic_scan(spark, tiny):
    got = rows_by(topics.charging_topic_scan_job(spark, tiny))
    assert sorted(got) == [1, 2, 3, 4, 5, 10]
    assert got[1][0] == 1717375970398 and got[1][-1] == "2024-06-03 00:52:50"
    assert got[2][0] == 1717375970 and got[2][-1] == "1970-01-20 21:02:55"
    assert got[3][0] is None and got[3][-1] is None


def test_time_text_of_readings(spark, tiny):
    zoned = {r.ingestSeq: r.zoned for r in clock.shanghai_zoned_text(spark, tiny).collect()}
    sh = zoneinfo.ZoneInfo("Asia/Shanghai")
    for seq, _, _, _, ms, *_ in BMS:
        t = dt.datetime.fromtimestamp(ms / 1000, sh)
        frac = f"{ms % 1000:03d}".rstrip("0")
        want = t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{frac}" if frac else "") + \
            "+08:00[Asia/Shanghai]"
        assert zoned[seq] == want
    stamps = clock.reading_timestamps(spark, tiny).collect()
    assert len(stamps) == len(BMS)
    assert all(int(r.uptTs.replace(tzinfo=None).timestamp() * 1000) == r.uptTime
               for r in stamps)


def test_topic_folder_round_trip_through_a_declared_source(spark, tiny, work_dir):
    from pyspark.sql import types as T

    from chargeflow.sources import tables
    from chargeflow.sources.topics import TopicSource
    from chargeflow.streaming.eventtime import event_time_column

    folder = f"{work_dir}/topic"
    publish.publish(tables.bms(spark, tiny), folder)
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("ingestSeq", "uptTime")]
                          + [T.StructField("tMaxCode", T.StringType()),
                             T.StructField("soc", T.DoubleType())])
    source = TopicSource("files", folder, "readings", schema, event_time="uptTime")
    got = sorted(tuple(r)[1:] for r in source.read(spark).collect())
    assert got == sorted((r[0], r[4], r[8], r[6]) for r in BMS)
    stream = source.read(spark, streaming=True)
    assert stream.isStreaming and event_time_column(stream) == "uptTime"
