"""The cleaned charging topic against a plain pass over all messages."""

from __future__ import annotations

import datetime
import json
import re

from pyspark.sql import functions as F

from chargeflow.plans import clean_topic, topics
from chargeflow.sources import tables

FIELDS = ["UptTimeMs", "BillID", "SOC", "HighestVoltage"]


def time_ms(v):
    text = str(v) if isinstance(v, int) and not isinstance(v, bool) else v
    if not isinstance(text, str):
        return None
    if re.fullmatch("[0-9]{13}|[0-9]{10}", text):
        return int(text) * (1 if len(text) == 13 else 1000)
    form = re.fullmatch(r"([0-9-]{10}T[0-9:]{8})(\.[0-9]+)?Z", text)
    try:
        whole = datetime.datetime.fromisoformat(form[1] + "+00:00")
    except (TypeError, ValueError):
        return None
    return int(whole.timestamp()) * 1000 + int(((form[2] or ".") + "000")[1:4])


def number(v):
    if isinstance(v, str):
        return float(v) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def outcomes(messages):
    seen, found = set(), {}
    for offset, key, value in sorted(messages, key=lambda m: m[0]):
        try:
            message = json.loads(value.strip(" \t\r\n"))
        except ValueError:
            message = None
        fields = [None] * 4
        if not isinstance(message, dict):
            outcome = "malformed"
        elif (key, value) in seen:
            outcome = "repeat"
        else:
            seen.add((key, value))
            bill = message.get("BillID")
            got = [time_ms(message.get("UptTimeMs")), bill if isinstance(bill, str) and bill else None,
                   number(message.get("SOC")), number(message.get("HighestVoltage"))]
            outcome = "no_time" if got[0] is None else "no_bill" if got[1] is None else "clean"
            fields = got if outcome == "clean" else fields
        found[offset] = (outcome, *fields)
    return found


def test_every_message_gets_its_outcome_and_clean_ones_are_published_once(spark, small_dir, work_dir, monkeypatch):
    monkeypatch.setattr(topics, "MESSAGES_PER_BATCH", 150)
    messages = (tables.messages(spark, small_dir).where("topic = 'charging'")
                .select("msgOffset", "msgKey", "value").collect())
    want = outcomes(messages)
    clean_topic.charging_topic_clean_job(spark, small_dir, work_dir, stop_after=1)
    got = clean_topic.charging_topic_clean_job(spark, small_dir, work_dir).collect()
    assert len(got) == len(want)
    assert {r.msgOffset: tuple(r)[1:] for r in got} == want
    published = [json.loads(r.value) for r in spark.read.text(f"{work_dir}/topic/batch=*").collect()]
    key = lambda fields: json.dumps(fields)
    assert sorted((key([m[f] for f in FIELDS]) for m in published)) == sorted(
        key(list(fields)) for outcome, *fields in want.values() if outcome == "clean")
    aside = {r.msgOffset: r.outcome for r in spark.read.parquet(f"{work_dir}/aside/batch=*").collect()}
    assert aside == {o: w[0] for o, w in want.items() if w[0] not in ("clean", "repeat")}


def test_a_repeated_micro_batch_publishes_nothing_twice(spark, work_dir):
    """The messages are made up for the test; the last commit is undone as after a lost driver."""
    import pathlib

    good = '{"UptTimeMs": 1704067200000, "BillID": "b", "SOC": "0.5"}'
    rows = [(n, None if n else "k", v) for n, v in enumerate([good, good, good, "{", "{", '{"UptTimeMs": "1704067200"}'])]
    spark.createDataFrame(rows, "msgOffset BIGINT, msgKey STRING, value STRING").coalesce(1).write.parquet(f"{work_dir}/in")

    def run():
        stream = spark.readStream.schema("msgOffset BIGINT, msgKey STRING, value STRING").parquet(f"{work_dir}/in")
        return {r.msgOffset: r.outcome for r in clean_topic.clean_topic(stream, f"{work_dir}/job").collect()}

    want = dict(enumerate(["clean", "clean", "repeat", "malformed", "malformed", "no_bill"]))
    assert run() == want
    for commit in pathlib.Path(f"{work_dir}/job/checkpoint/commits").glob("*0*"):
        commit.unlink()
    assert run() == want
    assert spark.read.text(f"{work_dir}/job/topic/batch=*").where(F.col("value") != "").count() == 2
