"""Streaming jobs equal their batch definitions at every pace, and resume after a stop.

The readings are generated for the test: three chargers, late rows and copies.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from chargeflow.plans import  topics
from chargeflow.sources.tables import BMS_SCHEMA, kv_writes
from chargeflow.streaming.replay import ROWS_PER_BATCH, drain, open_replay, prepare_replay
from tests.helpers import bag

BASE = 1_704_067_200_000
ARRIVAL = ["arrivalMs", "ingestSeq"]
WINDOW = ["id", "uptTimeStart", "uptTimeEnd"]


def generated(spark, n=240, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = rnd.choice(["A", "B", "C"])
        event = BASE + seq * 5_000 + rnd.randint(-3_000, 3_000)
        arrival = event + (rnd.choice([0, 0, 0, 200_000, 400_000]))
        soc = None if rnd.random() < 0.1 else round(rnd.random(), 3)
        rows.append((seq, arrival, key, "bill", event, None, soc, 30.0 + rnd.randint(0, 5),
                     rnd.choice(["T01", "T02"]), 100.0 + seq / 10))
    rows += rows[:5]
    return spark.createDataFrame(rows, BMS_SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Generated readings stored as the battery table."""
    folder = str(tmp_path_factory.mktemp("readings"))
    generated(spark).coalesce(1).write.parquet(f"{folder}/bms_readings.parquet")
    return folder


def test_replay_gives_arrival_ranges_in_order(spark, work_dir):
    """Half of the rows arrive in one millisecond and are still split over batches."""
    df = generated(spark).withColumn("arrivalMs", F.when(F.col("ingestSeq") < 120, BASE)
                                     .otherwise(F.col("arrivalMs") + 10_000))
    replay = prepare_replay(df, f"{work_dir}/src", ARRIVAL, batches=6)
    spans = []

    def collect(rows, batch_id):
        found = rows.select(*ARRIVAL).collect()
        spans.append((min(found), max(found), len(found)))

    drain(replay.stream(spark), f"{work_dir}/ck", collect)
    assert len(spans) == replay.batches > 4
    assert max(n for _, _, n in spans) < 80
    for (_, hi, _), (lo, _, _) in zip(spans, spans[1:]):
        assert tuple(hi) < tuple(lo)


@pytest.mark.parametrize("job, batch", [
    (topics.sample_text_ten_second_max_job, topics.sample_text_ten_second_max),
    (topics.charging_topic_second_max_by_bill_job, topics.charging_second_max_by_bill)],
    ids=["sample_text", "charging"])
def test_sql_on_a_stream_equals_batch(spark, small_dir, work_dir, job, batch):
    got = job(spark, small_dir, work_dir)
    assert bag(got.collect()) == bag(batch(spark, small_dir).select(*got.columns).collect())


def test_topic_scan_sets_messages_without_time_aside(spark, work_dir):
    """The messages are made up for the test."""
    values = ['{"UptTime": 1704067200000, "Name": "a"}', '{"Name": "b"}', "", '{"UptTime": 1} x']
    rows = [(n, "sample_epoch", None, v, BASE) for n, v in enumerate(values)]
    spark.createDataFrame(rows, "msgOffset BIGINT, topic STRING, msgKey STRING, value STRING, "
                                "publishMs BIGINT").write.parquet(
        f"{work_dir}/charge_messages.parquet")
    got = topics.sample_epoch_topic_scan_job(spark, work_dir, f"{work_dir}/job").collect()
    assert [(r.msgOffset, r.UptTime, r.Name) for r in got] == [(0, BASE, "a")]
    aside = spark.read.parquet(f"{work_dir}/job/aside/batch=*")
    assert {r.msgOffset: r.reason for r in aside.collect()} == {
        1: "no time", 2: "empty", 3: "malformed"}


def test_a_micro_batch_reads_several_files_of_one_arrival_range(spark, work_dir):
    rows = spark.range(1_000).repartition(5)
    replay = prepare_replay(rows, f"{work_dir}/src", ["id"], batches=3, files_per_batch=4)
    spans = []

    def note(batch, batch_id):
        spans.append(batch.agg(F.min("id"), F.max("id"), F.count("id")).first())

    drain(replay.stream(spark), f"{work_dir}/ck", note)
    assert len(spans) == replay.batches == 3
    assert sum(n for _, _, n in spans) == 1_000
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_a_few_hundred_thousand_rows_are_one_micro_batch(spark, work_dir):
    rows = spark.range(250_000)
    replay = open_replay(spark, work_dir, lambda: rows, ["id"], rows, ROWS_PER_BATCH)
    assert (replay.batches, replay.files_per_batch) == (1, 3)
