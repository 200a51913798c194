"""Streaming jobs run in a session that names another state store than theirs."""

from __future__ import annotations

from pathlib import Path

import pytest

from chargeflow.plans import clean_topic
from chargeflow.streaming.replay import drain, prepare_replay

DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def test_rows_of_the_state_are_not_counted(spark, work_dir):
    counting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    session, seen = spark.newSession(), []
    session.conf.set(counting, "true")
    stream = prepare_replay(session.range(10), work_dir, ["id"], 1).stream(session)
    drain(stream, f"{work_dir}/checkpoint", lambda rows, _: seen.append(rows.sparkSession.conf.get(counting)))
    assert seen == ["false"]
    assert session.conf.get(counting) == "true"
