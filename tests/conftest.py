"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from chargeflow.session import build_session

TABLES = ["bms_readings", "meter_readings", "pile_readings", "charge_messages", "kv_writes",
          "topic_schemas", "events"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="chargeflow-tests-")
    session = build_session("local[4]", app_name="chargeflow-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": f"{work}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path)
