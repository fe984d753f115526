"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import json
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
TESTS = os.path.dirname(os.path.abspath(__file__))
if TESTS not in sys.path:
    sys.path.insert(0, TESTS)

from brierworks.session import build_session
from brierworks.sources.tables import RAW_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="brierworks-tests-")
    session = build_session("local[4]", app_name="brierworks-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.local.dir": scratch,
                                   "spark.sql.streaming.stopTimeout": "60000"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    own = os.path.join(data_dir, "odd")
    for candidate in (own, odd):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip("no folder of odd tables next to the test data")


@pytest.fixture()
def tmp_root(tmp_path) -> str:
    return str(tmp_path)


def raw_frame(spark, rows):
    """Raw-log rows from (ingested_at, batch_id, payload) tuples; payloads that are
    not text are serialized as JSON."""
    data = [(t, b, p if isinstance(p, str) else json.dumps(p)) for t, b, p in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def write_raw(spark, root, name, rows):
    raw_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, f"{name}.parquet"))
