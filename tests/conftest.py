"""Shared fixtures: one local Spark session, the test-data folders, small-table builders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tradelens.session import build_session

UTC = dt.timezone.utc


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="tradelens-test-checkpoint-")
    session = build_session("local[4]", "tradelens-tests", shuffle_partitions=4, extra=extra)
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="tradelens-test-")


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM[:SS]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, schema, records: list[dict]):
    """A DataFrame of `schema` from dicts; missing columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records],
                                 schema)
