"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from functools import partial

import pytest

from marketlens.session import build_session, clone_session
from tests import awkward, helpers


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def big_spark(spark):
    """Session that mimics large-table plans: no auto broadcast joins or partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    return clone_session(spark, settings)


@pytest.fixture(params=["spark", "big_spark"])
def any_spark(request):
    """Run a test with both small-table and large-table execution plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return f"{samples_root}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples_root):
    return f"{samples_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return helpers.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return helpers.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(spark, tmp_path_factory):
    """``data(amazon_returns=[...])`` writes source tables to a new directory and returns its path."""
    return lambda **tables: helpers.write_tables(
        tmp_path_factory.mktemp("tables"), **tables
    )


@pytest.fixture
def frame(any_spark, tmp_path):
    """``frame("a int", [(1,)])`` creates a Parquet-backed DataFrame, so Spark has size statistics."""
    return partial(helpers.stored_frame, any_spark, tmp_path)
