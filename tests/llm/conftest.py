"""Fixtures for building small document tables."""

from __future__ import annotations

import pytest

from marketlens.llm.queries import standard_model_path
from marketlens.llm.tokens import load_model
from marketlens.session import clone_session
from tests.helpers import stored_frame


@pytest.fixture(scope="session")
def session(spark):
    """Session with auto broadcast joins off and Arrow batches small enough to split test inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    return clone_session(spark, settings)


@pytest.fixture(scope="session")
def table(session, tmp_path_factory):
    """``table("a int", [(1,)])`` creates a Parquet-backed DataFrame."""
    folder = tmp_path_factory.mktemp("corpus")
    return lambda columns, records: stored_frame(session, folder, columns, records)


@pytest.fixture(scope="session")
def corpus(table):
    """``corpus(["a", "b"])`` creates a documents DataFrame with sequential IDs starting at 0."""
    return lambda texts: table("doc_id long, text string", enumerate(texts))


@pytest.fixture(scope="session")
def piece_model():
    return load_model(standard_model_path())
