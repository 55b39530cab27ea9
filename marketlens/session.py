"""SparkSession setup and materialization of intermediate results in a shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.files import resolve_hadoop_path

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Lets AQE split skewed join partitions even when that introduces an extra shuffle.
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Deletes a query's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Reduce per-query overhead: disable per-expression call-site capture and per-session class
    # loaders, and size the codegen cache to hold all the code that the jobs generate.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Directories created by materialize() in the innermost active discarding_intermediates() block.
_intermediate_dirs: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "run_folders"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("marketlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with config overrides applied. The original is not modified."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # The config may include application-level settings, which can't be set on a session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in overrides.items():
        new_session.conf.set(key, value)
    return new_session


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/marketlens-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it survives executor loss.

    The files are deleted when the enclosing :func:`discarding_intermediates` block exits, or
    otherwise when the application ends.

    Unlike a checkpoint, Parquet files give the planner accurate size statistics, so only small
    results are broadcast. A checkpoint keeps its plan's size estimate, which every join multiplies;
    in a loop, the planner soon ends up computing with estimates thousands of digits long.
    """
    return _write_and_read_back(df, _allocate_intermediate_dir(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediates it created."""
    output_dir = _allocate_intermediate_dir(spark)
    with discarding_intermediates():
        return _write_and_read_back(build_df(), output_dir)


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """Delete the directories that :func:`materialize` created in the block on exit, even on error.

    DataFrames built in the block can't be used afterwards. The scope includes tasks started through
    :func:`run_concurrently`; runs on other threads are not affected.
    """
    tracked_dirs: list[tuple[SparkSession, str]] = []
    token = _intermediate_dirs.set(tracked_dirs)
    try:
        yield
    finally:
        _intermediate_dirs.reset(token)
        for spark, directory in tracked_dirs:
            fs, hadoop_path = resolve_hadoop_path(spark, directory)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files as soon as the query finishes.

    Use this for a chain of materialized steps, where unused shuffle files would otherwise
    accumulate on disk.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task)
            )
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}


def _allocate_intermediate_dir(spark: SparkSession) -> str:
    directory = new_scratch_path(spark, "intermediate")
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _intermediate_dirs.get([]).append((spark, directory))
    return directory


def _write_and_read_back(df: DataFrame, empty_dir: str) -> DataFrame:
    df.write.parquet(empty_dir, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(empty_dir)
