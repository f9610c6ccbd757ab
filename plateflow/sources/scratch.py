"""Staging of intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from plateflow.sources.files import ManagedDirectory

Result = TypeVar("Result")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The library's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plateflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/plateflow"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read them back.

    The result survives executor loss and is computed only once. Parquet also gives downstream
    steps column pruning and accurate size statistics for join planning. The files are deleted when
    the enclosing `scratch_scope` exits, or at application exit if there is no scope.
    """
    spark = rows.sparkSession
    staging_dir = ManagedDirectory(spark, get_shared_dir(spark), "stage")
    scope = _scope.get()
    if scope is not None:
        scope.append(staging_dir)
    rows.write.parquet(staging_dir.path)
    if scope is None:
        staging_dir.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(staging_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so long runs do not fill the disk."""
    staging_dirs: list[ManagedDirectory] = []
    token = _scope.set(staging_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()


def staged(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and clean up its intermediate staged tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(stage, build(*args, **kwargs))

    return wrapper


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a temporary shared directory that is deleted on exit."""
    temp_dir = ManagedDirectory(spark, get_shared_dir(spark), "files")
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query instead of waiting for garbage collection.

    Useful for a chain of large staged steps, whose shuffle files would otherwise build up on disk.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, in the caller's job group and scratch scope."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
