"""Task-level file I/O on storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from plateflow.sources import files
from plateflow.sources.scratch import get_shared_dir


def resolve_output_folder(spark: SparkSession, out_dir: str | None, prefix: str) -> str:
    """Return the qualified path of `out_dir` or a new shared folder. Raise if it is not empty."""
    folder = files.qualify_path(
        spark, out_dir or f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    if files.find_last_filename(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    return folder


def partition_file_path(folder: str, suffix: str) -> str:
    """Return the current partition's file path, which is stable across task attempts."""
    return f"{folder}/part-{TaskContext.get().partitionId():08d}{suffix}"


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a failed task can be safely retried."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder, _, filename = fs_path.rpartition("/")
    temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
