"""File utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, which is valid from any working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_filename(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last filename matching `pattern`, or None if none match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise FileExistsError rather than overwrite an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class ManagedDirectory:
    """A uniquely named directory owned by this run. A run only deletes directories it owns."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)
