"""Streaming file sources for request feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.schema import DECLARED_TABLES
from plateflow.sources.warehouse import Warehouse


def stream_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed `name` as a stream with its declared schema, oldest files first."""
    reader = spark.readStream.schema(DECLARED_TABLES[name].struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips late-arriving files with a modification time over a week old.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob. A glob also supports single-file feeds.
    parent_dir, _, basename = (
        Warehouse(spark, data_dir).input_path(name).rpartition("/")
    )
    return reader.parquet(f"{parent_dir}/{{{basename}}}")
