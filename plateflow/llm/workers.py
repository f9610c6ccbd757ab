"""Helpers for applying Python functions to Arrow batches on the executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import plateflow
from plateflow.sources import files
from plateflow.sources.scratch import get_shared_dir

# Intermediate arrays are many times larger than the input batch, so text batches must be small.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"

_initialized_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and set the Arrow batch size limit if unset."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    sc = spark.sparkContext
    package_dir = Path(plateflow.__file__).parent
    if sc.applicationId in _initialized_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = files.ManagedDirectory(spark, get_shared_dir(spark), "code")
    path = f"{folder.path}/{folder.name}.zip"
    files.create(spark, path, zip_buffer.getvalue())
    folder.remove_at_exit()
    sc.addPyFile(files.qualify_path(spark, path))
    _initialized_app_ids.add(sc.applicationId)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield column lists matching `schema`."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(df: DataFrame, func: Callable[..., Sequence], schema: str) -> DataFrame:
    """Call `func` with the columns of each batch. It must return columns matching `schema`."""
    return map_partitions(
        df, lambda batches: (func(*batch.columns) for batch in batches), schema
    )
