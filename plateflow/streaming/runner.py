"""Write a stream to a warehouse, with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.operators.joins import small_batches
from plateflow.sources.warehouse import Warehouse
from plateflow.tables import Change, Tables


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    build_change: Callable[[Tables, DataFrame], Change],
    every: str | None,
) -> Tables:
    """Commit a change for each micro-batch of `stream`, and return the tables when the query ends.

    Spark replays a batch that was committed to the warehouse but not yet checkpointed, so
    `build_change` must be idempotent. If no data has arrived, an empty batch is processed to create
    the job's tables. Files are sorted by key, and each batch reads only the key ranges it
    references.
    """
    warehouse.sorts_files, batch_count = True, 0

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        nonlocal batch_count
        with small_batches():
            warehouse.update(lambda tables: build_change(tables, batch))
        batch_count += 1

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", warehouse.checkpoint_path(name))
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not batch_count:
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in stream.schema
        ]
        commit_batch(warehouse.spark.range(0).select(*null_cols), 0)
    return warehouse.tables
