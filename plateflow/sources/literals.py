"""Load literal rows as input for a declared table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.inserts import conform_payloads
from plateflow.schema import Table


def load_values(
    spark: SparkSession,
    rows: Sequence[Mapping],
    table: Table,
    as_of: datetime | None = None,
    first_id: int = 1,
) -> DataFrame:
    """Conform literal rows to the table schema and assign `request_id`s for `insert_conformed`.

    A row may supply any subset of the columns. Omitted columns get their defaults; dates default
    to `as_of` or the current time. A row that fails row-level validation gets a `reason`, and
    `payload` preserves its original input. Timestamps are truncated to seconds.
    """
    payloads = F.lit([json.dumps(dict(row), default=_format_literal) for row in rows])
    payloads_df = spark.tvf.posexplode(payloads.cast("array<string>")).toDF(
        "place", "payload"
    )
    request_id = (F.col("place").cast("long") + first_id).alias("request_id")
    return conform_payloads(payloads_df.select(request_id, "payload"), table, as_of)


def _format_literal(value: object) -> str:
    return (
        value.isoformat(" ", "seconds") if isinstance(value, datetime) else str(value)
    )
