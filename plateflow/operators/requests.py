"""Transformations shared by all operators that validate a batch of requests.

A batch produces the same outcomes as processing its requests sequentially in `request_id` order.
Each validated request has a rejection `reason`, which is null if it is accepted.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.rules import first_failure_reason
from plateflow.operators.joins import lookup_join, union_all
from plateflow.operators.running import with_running_aggregates, total
from plateflow.sources.scratch import run_concurrently, stage
from plateflow.tables import Tables


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. Redeliveries are exact copies, so no sort is needed."""
    return requests.distinct()


def filter_by_action(requests: DataFrame, *actions: str) -> DataFrame:
    """Return the requests whose action exactly matches one of `actions`."""
    return requests.filter(F.col("action").isin(*actions))


def is_accepted() -> Column:
    return F.col("reason").isNull()


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(is_accepted())


def apply_rejection_rules(
    validated: DataFrame, *rules: tuple[str, Column]
) -> DataFrame:
    """Set `reason` from the first matching rule for each request that is not yet rejected."""
    return validated.withColumn(
        "reason", F.coalesce("reason", first_failure_reason(*rules))
    )


def nullify_rejected_columns(validated: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set `columns` to null for rejected requests, since the row they describe is never created."""
    return validated.withColumns(
        {name: F.when(is_accepted(), F.col(name)) for name in columns}
    )


def flag_unique_conflicts(
    requests: DataFrame, existing: DataFrame, value: Column, is_eligible: Column
) -> DataFrame:
    """Add `taken`: whether an existing row or an earlier eligible request has the unique `value`.

    Ineligible requests do not reserve a value. The earliest request is found by aggregation,
    which avoids skew when a value is requested millions of times.
    """
    occurrences = union_all(
        [
            existing.select(value.alias("_value"), F.lit(True).alias("_stored")),
            requests.filter(is_eligible).select(value.alias("_value"), "request_id"),
        ]
    )
    first_occurrences = occurrences.groupBy("_value").agg(
        F.max("_stored").alias("_stored"), F.min("request_id").alias("_first_claim")
    )
    has_conflict = F.coalesce(
        "_stored", F.col("_first_claim") < F.col("request_id"), F.lit(False)
    )
    joined = lookup_join(
        requests.withColumn("_value", value), first_occurrences, "_value", "left"
    )
    return joined.withColumn("taken", has_conflict).drop(
        "_value", "_stored", "_first_claim"
    )


def stage_with_last_keys(validated: DataFrame, tables: Tables, *names: str) -> list:
    """Stage `validated` and concurrently look up the last key of each table in `names`.

    Returns the staged DataFrame followed by the keys, in the order of `names`.
    """
    lookups = (partial(tables.last_key, name) for name in names)
    return run_concurrently(
        validated.sparkSession, [partial(stage, validated), *lookups]
    )


def assign_surrogate_keys(
    requests: DataFrame, key: str, last_key: int, wanted: Column
) -> DataFrame:
    """Add `key`: consecutive ids after `last_key`, in request order, for rows matching `wanted`.

    `requests` is read several times, so stage it if it is expensive to compute.
    """
    numbered = with_running_aggregates(
        requests, [], ["request_id"], _issued=total(wanted.cast("long"))
    )
    return numbered.withColumn(key, F.when(wanted, F.col("_issued") + last_key)).drop(
        "_issued"
    )
