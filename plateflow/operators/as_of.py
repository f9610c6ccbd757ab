"""As-of joins that match each row to its key's nearest event without a per-key cross join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.operators.joins import union_all
from plateflow.operators.running import (
    RunningAggregate,
    following,
    previous,
    with_running_aggregates,
)
from plateflow.sources.scratch import stage


def with_latest_event(
    rows: DataFrame, events: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a struct column `name` with the key's latest event at or before the row's timestamp.

    Both inputs must have `requested_at` and `request_id`. Timestamp ties resolve to the event
    with the highest `request_id`.
    """
    return _as_of_join(rows, events, key, name, previous, event_side=-1)


def with_next_event(
    rows: DataFrame, events: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a struct column `name` with the key's first event at or after the row's timestamp.

    Timestamp ties resolve to the event with the lowest `request_id`.
    """
    return _as_of_join(rows, events, key, name, following, event_side=1)


def _as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    name: str,
    agg_func: Callable[[Column], RunningAggregate],
    event_side: int,
) -> DataFrame:
    """Union rows and events into one timeline and pick each row's event with `agg_func`.

    `event_side` sorts events before (-1) or after (1) rows with the same timestamp.
    """
    tagged_events_df = events.select(
        key,
        "requested_at",
        "request_id",
        F.struct(*events.drop(key).columns).alias("_event"),
        F.lit(event_side).alias("_side"),
    )
    timeline_df = stage(
        union_all([rows.withColumn("_side", F.lit(0)), tagged_events_df])
    )
    order_cols = ["requested_at", "_side", "request_id"]
    matched_df = with_running_aggregates(
        timeline_df, [key], order_cols, **{name: agg_func(F.col("_event"))}
    )
    return matched_df.filter(F.col("_side") == 0).drop("_side", "_event")
