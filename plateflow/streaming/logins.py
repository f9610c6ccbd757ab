"""Streaming login monitoring: failed-login alerts and login-to-basket conversions.

Both jobs join logins to customers within each micro-batch rather than in a stateful stream join.
Stateful queries run without adaptive query execution, so a hot account would cause a straggler
task, and a stream-stream join would produce the cross product of its logins and baskets.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.times import seconds_between, time_bucket
from plateflow.operators.accounts import filter_requested_customers, resolve_logins
from plateflow.operators.as_of import with_next_event
from plateflow.operators.joins import lookup_join, prefilter_by_request_keys, union_all
from plateflow.operators.requests import deduplicate_requests, filter_by_action
from plateflow.plans.intake import filter_unprocessed
from plateflow.sources.feeds import stream_feed
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import open_output
from plateflow.streaming.runner import run_stream
from plateflow.tables import Change, Merge, Tables

LOGIN_ALERTS = "login_alerts"
LOGIN_CONVERSIONS = "login_conversions"

# State tables persisted between batches. None of them contains secrets. Windows and events are
# stored sorted by `hour`, so a batch reads only the affected hours.
_PROCESSED_LOGINS = "counted_logins"
_LOGIN_WINDOWS = "login_windows"
_SEEN_LOGINS = "conversion_logins"
_SEEN_BASKETS = "conversion_baskets"
_SECONDS_PER_HOUR = 3600


def stream_login_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_failures: int = 5,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert when an email has at least `min_failures` failed logins in a ten-minute window.

    Windows slide every five minutes. An alert is written as soon as its window reaches the
    threshold, and its counts are updated as more attempts arrive.
    """
    logins = _read_login_stream(spark, data_dir, files_per_batch)
    build_change = partial(_count_failures, min_failures=min_failures)
    warehouse = open_output(spark, data_dir, out_dir)
    return run_stream(warehouse, LOGIN_ALERTS, logins, build_change, every)[
        LOGIN_ALERTS
    ]


def stream_login_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_seconds: int = 1800,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match each successful login to the customer's first basket in the next `within_seconds`.

    Either feed may lag the other. A match is updated if an earlier basket arrives late.
    """
    logins = _read_login_stream(spark, data_dir, files_per_batch).withColumn(
        "is_login", F.lit(True)
    )
    baskets = (
        stream_feed(spark, data_dir, "basket_requests", files_per_batch)
        .select(
            "request_id", "requested_at", "customer_id", F.lit(False).alias("is_login")
        )
        .dropna()
    )
    build_change = partial(_match_conversions, within_seconds=within_seconds)
    warehouse = open_output(spark, data_dir, out_dir)
    tables = run_stream(
        warehouse, LOGIN_CONVERSIONS, union_all([logins, baskets]), build_change, every
    )
    return tables[LOGIN_CONVERSIONS]


def _read_login_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    requests = stream_feed(spark, data_dir, "account_requests", files_per_batch)
    return filter_by_action(requests, "login").dropna(subset=["email", "requested_at"])


def _get_new_attempts(tables: Tables, state_table: str, logins: DataFrame) -> DataFrame:
    """Return the logins not yet in `state_table`, resolving the customer for successful ones."""
    new_logins = filter_unprocessed(tables, state_table, logins)
    return resolve_logins(new_logins, filter_requested_customers(tables, new_logins))


def _count_failures(tables: Tables, batch: DataFrame, min_failures: int) -> Change:
    """Add the batch's new attempts to the per-window counts and upsert the resulting alerts."""
    attempts = stage(_get_new_attempts(tables, _PROCESSED_LOGINS, batch))
    alert_keys = ["email_key", "window_start"]
    keys = ["hour", *alert_keys]
    window = F.window("requested_at", "10 minutes", slideDuration="5 minutes")
    counts = (
        attempts.withColumn("window_start", window["start"])
        .groupBy(_hour_bucket("window_start"), *alert_keys)
        .agg(
            F.count_if(F.col("customer_id").isNull()).alias("failure_count"),
            F.count("*").alias("attempt_count"),
        )
    )
    if _LOGIN_WINDOWS in tables:
        counts = stage(counts)
        candidate_windows = prefilter_by_request_keys(
            tables[_LOGIN_WINDOWS], counts.select("hour").distinct(), "hour"
        )
        previous_counts = candidate_windows.join(counts, keys, "left_semi")
        sums = [F.sum(name).alias(name) for name in ("failure_count", "attempt_count")]
        counts = stage(counts.unionByName(previous_counts).groupBy(*keys).agg(*sums))
    alerts = Merge(
        counts.filter(F.col("failure_count") >= min_failures).drop("hour"), alert_keys
    )
    return Change(
        appended={_PROCESSED_LOGINS: attempts},
        merged={_LOGIN_WINDOWS: Merge(counts, keys), LOGIN_ALERTS: alerts},
    )


def _match_conversions(tables: Tables, batch: DataFrame, within_seconds: int) -> Change:
    """Append new events to the state tables and recompute conversions for the affected logins."""
    event_cols = [
        _hour_bucket("requested_at"),
        "request_id",
        "requested_at",
        "customer_id",
    ]
    attempts = _get_new_attempts(
        tables, _SEEN_LOGINS, batch.filter("is_login").drop("customer_id")
    )
    logins = stage(attempts.select(*event_cols).dropna())
    baskets = filter_unprocessed(
        tables, _SEEN_BASKETS, batch.filter(~F.col("is_login")).select(*event_cols)
    )
    baskets = stage(deduplicate_requests(baskets))
    state_change = Change(appended={_SEEN_LOGINS: logins, _SEEN_BASKETS: baskets})

    if LOGIN_CONVERSIONS in tables:
        updated_tables = tables.after(state_change)
        earlier_logins = _filter_candidate_events(
            tables[_SEEN_LOGINS], baskets, within_seconds, direction=-1
        )
        logins = stage(logins.unionByName(earlier_logins))
        baskets = _filter_candidate_events(
            updated_tables[_SEEN_BASKETS], logins, within_seconds, direction=1
        )
    delay_seconds = seconds_between(F.col("requested_at"), F.col("basket.requested_at"))
    logins_with_next_basket = with_next_event(logins, baskets, "customer_id", "basket")
    conversions = logins_with_next_basket.filter(
        delay_seconds <= within_seconds
    ).select(
        F.col("request_id").alias("login_request_id"),
        "customer_id",
        F.col("requested_at").alias("login_at"),
        F.col("basket.request_id").alias("basket_request_id"),
        F.col("basket.requested_at").alias("basket_at"),
    )
    return state_change | Change(
        merged={LOGIN_CONVERSIONS: Merge(conversions, ["login_request_id"])}
    )


def _hour_bucket(time_col: str) -> Column:
    return time_bucket(time_col, _SECONDS_PER_HOUR).alias("hour")


def _filter_candidate_events(
    events: DataFrame, anchors: DataFrame, seconds: int, direction: int
) -> DataFrame:
    """Return a superset of `events` up to `seconds` before (-1) or after (1) a customer's anchor."""
    bucket = time_bucket("requested_at", seconds)
    anchor_buckets = anchors.select(
        "customer_id", F.explode(F.array(bucket, bucket + direction)).alias("slot")
    )
    margin_hours = -(-seconds // _SECONDS_PER_HOUR)
    hours = F.explode(
        F.sequence("hour", F.col("hour") + direction * margin_hours)
    ).alias("hour")
    bucketed_events = prefilter_by_request_keys(
        events, anchors.select(hours).distinct(), "hour"
    ).withColumn("slot", bucket)
    return lookup_join(
        bucketed_events, anchor_buckets.distinct(), ["customer_id", "slot"], "left_semi"
    ).drop("slot")
