"""Streaming checkout over the basket and payment feeds, either of which may lag the other."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.rules import first_failure_reason, has_disallowed_value
from plateflow.functions.times import utc_now
from plateflow.operators.baskets import BASKET_OUTCOMES
from plateflow.operators.joins import (
    key_range_predicate,
    lookup_join,
    filter_by_request_keys,
    union_all,
)
from plateflow.operators.payments import record_payments
from plateflow.operators.requests import accepted, is_accepted, deduplicate_requests
from plateflow.operators.views import order_summary
from plateflow.plans import intake
from plateflow.schema import DECLARED_TABLES
from plateflow.sources.feeds import stream_feed
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import open_output
from plateflow.streaming.runner import run_stream
from plateflow.tables import REMOVED, Change, Merge, Tables

# Payment state tables: all received requests, with a `reason` if rejected on arrival; valid
# requests whose basket has not arrived yet; and the outcomes of those matched to a basket.
RECEIVED_PAYMENTS = "received_basket_payments"
WAITING_PAYMENTS = "waiting_basket_payments"
BASKET_PAYMENT_OUTCOMES = "basket_payment_outcomes"


def stream_checkout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Create orders from baskets and record each order's first valid payment.

    Both are timestamped with the current UTC time. A payment that arrives before its basket is
    buffered in a table. The `order_summary` view is refreshed after every committed batch.
    Returns each accepted basket with its order and payment.
    """
    feeds = union_all(
        stream_feed(spark, data_dir, feed, files_per_batch).withColumn(
            "feed", F.lit(feed)
        )
        for feed in ("basket_requests", "basket_payments")
    )
    warehouse = open_output(spark, data_dir, out_dir)
    warehouse.publish_view("order_summary", order_summary)
    tables = run_stream(warehouse, "checkout", feeds, _process_checkout_batch, every)

    placed_orders = accepted(tables[BASKET_OUTCOMES]).select("request_id", "order_id")
    payments = accepted(tables[BASKET_PAYMENT_OUTCOMES]).select(
        "order_id", F.col("request_id").alias("payment_request_id"), "payment_date"
    )
    summary = order_summary(tables).filter(
        key_range_predicate(placed_orders, "order_id")
    )
    orders = placed_orders.join(summary, "order_id").join(payments, "order_id", "left")
    return orders.select(
        *(
            "request_id",
            "order_id",
            "customer_name",
            "order_date",
            "total_amount",
            "item_count",
        ),
        *("payment_request_id", "payment_method", "payment_status", "payment_date"),
    )


def _process_checkout_batch(tables: Tables, batch: DataFrame) -> Change:
    # Streams get no predicate pushdown or column pruning, so each use would rescan both feeds.
    staged_batch = stage(batch)

    def select_feed(name: str) -> DataFrame:
        return staged_batch.filter(F.col("feed") == name).select(
            *DECLARED_TABLES[name].columns
        )

    now = utc_now()
    baskets = select_feed("basket_requests")
    return (
        Change(last_keys={"food_orders": _max_referenced_order_id(tables)})
        .then(partial(intake.change_for, kind=intake.basket_orders(now), feed=baskets))
        .then(partial(_process_payments, baskets, select_feed("basket_payments"), now))
    )


def _max_referenced_order_id(tables: Tables) -> int:
    """Return the max order id, including orphaned lines and payments so their ids aren't reused."""
    last_order_id = tables.last_key("food_orders")
    referenced_ids = union_all(
        tables[name].select("order_id") for name in ("order_lines", "payments")
    )
    max_orphan_id = (
        referenced_ids.filter(F.col("order_id") > last_order_id)
        .agg(F.max("order_id"))
        .first()[0]
    )
    return last_order_id if max_orphan_id is None else max_orphan_id


def _process_payments(
    baskets: DataFrame, requests: DataFrame, now: datetime, tables: Tables
) -> Change:
    """Record new and buffered payments whose basket has an outcome, and buffer the rest."""
    rejection_reason = first_failure_reason(
        ("missing_value", F.col("basket_request_id").isNull()),
        ("bad_domain", has_disallowed_value(DECLARED_TABLES["payments"])),
    )
    new_requests = deduplicate_requests(
        intake.filter_unprocessed(tables, RECEIVED_PAYMENTS, requests)
    )
    received = stage(new_requests.withColumn("reason", rejection_reason))
    candidates = received.filter(is_accepted()).drop("reason")
    if WAITING_PAYMENTS in tables:
        basket_ids = baskets.select(F.col("request_id").alias("basket_request_id"))
        buffered = filter_by_request_keys(
            tables[WAITING_PAYMENTS], basket_ids, "basket_request_id"
        )
        candidates = stage(candidates.unionByName(buffered))

    basket_outcomes = filter_by_request_keys(
        tables[BASKET_OUTCOMES].withColumnRenamed("request_id", "basket_request_id"),
        candidates,
        "basket_request_id",
    ).select("basket_request_id", "order_id", F.lit(True).alias(REMOVED))
    candidates = stage(
        lookup_join(candidates, basket_outcomes, "basket_request_id", "left").fillna(
            False, REMOVED
        )
    )
    buffer_merge = Merge(
        candidates.drop("order_id"), ["basket_request_id", "request_id"]
    )
    state_change = Change(
        appended={RECEIVED_PAYMENTS: received}, merged={WAITING_PAYMENTS: buffer_merge}
    )
    matched_payments = candidates.filter(REMOVED)
    order_range = key_range_predicate(matched_payments, "order_id")
    return state_change | record_payments(
        tables, matched_payments, now, BASKET_PAYMENT_OUTCOMES, order_range
    )
