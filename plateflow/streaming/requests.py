"""Streaming request ingestion, using the same operators as the batch jobs.

State lives in the warehouse tables, so it is not limited by executor memory and generated keys
survive restarts. After the first batch, only changed rows are written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.requests import accepted
from plateflow.operators.views import with_line_count
from plateflow.plans import intake
from plateflow.sources.feeds import stream_feed
from plateflow.sources.warehouse import open_output
from plateflow.streaming.runner import run_stream
from plateflow.tables import Change, Tables


def stream_register_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Register customers as requests arrive, keeping emails unique across batches and restarts.

    Returns all customers without their secrets. New customers include their registration's
    `request_id`.
    """
    kind = intake.REGISTRATIONS
    tables = _ingest_request_stream(
        spark, data_dir, out_dir, kind, files_per_batch, every
    )
    registrations = accepted(tables[kind.outcomes]).select(
        F.col("new_customer_id").alias("customer_id"), "request_id"
    )
    customers = tables["customers"].join(registrations, "customer_id", "left")
    return customers.select(
        "customer_id", "request_id", "name", "email", "phone", "address"
    )


def stream_place_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Place an order exactly once per valid incoming basket, and return the orders placed so far.

    Applies the same rules as `place_orders`. Without `as_of`, each batch uses the current UTC time.
    """
    kind = intake.basket_orders(as_of)
    tables = _ingest_request_stream(
        spark, data_dir, out_dir, kind, files_per_batch, every
    )
    orders = tables["food_orders"].select("order_id", "customer_id", "status")
    placed_orders = accepted(tables[kind.outcomes]).join(orders, "order_id")
    return placed_orders.select(
        "request_id", "order_id", "customer_id", "status", "line_count", "total_amount"
    )


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update subtotals and totals as line changes arrive, and return the totals of all orders."""
    tables = _ingest_request_stream(
        spark, data_dir, out_dir, intake.LINE_CHANGES, files_per_batch, every
    )
    orders = with_line_count(tables["food_orders"], tables["order_lines"], "line_count")
    return orders.select("order_id", "line_count", "total_amount")


def stream_record_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record payments as they arrive, at most one per order, and return those recorded so far."""
    kind = intake.new_payments(as_of)
    tables = _ingest_request_stream(
        spark, data_dir, out_dir, kind, files_per_batch, every
    )
    return accepted(tables[kind.outcomes]).select(
        "order_id",
        "payment_id",
        "request_id",
        "payment_method",
        "payment_status",
        "amount",
    )


def _ingest_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kind: intake.RequestKind,
    files_per_batch: int | None,
    every: str | None,
) -> Tables:
    def build_change(tables: Tables, batch: DataFrame) -> Change:
        return intake.change_for(tables, kind, batch)

    stream = stream_feed(spark, data_dir, kind.feed, files_per_batch).filter(
        kind.selects()
    )
    return run_stream(
        open_output(spark, data_dir, out_dir),
        kind.outcomes,
        stream,
        build_change,
        every,
    )
