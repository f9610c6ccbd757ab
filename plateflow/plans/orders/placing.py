"""Order placement from basket requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.times import seconds_between
from plateflow.operators.baskets import explode_basket_tokens, validate_baskets
from plateflow.operators.inserts import insert_rows
from plateflow.operators.requests import is_accepted, deduplicate_requests
from plateflow.operators.running import OrderedGroups, position, previous
from plateflow.plans.intake import RequestKind, basket_orders, process_feed
from plateflow.schema import DEFAULT_AS_OF, FOOD_ORDERS
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables
from plateflow.tables import Change, Tables

HEADER_OUTCOMES = "order_header_outcomes"


def place_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Create pending orders with priced lines from baskets, and return each request's outcome.

    One invalid pair rejects the whole basket. Rejection reasons, in order of precedence, are
    `unknown_customer`, `bad_token`, `bad_quantity`, `unknown_item` and `overflow`. Orders and lines
    get consecutive keys in request order. As with any change to lines, all stored totals are
    recomputed.
    """
    return process_feed(spark, data_dir, out_dir, basket_orders(as_of)).outcomes


def open_order_headers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert an order header for each basket's customer; lines are added separately.

    Only the customer is given, so the order is pending, dated `as_of` and has no total yet.
    """

    def insert_headers(tables: Tables, requests: DataFrame) -> Change:
        headers = deduplicate_requests(requests.select("request_id", "customer_id"))
        return insert_rows(tables, headers, FOOD_ORDERS, as_of, HEADER_OUTCOMES)

    request_kind = RequestKind("basket_requests", insert_headers, HEADER_OUTCOMES)
    return process_feed(spark, data_dir, out_dir, request_kind).outcomes


def rejected_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which baskets `place_orders` would reject and why, without placing any."""
    tables = read_tables(spark, data_dir)
    validated = validate_baskets(tables, tables["basket_requests"])
    return validated.filter(~is_accepted()).select(
        "request_id", "customer_id", "reason"
    )


def parse_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each basket's item and quantity lists, keeping invalid and unpaired tokens."""
    tokens = explode_basket_tokens(
        deduplicate_requests(read_tables(spark, data_dir)["basket_requests"])
    )
    return tokens.select(
        "request_id",
        "position",
        "item_token",
        "quantity_token",
        "item_id",
        "quantity",
        "paired",
    )


def double_submitted_baskets(
    spark: SparkSession, data_dir: str, *, max_gap_seconds: int = 120
) -> DataFrame:
    """Find duplicate baskets that a customer resubmitted under a new request id.

    Consecutive identical baskets at most `max_gap_seconds` apart form a session. Returns every
    request after the first in its session, with the first request's id and its own repeat number.
    """
    baskets = stage(
        deduplicate_requests(read_tables(spark, data_dir)["basket_requests"].dropna())
    )
    gap_seconds = seconds_between(F.col("sent_before"), F.col("requested_at"))
    is_duplicate = F.coalesce(gap_seconds <= max_gap_seconds, F.lit(False))
    partition_keys = ["customer_id", "item_ids", "quantities"]
    sessions = (
        OrderedGroups.of(baskets, partition_keys, ["requested_at", "request_id"])
        .scan(number=position(), sent_before=previous(F.col("requested_at")))
        .scan(first=previous(F.when(~is_duplicate, F.struct("request_id", "number"))))
    )
    return sessions.rows.filter(is_duplicate).select(
        "request_id",
        "customer_id",
        F.col("first.request_id").alias("first_request_id"),
        (F.col("number") - F.col("first.number")).alias("repeat_number"),
    )
