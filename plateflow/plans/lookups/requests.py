"""Previews of how pending requests will be parsed, without applying them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import to_money, line_amount, overflows_money_type
from plateflow.functions.parsing import split_list, parse_integer_token
from plateflow.functions.text import text_key
from plateflow.functions.times import timestamp_literal, seconds_between
from plateflow.operators.accounts import normalize_account_requests
from plateflow.operators.baskets import explode_basket_pairs
from plateflow.operators.inserts import conform_payloads
from plateflow.operators.joins import semi_join, anti_join
from plateflow.operators.pricing import with_prices
from plateflow.operators.requests import (
    accepted,
    assign_surrogate_keys,
    deduplicate_requests,
    filter_by_action,
)
from plateflow.schema import DEFAULT_AS_OF, FOOD_ORDERS, INT, MENU_ITEMS, Table
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables
from plateflow.tables import Tables


def registration_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's values truncated to their column widths."""
    registrations = _get_registrations(read_tables(spark, data_dir))
    return registrations.select("request_id", "name", "email", "phone", "address")


def registrations_with_taken_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registrations whose email matches an existing customer."""
    tables = read_tables(spark, data_dir)
    matched = semi_join(
        _get_registrations(tables), _get_stored_email_keys(tables), "email_key"
    )
    return matched.select("request_id", "email")


def registrations_with_free_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registrations whose email matches no existing customer."""
    tables = read_tables(spark, data_dir)
    unmatched = anti_join(
        _get_registrations(tables), _get_stored_email_keys(tables), "email_key"
    )
    return unmatched.select("request_id", "email")


def basket_item_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each basket's item list into numbered tokens, keeping empty tokens."""
    baskets = deduplicate_requests(read_tables(spark, data_dir)["basket_requests"])
    tokens = baskets.select("request_id", F.posexplode(split_list("item_ids")))
    return tokens.select(
        "request_id",
        (F.col("pos") + 1).alias("position"),
        F.col("col").alias("item_token"),
    )


def basket_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip each basket's item and quantity tokens, truncating to the shorter list."""
    pairs = explode_basket_pairs(
        deduplicate_requests(read_tables(spark, data_dir)["basket_requests"])
    )
    return pairs.select("request_id", "position", "item_token", "quantity_token")


def quantity_token_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each quantity token and add its parsed value (null if invalid)."""
    baskets = deduplicate_requests(read_tables(spark, data_dir)["basket_requests"])
    return (
        baskets.select(F.explode(split_list("quantities")).alias("quantity_token"))
        .groupBy("quantity_token")
        .agg(F.count("*").alias("token_count"))
        .withColumn("quantity", parse_integer_token("quantity_token", INT))
    )


def basket_queue_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pending baskets consecutively from 1, in arrival order."""
    baskets = read_tables(spark, data_dir)["basket_requests"].select(
        "request_id", "customer_id"
    )
    return assign_surrogate_keys(
        stage(deduplicate_requests(baskets)),
        "queue_number",
        last_key=0,
        wanted=F.lit(True),
    )


def payment_request_waits(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Timestamp each payment request with `as_of` or the current time, and compute its wait."""
    now = timestamp_literal(as_of)
    wait_seconds = seconds_between(F.col("requested_at"), now)
    return deduplicate_requests(
        read_tables(spark, data_dir)["payment_requests"]
    ).select(
        "request_id",
        now.alias("payment_date"),
        F.floor(wait_seconds).cast("long").alias("waited_seconds"),
    )


def line_change_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each line change from the menu, flagging amounts that overflow the money type."""
    tables = read_tables(spark, data_dir)
    return with_prices(
        deduplicate_requests(tables["line_changes"]), tables["menu_items"]
    ).select(
        "request_id",
        "quantity",
        "price",
        to_money(line_amount()).alias("subtotal"),
        overflows_money_type(line_amount()).alias("overflow"),
    )


def typed_menu_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed menu item insert requests, cast to the declared column types."""
    return _parse_insert_requests(
        read_tables(spark, data_dir), MENU_ITEMS, DEFAULT_AS_OF
    )


def order_offers_with_defaults(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return well-formed order header insert requests, with defaults for omitted fields."""
    return _parse_insert_requests(read_tables(spark, data_dir), FOOD_ORDERS, as_of)


def _parse_insert_requests(
    tables: Tables, table: Table, as_of: datetime | None
) -> DataFrame:
    requests = tables["insert_requests"].filter(F.col("table_name") == table.name)
    valid_requests = accepted(conform_payloads(requests, table, as_of))
    return valid_requests.select(
        "request_id", *[field.name for field in table.insertable_fields]
    )


def _get_registrations(tables: Tables) -> DataFrame:
    return normalize_account_requests(
        filter_by_action(tables["account_requests"], "register")
    )


def _get_stored_email_keys(tables: Tables) -> DataFrame:
    return tables["customers"].select(text_key("email").alias("email_key")).distinct()
