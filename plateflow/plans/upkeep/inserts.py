"""Jobs that append raw JSON rows to the stored tables.

Each job returns one row per request: the `reason` if it was rejected, or else the inserted row with
its new key. Keys are consecutive in request order. Rejected payloads are logged with their reason.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plateflow.plans.intake import process_feed, inserts_into
from plateflow.schema import DEFAULT_AS_OF, STORED_TABLES


def _run_inserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table_name: str,
    as_of: datetime | None,
) -> DataFrame:
    """Apply inserts to `table_name` and return the outcomes without payloads or password hashes."""
    run = process_feed(
        spark, data_dir, out_dir, inserts_into(STORED_TABLES[table_name], as_of)
    )
    return run.outcomes.drop("payload", "password_hash")


def insert_restaurants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append restaurants, rejecting `malformed`, `missing_value` and `too_long` rows."""
    return _run_inserts(spark, data_dir, out_dir, "restaurants", DEFAULT_AS_OF)


def insert_menu_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append menu items for existing restaurants, with prices rounded to whole cents."""
    return _run_inserts(spark, data_dir, out_dir, "menu_items", DEFAULT_AS_OF)


def insert_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append customers, enforcing unique emails. Overlong text is rejected, not truncated."""
    return _run_inserts(spark, data_dir, out_dir, "customers", DEFAULT_AS_OF)


def insert_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Append order headers for existing customers, applying defaults only to omitted fields.

    Order lines are unchanged, so totals are not recomputed.
    """
    return _run_inserts(spark, data_dir, out_dir, "food_orders", as_of)


def insert_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append order lines priced from the menu, and refresh all totals."""
    return _run_inserts(spark, data_dir, out_dir, "order_lines", DEFAULT_AS_OF)


def insert_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Append payments with the amounts from their payloads, at most one per existing order."""
    return _run_inserts(spark, data_dir, out_dir, "payments", as_of)
