"""Delete jobs that preserve referential integrity.

An outcome is `not_found`, `blocked` or `deleted`. A blocked delete does not cascade to child rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.plans.intake import ORDERED_DELETES, deletes_from, process_feed
from plateflow.schema import CUSTOMERS, FOOD_ORDERS, MENU_ITEMS, RESTAURANTS, Table


def delete_restaurants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete restaurants with their menus, except any with an item referenced by an order line."""
    return _run_deletes(
        spark, data_dir, out_dir, RESTAURANTS, "rows_along", "items_removed"
    )


def delete_menu_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete menu items, except those referenced by an order line."""
    return _run_deletes(
        spark, data_dir, out_dir, MENU_ITEMS, "blocking_rows", "blocking_lines"
    )


def delete_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete customers, except those referenced by an order."""
    return _run_deletes(
        spark, data_dir, out_dir, CUSTOMERS, "blocking_rows", "blocking_orders"
    )


def delete_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete orders with their lines, except any with a payment, and refresh remaining totals."""
    return _run_deletes(
        spark, data_dir, out_dir, FOOD_ORDERS, "rows_along", "lines_removed"
    )


def replay_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all four kinds of delete in arrival order, and report every request's outcome.

    Deleting an order can unblock later deletes of its customer, its items and their restaurants.
    Blocked requests are not retried.
    """
    return process_feed(spark, data_dir, out_dir, ORDERED_DELETES).outcomes


def _run_deletes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: Table,
    count_col: str,
    count_alias: str,
) -> DataFrame:
    """Apply deletes and return each requested key's latest outcome and aliased `count_col`."""
    outcomes = process_feed(spark, data_dir, out_dir, deletes_from(table)).outcomes
    return (
        outcomes.filter(F.col(table.key).isNotNull())
        .groupBy(table.key)
        .agg(
            F.max_by("outcome", "request_id").alias("outcome"),
            F.max_by(count_col, "request_id").alias(count_alias),
        )
    )
