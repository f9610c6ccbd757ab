"""Table reads, filters and projections."""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.text import text_in, text_equals
from plateflow.operators.views import VIEWS
from plateflow.schema import PAYMENTS, STORED_TABLES
from plateflow.sources.warehouse import Warehouse, read_tables

_UNPAID_ORDERS_SQL = """
    SELECT order_id, customer_name, email, total_amount
    FROM order_summary
    WHERE payment_status IS NULL
"""


def read_table(
    spark: SparkSession, data_dir: str, *, name: str = "menu_items"
) -> DataFrame:
    """Read one table, feed, outcome log or report in full."""
    return read_tables(spark, data_dir)[name]


def run_sql(
    spark: SparkSession, data_dir: str, *, query: str = _UNPAID_ORDERS_SQL
) -> DataFrame:
    """Run Spark SQL over the six stored tables and both views; by default, list unpaid orders."""
    warehouse = Warehouse(spark, data_dir)
    for name, view in (
        {name: itemgetter(name) for name in STORED_TABLES} | VIEWS
    ).items():
        warehouse.publish_view(name, view)
    return spark.sql(query)


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each item's name and current price."""
    return read_tables(spark, data_dir)["menu_items"].select("item_id", "name", "price")


def payment_drafts(
    spark: SparkSession, data_dir: str, *, method: str = "Cash"
) -> DataFrame:
    """Build a pending payment row for each order's total, using `method`."""
    return read_tables(spark, data_dir)["food_orders"].select(
        "order_id",
        F.lit(method).alias("payment_method"),
        F.lit(PAYMENTS.field("payment_status").default).alias("payment_status"),
        F.col("total_amount").alias("amount"),
    )


def orders_with_status(
    spark: SparkSession, data_dir: str, *, status: str = "pending"
) -> DataFrame:
    """List the orders with the given `status`."""
    return read_tables(spark, data_dir)["food_orders"].filter(
        text_equals("status", status)
    )


def failed_payments(
    spark: SparkSession, data_dir: str, *, method: str = "Card"
) -> DataFrame:
    """List the failed payments for the given `method`."""
    is_failed = text_equals("payment_method", method) & text_equals(
        "payment_status", "failed"
    )
    return read_tables(spark, data_dir)["payments"].filter(is_failed)


def payments_by_methods(
    spark: SparkSession,
    data_dir: str,
    *,
    methods: tuple[str, ...] = ("JazzCash", "EasyPaisa"),
) -> DataFrame:
    """List the payments made by any of `methods`; by default, the mobile wallets."""
    return read_tables(spark, data_dir)["payments"].filter(
        text_in("payment_method", methods)
    )


def bulk_lines(spark: SparkSession, data_dir: str, *, above: int = 3) -> DataFrame:
    """List the order lines with a quantity greater than `above`."""
    return read_tables(spark, data_dir)["order_lines"].filter(F.col("quantity") > above)


def restaurants_with_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the restaurants that have a contact number."""
    return read_tables(spark, data_dir)["restaurants"].filter(
        F.col("contact_number").isNotNull()
    )
