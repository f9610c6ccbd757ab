"""Queries that join and aggregate orders, order lines and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.functions.text import text_key
from plateflow.operators.joins import hint_hash_join_if_large, lookup_join, union_all
from plateflow.operators.running import position, with_running_aggregates
from plateflow.operators.views import get_first_payments, with_line_count
from plateflow.schema import MONEY
from plateflow.sources.warehouse import read_tables

_BILLED_AND_CHARGED_SQL = """
    WITH billed AS (
        SELECT trunc(CAST(order_date AS DATE), 'month') AS month, sum(total_amount) AS billed
        FROM {orders}
        GROUP BY ALL
    ),
    charged AS (
        SELECT trunc(CAST(payment_date AS DATE), 'month') AS month, sum(amount) AS charged
        FROM {payments}
        GROUP BY ALL
    )
    SELECT month, billed, charged FROM billed JOIN charged USING (month)
"""


def lines_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to menu items, adding the item's name and current price."""
    tables = read_tables(spark, data_dir)
    items = tables["menu_items"].select(
        "item_id", F.col("name").alias("item_name"), "price"
    )
    return lookup_join(tables["order_lines"], hint_hash_join_if_large(items), "item_id")


def orders_with_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each order to its first payment, keeping unpaid orders."""
    tables = read_tables(spark, data_dir)
    payments = get_first_payments(
        tables["payments"], "payment_method", "payment_status", "amount"
    )
    return tables["food_orders"].join(payments, "order_id", "left")


def orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its lines, keeping one row for an empty order.

    Spark cannot split a skewed partition on the right side of a left join, so this unions an
    anti join and an inner join to handle very large orders.
    """
    tables = read_tables(spark, data_dir)
    orders = tables["food_orders"].select("order_id", "customer_id")
    lines = tables["order_lines"]
    empty_orders = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_all([empty_orders, lookup_join(lines, orders, "order_id")])


def subtotal_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored line subtotals by order id; the sum is null if all subtotals are null."""
    lines = read_tables(spark, data_dir)["order_lines"]
    return lines.groupBy("order_id").agg(F.sum("subtotal").alias("line_sum"))


def orders_with_line_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's stored total and the sum of its subtotals (null if it has none)."""
    orders = read_tables(spark, data_dir)["food_orders"].select(
        "order_id", "total_amount"
    )
    return orders.join(subtotal_sums(spark, data_dir), "order_id", "left")


def order_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's lines, returning 0 for an empty order."""
    tables = read_tables(spark, data_dir)
    orders = tables["food_orders"].select("order_id")
    return with_line_count(orders, tables["order_lines"], "item_count")


def order_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status, payment method and payment status (the last two null if unpaid)."""
    group_keys = [
        text_key(name).alias(name)
        for name in ("status", "payment_method", "payment_status")
    ]
    orders = orders_with_payment(spark, data_dir)
    return orders.groupBy(*group_keys).agg(F.count("*").alias("order_count"))


def numbered_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each order's lines from 1, in insertion order."""
    lines = read_tables(spark, data_dir)["order_lines"]
    return with_running_aggregates(
        lines, ["order_id"], ["order_detail_id"], line_number=position()
    )


def totals_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each order's stored total, with 0.00 where none has been computed yet."""
    orders = read_tables(spark, data_dir)["food_orders"]
    return orders.select(
        "order_id", coalesce_zero("total_amount").cast(MONEY).alias("total_amount")
    )


def billed_and_charged_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order totals and payment amounts by month, for the months that have both."""
    tables = read_tables(spark, data_dir)
    return spark.sql(
        _BILLED_AND_CHARGED_SQL,
        orders=tables["food_orders"],
        payments=tables["payments"],
    )
