"""Keep line subtotals and order totals consistent with order lines and menu prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import line_amount, coalesce_zero
from plateflow.functions.rules import first_failure_reason
from plateflow.operators import pricing
from plateflow.plans.intake import LINE_CHANGES, process_feed
from plateflow.schema import FOOD_ORDERS, MONEY_SUM, ORDER_LINES
from plateflow.sources.warehouse import open_output, read_tables


def recompute_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute all subtotals and totals at current menu prices, and report old and new totals.

    Lines and orders are committed together. An amount that overflows the money type becomes null
    and is flagged rather than failing the job. Payment amounts are not updated.
    """
    tables = open_output(spark, data_dir, out_dir).update(pricing.recompute_totals)
    return tables.with_notes("food_orders").select(
        "order_id",
        "old_total",
        F.col("total_amount").alias("new_total"),
        coalesce_zero("lines_changed").alias("lines_changed"),
        F.col("total_amount").isNull().alias("overflow"),
    )


def apply_line_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge line inserts, updates and deletes, refresh all totals, and return the resulting lines.

    An insert or update requires an existing order and item, a positive quantity and an amount
    that does not overflow. Invalid changes and those matching no line are logged with a reason.
    """
    return process_feed(spark, data_dir, out_dir, LINE_CHANGES).after["order_lines"]


def line_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with recomputed subtotals, without writing them."""
    tables = read_tables(spark, data_dir)
    priced_lines = pricing.price_lines(tables["order_lines"], tables["menu_items"])
    return priced_lines.select(*ORDER_LINES.columns)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with recomputed totals, without writing them."""
    tables = read_tables(spark, data_dir)
    priced_lines = pricing.price_lines(tables["order_lines"], tables["menu_items"])
    return pricing.compute_order_totals(tables["food_orders"], priced_lines).select(
        *FOOD_ORDERS.columns
    )


def audit_stale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored amounts do not match their lines or the menu prices. Read-only.

    The finding is the first that applies: `no_total`, `sum_mismatch` (the total is not the sum of
    the stored subtotals) or `stale_prices` (a subtotal is not quantity times the current price).
    """
    tables = read_tables(spark, data_dir)
    is_stale = F.col("price").isNotNull() & ~F.col("subtotal").eqNullSafe(line_amount())
    line_stats = (
        pricing.with_prices(tables["order_lines"], tables["menu_items"])
        .groupBy("order_id")
        .agg(
            F.sum("subtotal").alias("line_sum"),
            F.count_if(is_stale).alias("stale_lines"),
        )
    )
    finding = first_failure_reason(
        ("no_total", F.col("total_amount").isNull()),
        ("sum_mismatch", F.col("total_amount") != coalesce_zero("line_sum")),
        ("stale_prices", F.col("stale_lines") > 0),
    )
    orders_with_stats = tables["food_orders"].join(line_stats, "order_id", "left")
    return orders_with_stats.filter(finding.isNotNull()).select(
        "order_id",
        finding.alias("finding"),
        F.col("total_amount").alias("stored_total"),
        coalesce_zero("line_sum").cast(MONEY_SUM).alias("line_sum"),
        coalesce_zero("stale_lines").alias("stale_lines"),
    )
