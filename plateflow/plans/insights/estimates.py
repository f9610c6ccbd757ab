"""Approximate aggregations that use mergeable sketches to avoid the shuffle of an exact result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions.text import text_key
from plateflow.functions.times import truncate_to_month
from plateflow.operators.views import dated_orders, restaurant_orders
from plateflow.sources.warehouse import read_tables

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Limits the quantile rank error to 0.1% of the group size.
_QUANTILE_ACCURACY = 1000

# 2**13 registers give a distinct count a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of stored order totals, by month and status."""
    quantiles = F.percentile_approx(
        "total_amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        dated_orders(read_tables(spark, data_dir))
        .filter(F.col("total_amount").isNotNull())
        .groupBy(
            truncate_to_month("order_date").alias("order_month"),
            text_key("status").alias("status_key"),
        )
        .agg(F.count("*").alias("order_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_restaurant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each restaurant's distinct customer count, per month and overall.

    The overall row has a null month. It merges the monthly sketches to avoid rescanning the
    orders.
    """
    tables = read_tables(spark, data_dir)
    monthly_sketches = (
        restaurant_orders(tables, dated_orders(tables))
        .groupBy("restaurant_id", truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    grouping_sets = [["restaurant_id", "order_month"], ["restaurant_id"]]
    return monthly_sketches.groupingSets(
        grouping_sets, "restaurant_id", "order_month"
    ).agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def approx_popular_items(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Return the top items by order line count.

    No sketch is needed: scan tasks shuffle one count per item, so the result is exact.
    """
    lines = read_tables(spark, data_dir)["order_lines"]
    sort_keys = [F.desc("approx_lines"), "item_id"]
    line_counts = lines.groupBy("item_id").agg(F.count("*").alias("approx_lines"))
    top_items = line_counts.orderBy(*sort_keys).limit(top)
    return top_items.withColumn(
        "position", F.row_number().over(Window.orderBy(*sort_keys))
    )
