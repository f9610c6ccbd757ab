"""Revenue reports for completed orders, based on stored amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions.money import money_sum, coalesce_zero
from plateflow.functions.rules import any_of, first_failure_reason
from plateflow.functions.text import text_equals, text_key
from plateflow.functions.times import truncate_to_day, truncate_to_month
from plateflow.operators.joins import lookup_join, semi_join
from plateflow.operators.views import dated_orders, lines_with_restaurant
from plateflow.schema import MONEY_SUM
from plateflow.sources.warehouse import read_tables

# Rollup levels and their grouping keys.
_ROLLUP_KEYS = ["location_key", "restaurant_id", "order_month"]
_ROLLUP_LEVELS = {
    "all": [],
    "location": _ROLLUP_KEYS[:1],
    "restaurant": _ROLLUP_KEYS[:2],
    "month": _ROLLUP_KEYS,
}


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order counts and revenue, with a rolling seven-day sum and a running total.

    Days without orders are zero-filled. The unpartitioned windows process one row per calendar
    day, so their size does not grow with order volume.
    """
    is_completed = text_equals("status", "completed")
    daily_totals = (
        dated_orders(read_tables(spark, data_dir))
        .groupBy(truncate_to_day("order_date").alias("busy_day"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_completed).alias("completed_count"),
            F.count_if(text_equals("status", "cancelled")).alias("cancelled_count"),
            money_sum(F.when(is_completed, F.col("total_amount"))).alias("revenue"),
        )
    )
    measures = daily_totals.drop("busy_day").columns
    next_active_day = F.lead("busy_day").over(Window.orderBy("busy_day"))
    calendar = daily_totals.withColumn(
        "until", F.coalesce(F.date_sub(next_active_day, 1), "busy_day")
    )
    calendar = calendar.withColumn(
        "order_day", F.explode(F.sequence("busy_day", "until"))
    )
    has_orders = F.col("order_day") == F.col("busy_day")
    zero_filled = calendar.select(
        "order_day",
        *[
            coalesce_zero(F.when(has_orders, F.col(name))).alias(name)
            for name in measures
        ],
    )
    date_window = Window.orderBy("order_day")
    return zero_filled.withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(date_window.rowsBetween(-6, 0))
            .cast(MONEY_SUM),
            "revenue_to_date": F.sum("revenue").over(date_window).cast(MONEY_SUM),
        }
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by location, restaurant and month, with subtotals and a grand total.

    Distinct order and customer counts are exact at every level.
    """
    tables = read_tables(spark, data_dir)
    sales = (
        lines_with_restaurant(tables)
        .filter(F.col("quantity") > 0)
        .groupBy("order_id", "restaurant_id")
        .agg(F.sum("subtotal").alias("revenue"), F.count("*").alias("line_count"))
    )
    restaurants = tables["restaurants"].withColumn("location_key", text_key("location"))
    sales = lookup_join(sales, restaurants, "restaurant_id")
    orders = dated_orders(tables).filter(text_equals("status", "completed"))
    # Each order now has one row per restaurant, and the window below reuses this join's shuffle.
    sales = sales.join(
        orders.withColumn("order_month", truncate_to_month("order_date")), "order_id"
    )

    # Flag the first row of each order and customer in every group so distinct counts become
    # sums. Each shuffle then moves the sales rows once instead of once per rollup level.
    sales = _flag_first_occurrence(sales, ["order_id", "customer_id"], "orders")
    measures = [
        "revenue",
        "line_count",
        *(f"orders_{level}" for level in _ROLLUP_LEVELS),
    ]
    customer_sales = sales.groupBy("customer_id", *_ROLLUP_KEYS).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    # Flag customers per location to avoid skew from those who order in many locations. The
    # grand total must therefore aggregate by customer first, so each is counted only once.
    customer_sales = _flag_first_occurrence(
        customer_sales, ["customer_id", "location_key"], "customers"
    )
    grouping_sets = [keys or ["customer_id"] for keys in _ROLLUP_LEVELS.values()]
    is_customer_level = F.grouping("customer_id") == 0
    subtotals = customer_sales.groupingSets(
        grouping_sets, "customer_id", *_ROLLUP_KEYS
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("line_count").alias("line_count"),
        _sum_first_occurrence_flags("orders").alias("order_count"),
        F.when(is_customer_level, 1)
        .otherwise(_sum_first_occurrence_flags("customers"))
        .alias("customer_count"),
    )
    level = first_failure_reason(
        ("month", F.col("order_month").isNotNull()),
        ("restaurant", F.col("restaurant_id").isNotNull()),
        ("location", F.col("location_key").isNotNull()),
        ("all", F.lit(True)),
    )
    return subtotals.groupBy(level.alias("level"), *_ROLLUP_KEYS).agg(
        money_sum("revenue").alias("revenue"),
        F.sum("line_count").alias("line_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("customer_count").alias("customer_count"),
    )


def _flag_first_occurrence(
    sales: DataFrame, partition_keys: list[str], prefix: str
) -> DataFrame:
    """Add a `<prefix>_<level>` flag column for each rollup level.

    The flag is 1 on the first row per `partition_keys` value in each of the level's groups, else 0.
    """
    window = Window.partitionBy(*partition_keys).orderBy(*_ROLLUP_KEYS)

    def is_first(keys: list[str]) -> Column:
        key_changes = (~F.lag(key).over(window).eqNullSafe(F.col(key)) for key in keys)
        return any_of([F.row_number().over(window) == 1, *key_changes]).cast("int")

    return sales.withColumns(
        {f"{prefix}_{level}": is_first(keys) for level, keys in _ROLLUP_LEVELS.items()}
    )


def _sum_first_occurrence_flags(prefix: str) -> Column:
    """Sum the `_flag_first_occurrence` flags for the current grouping set's rollup level."""
    return F.sum(
        F.when(F.grouping("order_month") == 0, F.col(f"{prefix}_month"))
        .when(F.grouping("restaurant_id") == 0, F.col(f"{prefix}_restaurant"))
        .when(F.grouping("location_key") == 0, F.col(f"{prefix}_location"))
        .otherwise(F.col(f"{prefix}_all"))
    )


def top_items_per_restaurant(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Find each restaurant's best-selling items by units in completed orders."""
    tables = read_tables(spark, data_dir)
    completed_orders = tables["food_orders"].filter(text_equals("status", "completed"))
    sales = (
        semi_join(
            tables["order_lines"].filter(F.col("quantity") > 0),
            completed_orders,
            "order_id",
        )
        .groupBy("item_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("subtotal").alias("revenue"),
        )
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a huge menu in full.
    rank_window = Window.partitionBy("restaurant_id").orderBy(
        F.desc("units"), "item_id"
    )
    ranked = sales.join(tables["menu_items"], "item_id").select(
        "restaurant_id",
        F.row_number().over(rank_window).alias("position"),
        "item_id",
        F.col("name").alias("item_name"),
        "units",
        "order_count",
        "revenue",
    )
    return ranked.filter(F.col("position") <= top)
