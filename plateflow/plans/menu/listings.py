"""Restaurant listings, menu listings and price statistics."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.text import text_in, text_equals, text_key
from plateflow.functions.times import timestamp_literal
from plateflow.operators import views
from plateflow.operators.joins import lookup_join
from plateflow.operators.running import position, with_running_aggregates, total
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import Warehouse, read_tables


def restaurant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all restaurants as they are stored."""
    return read_tables(spark, data_dir)["restaurants"]


def full_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every item with its restaurant, and publish the list as the view `full_menu`."""
    return Warehouse(spark, data_dir).publish_view("full_menu", views.full_menu)


def browse_menu(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: tuple[str, ...] = ("grills", "noodles", "wraps"),
    max_price: Decimal = Decimal("15.00"),
    page_size: int = 20,
) -> DataFrame:
    """Paginate each location's items in `categories` priced up to `max_price`, cheapest first."""
    in_price_range = (F.col("price") > 0) & (F.col("price") <= F.lit(max_price))
    items = (
        views.full_menu(read_tables(spark, data_dir))
        .filter(text_in("category", categories) & in_price_range)
        .withColumn("location_key", text_key("location"))
        .select("item_id", "location_key", "restaurant_name", "item_name", "price")
    )
    ranked = with_running_aggregates(
        stage(items), ["location_key"], ["price", "item_id"], position=position()
    )
    return ranked.select(
        "item_id",
        "location_key",
        "position",
        F.ceil(F.col("position") / page_size).alias("page"),
        "restaurant_name",
        "item_name",
        "price",
    )


def menu_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item and restaurant counts, price range and exact median by location and category.

    The median comes from a cumulative price histogram, so no task has to hold an entire group.
    """
    # A struct join key still matches when the category is null.
    group_key = F.struct(
        text_key("location").alias("location_key"),
        text_key("category").alias("category_key"),
    )
    items = views.full_menu(read_tables(spark, data_dir)).withColumn("group", group_key)
    profiles = items.groupBy("group").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("restaurant_id").alias("restaurant_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    histogram = stage(items.groupBy("group", "price").agg(F.count("*").alias("items")))
    cumulative_counts = with_running_aggregates(
        histogram, ["group"], ["price"], up_to=total(F.col("items"))
    )
    midpoint = F.col("item_count") / 2
    is_median_bin = (F.col("up_to") >= midpoint) & (
        F.col("up_to") - F.col("items") <= midpoint
    )
    return (
        lookup_join(cumulative_counts, profiles, "group")
        .filter(is_median_bin)
        .groupBy(*profiles.columns)
        .agg(F.avg("price").cast("decimal(11,3)").alias("median_price"))
        .select(
            "group.*",
            "item_count",
            "restaurant_count",
            "min_price",
            "median_price",
            "max_price",
        )
    )


def unordered_menu_items(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """List the items with no orders since `cutoff`, and whether each can be deleted.

    Cancelled and undated orders are ignored, but their lines still block deletion.
    """
    tables = read_tables(spark, data_dir)
    orders = views.dated_orders(tables).filter(~text_equals("status", "cancelled"))
    usage = (
        lookup_join(tables["order_lines"], orders, "order_id", "left")
        .groupBy("item_id")
        .agg(F.max("order_date").alias("last_ordered"), F.count("*").alias("lines"))
    )
    is_inactive = F.col("last_ordered").isNull() | (
        F.col("last_ordered") < timestamp_literal(cutoff)
    )
    items = tables["menu_items"].join(usage, "item_id", "left").filter(is_inactive)
    return items.select(
        "item_id",
        "restaurant_id",
        "last_ordered",
        F.col("lines").isNull().alias("deletable"),
    )
