"""Published views and base joins shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.operators.joins import hint_hash_join_if_large, lookup_join
from plateflow.tables import Tables


def get_first_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the payment with the lowest id for each order."""
    first_payment = F.min_by(F.struct(*columns), "payment_id")
    return (
        payments.groupBy("order_id")
        .agg(first_payment.alias("first"))
        .select("order_id", "first.*")
    )


def with_line_count(
    orders: DataFrame, lines: DataFrame, count_column: str
) -> DataFrame:
    """Add each order's line count. Aggregating before the join avoids skew from large orders."""
    counts = lines.groupBy("order_id").agg(F.count("*").alias(count_column))
    return orders.join(counts, "order_id", "left").withColumn(
        count_column, coalesce_zero(count_column)
    )


def order_summary(tables: Tables) -> DataFrame:
    """Return every order of a known customer, with its stored total, payment and line count."""
    payments = get_first_payments(
        tables["payments"], "payment_method", "payment_status"
    )
    orders = tables["food_orders"].join(payments, "order_id", "left")
    orders = with_line_count(orders, tables["order_lines"], "item_count")
    return orders.join(customer_directory(tables), "customer_id").select(
        "order_id",
        F.col("name").alias("customer_name"),
        "email",
        "order_date",
        "status",
        "total_amount",
        "payment_method",
        "payment_status",
        "item_count",
    )


def full_menu(tables: Tables) -> DataFrame:
    """Return every menu item of a known restaurant, with that restaurant's name and location."""
    restaurants = tables["restaurants"].withColumnRenamed("name", "restaurant_name")
    menu = tables["menu_items"].join(restaurants, "restaurant_id")
    return menu.select(
        "item_id",
        "restaurant_id",
        "restaurant_name",
        "location",
        F.col("name").alias("item_name"),
        "category",
        "price",
    )


def customer_directory(tables: Tables) -> DataFrame:
    """Return customers without their phone, address or password hash."""
    return tables["customers"].select("customer_id", "name", "email")


VIEWS = {"order_summary": order_summary, "full_menu": full_menu}


def lines_with_restaurant(tables: Tables) -> DataFrame:
    """Return the order lines whose item is on the menu, with the item's `restaurant_id`."""
    items = tables["menu_items"].select("item_id", "restaurant_id")
    return lookup_join(tables["order_lines"], hint_hash_join_if_large(items), "item_id")


def restaurant_orders(tables: Tables, orders: DataFrame) -> DataFrame:
    """Expand `orders` to one row per order and restaurant, with that pair's `line_count`."""
    grouped_lines = lines_with_restaurant(tables).groupBy("order_id", "restaurant_id")
    return lookup_join(
        grouped_lines.agg(F.count("*").alias("line_count")), orders, "order_id"
    )


def dated_orders(tables: Tables) -> DataFrame:
    return tables["food_orders"].filter(F.col("order_date").isNotNull())
