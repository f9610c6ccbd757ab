"""A small, valid shop dataset whose totals can be checked by hand.

All names, emails and passwords are synthetic.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from plateflow import Tables
from plateflow.schema import DECLARED_TABLES
from tests.support import Rows, build_arrow_table, collect_column_by_key

NOON = datetime(2025, 6, 1, 12)
NOW = datetime(2026, 3, 8, 2, 30)

# Menu prices keyed by restaurant ID, in item ID order.
_PRICES = {1: [350, 300, 120, 40, 150], 2: [650, 550, 80, 60, 120], 3: [850, 1200]}
_MENU = [
    (restaurant_id, price)
    for restaurant_id, prices in _PRICES.items()
    for price in prices
]

SHOP_TABLES = {
    "restaurants": [
        (restaurant_id, f"Kitchen {restaurant_id}", "Old Town", None)
        for restaurant_id in _PRICES
    ],
    "menu_items": [
        (item_id, restaurant_id, f"Dish {item_id}", "Main", price)
        for item_id, (restaurant_id, price) in enumerate(_MENU, start=1)
    ],
    "customers": [
        (1, "Ada", "ada@example.test", None, None, "SECRET1"),
        (2, "Bo", "bo@example.test", None, None, "SECRET2"),
    ],
    "food_orders": [(1, 1, NOON, "completed", 980), (2, 2, NOON, "pending", 770)],
    "order_lines": [
        (1, 1, 1, 2, 700),
        (2, 1, 4, 4, 160),
        (3, 1, 3, 1, 120),
        (4, 2, 6, 1, 650),
        (5, 2, 9, 2, 120),
    ],
    "payments": [
        (1, 1, "JazzCash", "completed", 980, NOON),
        (2, 2, "Cash", "pending", 770, NOON),
    ],
}


def make_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), DECLARED_TABLES[table_name].struct
    )


def build_shop_tables(spark: SparkSession, **overrides: Rows) -> Tables:
    return Tables.of(
        **{
            name: make_df(spark, name, rows)
            for name, rows in (SHOP_TABLES | overrides).items()
        }
    )


def requests(
    spark: SparkSession, feed: str, *rows: dict, first_id: int = 1
) -> DataFrame:
    """Build a request batch from `rows`, assigning sequential request IDs from `first_id`."""
    return make_df(
        spark, feed, [{"request_id": n, **row} for n, row in enumerate(rows, first_id)]
    )


def totals(tables: Tables) -> dict[int, Decimal | None]:
    return collect_column_by_key(tables["food_orders"], "order_id", "total_amount")


def reasons(outcomes: DataFrame, column: str = "reason") -> list:
    return list(collect_column_by_key(outcomes, "request_id", column).values())
