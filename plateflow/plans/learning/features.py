"""Feature engineering shared across models."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.operators.views import lines_with_restaurant
from plateflow.tables import Tables

# By default, models train on data from before this timestamp.
DEFAULT_CUTOFF = datetime(2025, 10, 1)

_DAYTIME_HOURS = (5, 21)


def with_basket_features(tables: Tables, orders: DataFrame) -> DataFrame:
    """Add the order's main `restaurant_id`, `line_count` and `max_quantity`.

    Only lines with a known item are included; all three are null if the order has no such lines.
    """
    grouped_lines = lines_with_restaurant(tables).groupBy("order_id", "restaurant_id")
    basket_features = (
        grouped_lines.agg(
            F.count("*").alias("lines"), F.max("quantity").alias("quantity")
        )
        .groupBy("order_id")
        .agg(
            F.min_by("restaurant_id", F.struct(-F.col("lines"), "restaurant_id")).alias(
                "main"
            ),
            F.sum("lines").alias("line_count"),
            F.max("quantity").alias("max_quantity"),
        )
        .withColumnRenamed("main", "restaurant_id")
    )
    return orders.join(basket_features, "order_id", "left")


def log_scale(column: Column | str) -> Column:
    """Apply a log1p transform to a skewed feature, mapping null and negative values to 0."""
    return F.log1p(F.greatest(column, F.lit(0)))


def time_of_day(timestamp_column: str) -> list[Column]:
    """Return a cyclical (sine and cosine) encoding of the hour, plus a nighttime flag."""
    hour = F.hour(timestamp_column)
    angle = hour * (2 * math.pi / 24)
    return [F.sin(angle), F.cos(angle), ~hour.between(*_DAYTIME_HOURS)]
