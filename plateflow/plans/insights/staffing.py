"""Restaurant peak-hour analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions.text import text_equals
from plateflow.functions.times import iso_weekday
from plateflow.operators.views import dated_orders, restaurant_orders
from plateflow.sources.warehouse import read_tables


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each restaurant's orders and cancellations by weekday and hour, for staffing."""
    tables = read_tables(spark, data_dir)
    hourly_counts = (
        restaurant_orders(tables, dated_orders(tables))
        .groupBy(
            "restaurant_id",
            iso_weekday("order_date").alias("weekday"),
            F.hour("order_date").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(text_equals("status", "cancelled")).alias("cancelled_count"),
        )
    )
    # Each restaurant's window partition has at most one row per hour of the week.
    restaurant_total = F.sum("order_count").over(Window.partitionBy("restaurant_id"))
    return hourly_counts.withColumn("share", F.col("order_count") / restaurant_total)
