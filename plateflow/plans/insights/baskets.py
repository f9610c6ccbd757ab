"""Market basket analysis. A basket is the set of distinct items in an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.item_sets import frequent_sets
from plateflow.operators.joins import lookup_join
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables


def items_ordered_together(
    spark: SparkSession, data_dir: str, *, min_orders: int = 5
) -> DataFrame:
    """Find item pairs that occur in at least `min_orders` baskets, with confidence and lift."""
    baskets = _load_basket_items(spark, data_dir)
    basket_count = baskets.select("order_id").distinct().count()
    item_counts = baskets.groupBy("item_id").count()
    pairs = frequent_sets(baskets, min_orders, max_size=2).select(
        F.col("items")[0].alias("item_a"),
        F.col("items")[1].alias("item_b"),
        "order_count",
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, item_counts.toDF(f"item_{side}", f"count_{side}"), f"item_{side}"
        )
    confidence_ab = F.col("order_count") / F.col("count_a")
    return pairs.select(
        "item_a",
        "item_b",
        "order_count",
        confidence_ab.alias("confidence_ab"),
        (F.col("order_count") / F.col("count_b")).alias("confidence_ba"),
        (confidence_ab * basket_count / F.col("count_b")).alias("lift"),
    )


def frequent_item_sets(
    spark: SparkSession, data_dir: str, *, min_orders: int = 10, max_size: int = 5
) -> DataFrame:
    """Find candidate set meals: sets of 2 to `max_size` items in at least `min_orders` baskets."""
    return frequent_sets(
        _load_basket_items(spark, data_dir), min_orders, max_size
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("item_set"),
        F.size("items").alias("set_size"),
        "order_count",
    )


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_tables(spark, data_dir)["order_lines"].filter(F.col("quantity") > 0)
    return stage(lines.select("order_id", "item_id").distinct())
