"""Restaurant competition analysis: PageRank and customer overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.operators.graphs import pagerank
from plateflow.operators.joins import semi_join
from plateflow.operators.running import previous, with_running_aggregates
from plateflow.operators.similarity import similar_sets
from plateflow.operators.views import (
    dated_orders,
    lines_with_restaurant,
    restaurant_orders,
)
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables
from plateflow.tables import Tables


def restaurant_rank(
    spark: SparkSession, data_dir: str, *, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank restaurants by PageRank over the graph of customer transitions between them.

    Each order is assigned to the known restaurant with the most lines in it. A transition is a
    pair of consecutive orders by the same customer at different restaurants.
    """
    tables = read_tables(spark, data_dir)
    edges = stage(_build_transition_edges(tables))
    nodes = tables["restaurants"].select(F.col("restaurant_id").alias("node"))
    incoming_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    ranked = pagerank(nodes, edges, steps, damping).join(
        incoming_weights, "node", "left"
    )
    return ranked.select(
        F.col("node").alias("restaurant_id"),
        "score",
        coalesce_zero("weight").alias("switches_in"),
    )


def _build_transition_edges(tables: Tables) -> DataFrame:
    line_counts = (
        lines_with_restaurant(tables).groupBy("order_id", "restaurant_id").count()
    )
    rank_key = F.struct(-F.col("count"), "restaurant_id")
    orders = (
        semi_join(line_counts, tables["restaurants"], "restaurant_id")
        .groupBy("order_id")
        .agg(F.min_by("restaurant_id", rank_key).alias("target"))
        .join(
            dated_orders(tables).select("order_id", "customer_id", "order_date"),
            "order_id",
        )
    )
    sort_keys = ["order_date", "order_id"]
    lagged = with_running_aggregates(
        stage(orders), ["customer_id"], sort_keys, node=previous(F.col("target"))
    )
    transitions = lagged.filter(F.col("node") != F.col("target"))
    return transitions.groupBy("node", "target").agg(F.count("*").alias("weight"))


def similar_restaurants(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.2
) -> DataFrame:
    """Find all restaurant pairs whose customer sets meet the Jaccard similarity `threshold`."""
    tables = read_tables(spark, data_dir)
    restaurant_customers = restaurant_orders(tables, tables["food_orders"]).select(
        "restaurant_id", "customer_id"
    )
    customer_sets = stage(restaurant_customers.distinct().toDF("set_id", "member"))
    return similar_sets(customer_sets, threshold).toDF(
        "restaurant_a", "restaurant_b", "similarity", "customers_a", "customers_b"
    )
