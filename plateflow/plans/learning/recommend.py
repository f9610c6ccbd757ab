"""Recommendations for items that a customer has not ordered yet.

Customers return to a few restaurants, so the model combines popularity rankings over item groups
(the `shelf` column): one per restaurant and one global. Each group ranks its items by buyer count.
An item's score is the customer's affinity for a group times the item's share of the group's buyers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.functions.text import text_equals
from plateflow.functions.times import timestamp_literal
from plateflow.operators.joins import lookup_join
from plateflow.operators.running import position, previous, with_running_aggregates
from plateflow.operators.views import lines_with_restaurant
from plateflow.plans.learning.features import DEFAULT_CUTOFF
from plateflow.sources.scratch import stage, staged
from plateflow.sources.warehouse import read_tables

# Affinity for the global group, equivalent to this many order lines from one restaurant.
_MARKET_AFFINITY = 1.0


@staged
def recommend_items(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    top: int = 10,
) -> DataFrame:
    """Recommend `top` new items to each customer, based on purchases before `cutoff`."""
    tables = read_tables(spark, data_dir)
    is_eligible = (F.col("order_date") < timestamp_literal(cutoff)) & ~text_equals(
        "status", "cancelled"
    )
    lines = lines_with_restaurant(tables).filter(F.col("quantity") > 0)
    global_group = F.struct(F.lit(None).cast("long").alias("restaurant_id"))
    purchases = stage(
        lookup_join(lines, tables["food_orders"].filter(is_eligible), "order_id")
        .groupBy("customer_id", "item_id", "restaurant_id")
        .agg(F.count("*").alias("lines"))
    ).withColumn("shelf", F.explode(F.array(F.struct("restaurant_id"), global_group)))

    item_ranks = stage(_rank_items_by_group(purchases))
    ranked_purchases = lookup_join(purchases, item_ranks, ["shelf", "item_id"])
    candidates = lookup_join(
        _get_top_unpurchased_ranks(ranked_purchases, top),
        item_ranks,
        ["shelf", "place"],
    )
    # Each item is in two groups, so the best 2 * top candidates contain the best `top` items.
    candidates = _top_n_per_customer(
        candidates.withColumn("score", F.col("affinity") * F.col("share")), 2 * top
    )
    scores = candidates.groupBy("customer_id", "item_id").agg(
        F.max("score").alias("score")
    )
    return _top_n_per_customer(scores, top)


def _top_n_per_customer(scored: DataFrame, n: int) -> DataFrame:
    """Return each customer's top `n` rows. Spark also applies the limit before the shuffle."""
    score_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item_id")
    ranked = scored.withColumn("position", F.row_number().over(score_window))
    top_rows = ranked.filter(F.col("position") <= n)
    return top_rows.select("customer_id", "position", "item_id", "score")


def _rank_items_by_group(purchases: DataFrame) -> DataFrame:
    """Compute each item's 1-based popularity rank (`place`) and `share` of buyers per group."""
    items = purchases.groupBy("shelf", "item_id").agg(F.count("*").alias("buyers"))
    items = stage(items.withColumn("obscurity", -F.col("buyers")))
    ranked = with_running_aggregates(
        items, ["shelf"], ["obscurity", "item_id"], place=position()
    )
    group_totals = items.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    share = (F.col("buyers") / F.col("shelf_buyers")).alias("share")
    return lookup_join(ranked, group_totals, "shelf").select(
        "shelf", "item_id", "place", share
    )


def _get_top_unpurchased_ranks(purchases: DataFrame, n: int) -> DataFrame:
    """Return the first `n` unpurchased ranks in each group that a customer has bought from.

    No later rank can be in their top `n`. Ranks are generated from the gaps between purchased
    ranks, so the cost scales with purchases even for a customer who has bought nearly everything.
    """
    partition_keys = ["customer_id", "shelf"]
    purchases = stage(purchases.select(*partition_keys, "place", "lines"))
    is_global_group = F.col("shelf.restaurant_id").isNull()
    affinities = purchases.groupBy(*partition_keys).agg(
        F.when(is_global_group, _MARKET_AFFINITY)
        .otherwise(F.sum("lines"))
        .alias("affinity"),
        F.count("*").alias("bought"),
    )
    numbered = with_running_aggregates(
        purchases,
        partition_keys,
        ["place"],
        number=position(),
        prior=previous(F.col("place")),
    )

    def rank_range(start_exclusive: Column, end_inclusive: Column) -> Column:
        return F.when(
            start_exclusive < end_inclusive,
            F.sequence(start_exclusive + 1, end_inclusive),
        ).otherwise(F.array())

    rank, row_number = F.col("place"), F.col("number")
    gap_ranks = rank_range(
        coalesce_zero("prior"), F.least(rank - 1, row_number - 1 + n)
    )
    trailing_ranks = rank_range(
        rank, F.when(row_number == F.col("bought"), row_number + n)
    )
    unpurchased_rank = F.explode(F.concat(gap_ranks, trailing_ranks)).alias("place")
    return lookup_join(numbered, affinities, partition_keys).select(
        *partition_keys, "affinity", unpurchased_rank
    )
