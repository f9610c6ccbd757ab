"""Exact level-wise frequent itemset mining.

Only frequent itemsets are extended, and only by items that form a frequent itemset with the same
prefix in the same basket. Self-joins on large baskets are avoided where possible: an itemset with
a support of at least n must also occur outside its n - 1 largest baskets. Candidates are therefore
generated from the other baskets, and the largest ones are only probed for those candidates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.operators.joins import lookup_join, tiled_join, union_all
from plateflow.sources.scratch import stage, staged

# Up to this many items, extending an itemset within its basket is cheaper than probing the basket.
SMALL_BASKET = 64

# An itemset is sorted ascending and stored as its last item plus a prefix of the other items.
_ITEMSET_KEYS = ["prefix", "item_id"]
_GROUP_KEYS = ["order_id", "prefix"]
_ITEM_ARRAY_TYPE = "array<bigint>"


@staged
def frequent_sets(baskets: DataFrame, min_count: int, max_size: int) -> DataFrame:
    """Return the sorted `items` and `order_count` of all frequent itemsets of size 2 to `max_size`.

    `baskets` must contain distinct (order_id, item_id) rows, and is read more than once.
    """
    large_baskets = (
        baskets.groupBy("order_id").count().filter(F.col("count") > SMALL_BASKET)
    )
    large_baskets = stage(large_baskets.withColumnRenamed("count", "basket_size"))
    extend = (
        _extend_without_pruning
        if large_baskets.isEmpty()
        else partial(_extend_with_pruning, min_count=min_count)
    )
    # Small baskets get a placeholder size of 1, since they are neither ranked nor tiled.
    basket_items = lookup_join(
        _filter_frequent_occurrences(baskets, ["item_id"], min_count),
        large_baskets,
        "order_id",
        "left",
    )
    occurrences = basket_items.fillna(1, "basket_size").withColumn(
        "prefix", F.array().cast(_ITEM_ARRAY_TYPE)
    )

    levels = []
    for size in range(2, max_size + 1):
        occurrences = extend(occurrences)
        if size < max_size:
            occurrences = stage(
                _filter_frequent_occurrences(occurrences, _ITEMSET_KEYS, min_count)
            )
        levels.append(_count_frequent_sets(occurrences, _ITEMSET_KEYS, min_count))
    items = F.array_append("prefix", F.col("item_id"))
    return union_all(levels).select(items.alias("items"), "order_count")


def _count_frequent_sets(
    occurrences: DataFrame, keys: list[str], min_count: int
) -> DataFrame:
    counts = occurrences.groupBy(*keys).agg(F.count("*").alias("order_count"))
    return counts.filter(F.col("order_count") >= min_count)


def _filter_frequent_occurrences(
    occurrences: DataFrame, keys: list[str], min_count: int
) -> DataFrame:
    return lookup_join(
        occurrences,
        _count_frequent_sets(occurrences, keys, min_count),
        keys,
        "left_semi",
    )


def _extend_without_pruning(occurrences: DataFrame) -> DataFrame:
    """Return all occurrences of itemsets extended by one item. Used when every basket is small."""
    siblings = occurrences.withColumnRenamed("item_id", "added")
    return _apply_extensions(
        occurrences.join(siblings, [*_GROUP_KEYS, "basket_size"]).filter(
            _is_ascending_extension()
        )
    )


def _extend_with_pruning(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Return all occurrences of itemsets extended by one item that can still reach `min_count`."""
    is_large = F.col("basket_size") > SMALL_BASKET
    siblings = occurrences.withColumnRenamed("item_id", "added")
    largest_baskets = stage(
        _get_largest_baskets(occurrences.filter(is_large), min_count - 1)
    )
    remaining = occurrences.join(
        largest_baskets, ["order_id", *_ITEMSET_KEYS], "left_anti"
    )
    scanned = stage(
        tiled_join(remaining, siblings, _GROUP_KEYS, "basket_size", "added").filter(
            _is_ascending_extension()
        )
    )
    candidates = lookup_join(
        scanned.select(*_ITEMSET_KEYS, "added").distinct(),
        largest_baskets,
        _ITEMSET_KEYS,
    )
    probed = candidates.join(
        siblings.filter(is_large), [*_GROUP_KEYS, "added"], "left_semi"
    )
    return _apply_extensions(scanned.unionByName(probed))


def _is_ascending_extension() -> Column:
    return F.col("added") > F.col("item_id")


def _apply_extensions(extensions: DataFrame) -> DataFrame:
    return extensions.select(
        "order_id",
        "basket_size",
        F.array_append("prefix", F.col("item_id")).alias("prefix"),
        F.col("added").alias("item_id"),
    )


def _get_largest_baskets(occurrences: DataFrame, count: int) -> DataFrame:
    """Return the `count` largest baskets per itemset. Spark also applies the limit before the shuffle."""
    size_window = Window.partitionBy(*_ITEMSET_KEYS).orderBy(
        F.desc("basket_size"), "order_id"
    )
    ranked = occurrences.withColumn("rank", F.row_number().over(size_window))
    return ranked.filter(F.col("rank") <= count).drop("rank")
