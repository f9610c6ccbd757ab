"""Brute-force and worst-case tests for connected components, itemsets and set similarity."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plateflow.operators import item_sets, joins, similarity
from plateflow.operators.graphs import connected_components
from tests.support import collect_sorted_rows


def create_pairs_df(spark, pairs, *columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs))), names=list(columns))
    )


def create_memberships_df(spark, sets: list[set[int]], *columns):
    pairs = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    return create_pairs_df(spark, pairs, *columns)


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = range(3000)
    star = range(5000, 9000)
    ring = range(-7, -1)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[-1]) for leaf in star],
        *zip(ring, [*ring[1:], ring[0]]),
        (99_999, 99_999),
    ]
    labels = connected_components(
        create_pairs_df(spark, edges * 2, "node", "neighbour")
    )
    groups = labels.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(groups, "nodes") == [
        (list(ring),),
        (list(chain),),
        (list(star),),
    ]


def test_item_sets_match_brute_force_with_probing_and_tiling(spark, monkeypatch):
    monkeypatch.setattr(item_sets, "SMALL_BASKET", 5)
    monkeypatch.setattr(joins, "TILE_SIZE", 4)
    rng = random.Random(3)
    baskets = [
        set(rng.sample(range(-4, 14), rng.choice([1, 2, 3, 5, 9, 12])))
        for _ in range(40)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    result = item_sets.frequent_sets(
        create_memberships_df(spark, baskets, "order_id", "item_id"), 4, 4
    )
    assert collect_sorted_rows(result) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 4
    )


def test_basket_with_all_items_avoids_quadratic_self_join(spark):
    num_items = 200_000
    large_basket_df = spark.range(num_items).select(
        F.lit(-1).cast("long").alias("order_id"), "id"
    )
    two_item_baskets_df = spark.range(2 * num_items).select(
        F.floor(F.col("id") / 2), F.col("id") % num_items
    )
    result = item_sets.frequent_sets(
        large_basket_df.union(two_item_baskets_df).toDF("order_id", "item_id"), 3, 2
    )
    assert collect_sorted_rows(result.groupBy("order_count").count()) == [
        (3, num_items // 2)
    ]


def test_similarity_is_exact_with_high_frequency_members(spark, monkeypatch):
    monkeypatch.setattr(similarity, "NARROW_REACH", 6)
    monkeypatch.setattr(joins, "TILE_SIZE", 4)
    rng = random.Random(5)
    sets = [
        {
            *rng.sample(range(6), rng.randrange(5)),
            *rng.sample(range(6, 90), rng.randrange(12)),
        }
        for _ in range(60)
    ]
    expected = [
        (a, b, len(left & right) / len(left | right), len(left), len(right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left & right and 5 * len(left & right) >= len(left | right)
    ]
    result = similarity.similar_sets(
        create_memberships_df(spark, sets, "set_id", "member"), 0.2
    )
    assert collect_sorted_rows(result) == expected


def test_member_shared_by_all_sets_avoids_cartesian_product(spark):
    num_sets = 100_000
    set_id = F.col("id") % num_sets
    duplicate_sets_df = spark.range(5 * num_sets).select(
        set_id, F.floor(F.col("id") / 2)
    )
    shared_member_df = spark.range(num_sets).select("id", F.lit(-1))
    result = similarity.similar_sets(
        duplicate_sets_df.union(shared_member_df).toDF("set_id", "member"), 0.2
    )
    assert collect_sorted_rows(result.groupBy("similarity").count()) == [
        (1.0, num_sets // 2)
    ]


def test_candidate_pairs_are_bounded_with_many_high_frequency_members(spark):
    grid_size, set_id = 67, F.col("id")
    grid_lines = [
        set_id % grid_size,
        F.floor(set_id / grid_size),
        (set_id + F.floor(set_id / grid_size)) % grid_size,
    ]
    members = [F.lit(-1), *(line + n * grid_size for n, line in enumerate(grid_lines))]
    members += [1_000 + 6 * set_id + n for n in range(6)]
    memberships_df = spark.range(grid_size * grid_size).select(
        "id", F.explode(F.array(*members))
    )
    candidate_counts = []
    generate_candidates = similarity._wide_proposals

    def spy(*args):
        candidate_counts.append((candidates_df := generate_candidates(*args)).count())
        return candidates_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(similarity, "_wide_proposals", spy)
        assert similarity.similar_sets(
            memberships_df.toDF("set_id", "member"), 0.2
        ).isEmpty()
    assert candidate_counts[0] <= 66 * grid_size * grid_size
