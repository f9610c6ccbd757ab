"""Exact Jaccard similarity between sets, without an all-pairs comparison.

Low-frequency ("narrow") members are counted with a self-join, at a bounded cost per member. That
join would explode for a high-frequency ("wide") member, so it generates a candidate pair only if
it and the more frequent members could meet the threshold on their own (prefix filtering). For other
pairs, wide members are looked up afterwards, and only if the pair can still reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.operators.joins import lookup_join, tiled_join
from plateflow.operators.running import position, with_running_aggregates
from plateflow.sources.scratch import stage, staged

# A member that appears in more sets than this is treated as high-frequency (wide).
NARROW_REACH = 64

_PAIR_COLUMNS = ["set_a", "set_b"]
_TOLERANCE = 1e-9


@staged
def similar_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs set_a < set_b with a `similarity` of at least `threshold`, and their sizes.

    `memberships` must have distinct (set_id, member) rows, and is read more than once.
    """
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("reach"))
    members = stage(lookup_join(memberships, frequencies, "member"))
    is_wide = F.col("reach") > NARROW_REACH
    narrow = members.filter(~is_wide & (F.col("reach") > 1))
    wide = members.filter(is_wide)
    sizes = stage(
        members.groupBy("set_id").agg(
            F.count("*").alias("size"), F.count_if(is_wide).alias("wide")
        )
    )

    matches = _join_on_narrow_members(narrow).unionByName(
        _wide_proposals(wide, sizes, threshold)
    )
    pairs = matches.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))
    for side in "ab":
        side_sizes = sizes.toDF(f"set_{side}", f"size_{side}", f"wide_{side}")
        pairs = lookup_join(pairs, side_sizes, f"set_{side}")
    upper_bound = _jaccard(F.col("shared") + F.least("wide_a", "wide_b"))
    candidates = stage(pairs.filter(upper_bound >= threshold))

    similarity = _jaccard(F.col("shared") + coalesce_zero("shared_wide"))
    overlaps = candidates.join(
        _count_shared_wide_members(candidates, wide), _PAIR_COLUMNS, "left"
    )
    scored = overlaps.select(
        *_PAIR_COLUMNS, similarity.alias("similarity"), "size_a", "size_b"
    )
    return scored.filter(F.col("similarity") >= threshold)


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("size_a") + F.col("size_b") - overlap)


def _join_on_narrow_members(narrow: DataFrame) -> DataFrame:
    """Return one row for each low-frequency member that two sets share."""
    left, right = (
        narrow.select("member", F.col("set_id").alias(name)) for name in _PAIR_COLUMNS
    )
    pairs = left.join(right, "member").filter(F.col("set_a") < F.col("set_b"))
    return pairs.select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))


def _wide_proposals(wide: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs that could be similar without sharing a low-frequency member.

    For a threshold t, the overlap is at least 2t / (1 + t) of the smaller set and t of the larger.
    It is at most the number of members `remaining` from the rarest shared member onwards, so a
    set's most frequent members can be pruned from candidate generation.
    """
    with_rarity = wide.withColumn("rarity", -F.col("reach"))
    ranked = with_running_aggregates(
        with_rarity, ["set_id"], ["rarity", "member"], remaining=position()
    )
    ranked = stage(lookup_join(ranked, sizes, "set_id").drop("rarity", "wide"))

    def filter_prefix(fraction: float) -> DataFrame:
        return ranked.filter(
            F.col("remaining") / F.col("size") >= fraction - _TOLERANCE
        )

    renames = {"set_id": "other", "size": "other_size", "remaining": "other_remaining"}
    smaller = filter_prefix(2 * threshold / (1 + threshold))
    larger = filter_prefix(threshold)
    pairs = tiled_join(
        smaller, larger.withColumnsRenamed(renames), ["member"], "reach", "other"
    )
    max_overlap = F.least("remaining", "other_remaining")
    is_smaller = F.array("size", "set_id") < F.array("other_size", "other")
    upper_bound = max_overlap / (F.col("size") + F.col("other_size") - max_overlap)
    return pairs.filter(is_smaller & (upper_bound >= threshold)).select(
        F.least("set_id", "other").alias("set_a"),
        F.greatest("set_id", "other").alias("set_b"),
        F.lit(0).alias("shared"),
    )


def _count_shared_wide_members(candidates: DataFrame, wide: DataFrame) -> DataFrame:
    """Count each pair's shared high-frequency members, probing from the set with fewer of them."""
    probe_from_a = F.col("wide_a") <= F.col("wide_b")
    directed_pairs = candidates.select(
        *_PAIR_COLUMNS,
        F.when(probe_from_a, F.col("set_a")).otherwise(F.col("set_b")).alias("set_id"),
        F.when(probe_from_a, F.col("set_b")).otherwise(F.col("set_a")).alias("other"),
    )
    other_members = wide.withColumnRenamed("set_id", "other")
    shared = lookup_join(directed_pairs, wide, "set_id").join(
        other_members, ["other", "member"], "left_semi"
    )
    return shared.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared_wide"))
