"""Tests for sliced window aggregates and as-of joins against plain Python reference results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plateflow.operators.as_of import with_latest_event, with_next_event
from plateflow.operators.running import (
    OrderedGroups,
    following,
    position,
    previous,
    with_running_aggregates,
    total,
)
from tests.shop import make_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")


def compute_expected_sequentially(rows: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["rank"] is not None, row["rank"], row["id"])
    ):
        groups[row["group"]].append(row)
    expected = []
    for group_rows in groups.values():
        values = [row["value"] for row in group_rows]
        for index, row in enumerate(group_rows):
            before = [value for value in values[:index] if value is not None]
            after = [value for value in values[index + 1 :] if value is not None]
            running_total = sum(before) + (row["value"] or 0)
            expected.append(
                (
                    row["id"],
                    index + 1,
                    running_total,
                    [None, *before][-1],
                    [*after, None][0],
                )
            )
    return sorted(expected)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    size=st.sampled_from([600, 60, 9, 1]),
    groups=st.sampled_from(
        [["a", "a", None, None, *"bcdefg"], ["one"], list(map(str, range(99)))]
    ),
    null_share=st.sampled_from([0.3, 0.97]),
)
def test_running_aggregates_match_sequential_reference(
    spark, seed, size, groups, null_share
):
    rng = random.Random(seed)
    rows = [
        {
            "id": key,
            "group": rng.choice(groups),
            "rank": rng.choice(
                [None, Decimal("-0.50"), Decimal("0.00"), Decimal("10.25")]
            ),
            "value": None if rng.random() < null_share else rng.randint(-9, 9),
        }
        for key in rng.sample(range(-(2**62), 2**62, 2**40), size)
    ]
    types = {
        "id": pa.int64(),
        "group": pa.string(),
        "rank": pa.decimal128(6, 2),
        "value": "int32",
    }
    result_df = with_running_aggregates(
        spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(types))),
        ["group"],
        ["rank", "id"],
        number=position(),
        so_far=total(F.col("value")),
        before=previous(F.col("value")),
        after=following(F.col("value")),
    )
    assert collect_sorted_rows(
        result_df, "id", "number", "so_far", "before", "after"
    ) == compute_expected_sequentially(rows)


def test_skewed_group_is_split_even_with_identical_timestamps(spark):
    df = spark.range(90_000).select(
        "id",
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("group"),
        F.expr("TIMESTAMP_NTZ '2025-03-09 02:30:00.000123'").alias("time"),
    )
    sliced_df = OrderedGroups.of(df, ["group"], ["time", "id"]).sliced
    assert max(Counter(collect_sorted_rows(sliced_df.drop("id"))).values()) < 90_000 / 8


@pytest.mark.parametrize(
    "join, expected",
    [(with_latest_event, [None, 2, 2, 3]), (with_next_event, [1, 1, 3, None])],
)
def test_as_of_joins_include_exact_matches_and_break_ties_by_request_id(
    spark, join, expected
):
    def create_requests(*pairs):
        rows = [
            (request_id, datetime(2026, 1, 1, hour), 7) for request_id, hour in pairs
        ]
        return make_df(spark, "basket_requests", rows)

    events_df = create_requests((1, 5), (2, 5), (3, 9))
    joined_df = join(
        create_requests((0, 4), (1, 5), (8, 6), (9, 10)),
        events_df,
        "customer_id",
        "event",
    )
    assert [
        event_id
        for _, event_id in collect_sorted_rows(
            joined_df, "requested_at", "event.request_id"
        )
    ] == expected
