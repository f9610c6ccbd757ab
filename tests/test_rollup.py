"""Tests for order and customer counts at the four levels of the revenue rollup."""

from __future__ import annotations

import re
from datetime import date, datetime

from plateflow.plans.insights.revenue import revenue_rollup
from tests.shop import NOON, SHOP_TABLES
from tests.support import (
    assert_matches_spec,
    collect_sorted_rows,
    settings,
    write_dataset,
)
from tests.test_query_plans import NO_AUTO_BROADCAST_CONF, get_query_plan

JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)


def test_orders_are_not_expanded_per_rollup_level(spark, tmp_path):
    tables = {
        "restaurants": [
            (1, "A", "Old Town"),
            (2, "B", "OLD TOWN "),
            (3, "C", "Harbour"),
        ],
        "food_orders": [
            (n, n % 7, datetime(2025, 1 + n % 3, 5), "completed") for n in range(41)
        ],
        "order_lines": [(n, n % 41, 1 + n % 12, 1, n) for n in range(150)],
    }
    data_dir = write_dataset(tmp_path, SHOP_TABLES | tables)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        rollup_df = revenue_rollup(spark, data_dir)
        plan = get_query_plan(rollup_df)
        assert_matches_spec(rollup_df, revenue_rollup, data_dir)
    assert not re.search(r"\) Expand\nInput.*order_id", plan)
    assert not re.search(
        r"hashpartitioning\((customer_id|location_key)#\w+, \d+\)", plan
    )
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_duplicate_rows_add_revenue_without_changing_distinct_counts(spark, tmp_path):
    orders = SHOP_TABLES["food_orders"] * 2 + [
        (1, 1, datetime(2025, 7, 9), "completed")
    ]
    duplicates = {"food_orders": orders, "restaurants": SHOP_TABLES["restaurants"] * 2}
    assert collect_sorted_rows(
        revenue_rollup(spark, write_dataset(tmp_path, SHOP_TABLES | duplicates))
    ) == [
        ("all", None, None, None, 5880, 18, 1, 1),
        ("location", "old town", None, None, 5880, 18, 1, 1),
        ("month", "old town", 1, JUNE, 3920, 12, 1, 1),
        ("month", "old town", 1, JULY, 1960, 6, 1, 1),
        ("restaurant", "old town", 1, None, 5880, 18, 1, 1),
    ]


def test_null_customer_ids_count_as_one_customer(spark, tmp_path):
    tables = {
        "food_orders": [(key, None, NOON, "completed") for key in (1, 2, None)],
        "order_lines": [
            (1, 1, 1, 1),
            (2, 2, 1, 1),
            (3, None, 1, 1, 5),
            (4, 1, None, 1, 5),
        ],
    }
    rollup_df = revenue_rollup(spark, write_dataset(tmp_path, SHOP_TABLES | tables))
    assert [row[4:] for row in collect_sorted_rows(rollup_df)] == [(0, 2, 2, 1)] * 4


def test_null_location_subtotal_is_merged_into_grand_total(spark, tmp_path):
    data_dir = write_dataset(tmp_path, SHOP_TABLES | {"restaurants": [(1, "A", None)]})
    assert collect_sorted_rows(revenue_rollup(spark, data_dir)) == [
        ("all", None, None, None, 1960, 6, 2, 2),
        ("month", None, 1, JUNE, 980, 3, 1, 1),
        ("restaurant", None, 1, None, 980, 3, 1, 1),
    ]
