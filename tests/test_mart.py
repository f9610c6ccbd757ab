"""Tests for fact table shuffles in the sales mart export."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path

import pytest

from plateflow import read_tables
from plateflow.operators import joins
from plateflow.plans.insights.mart import (
    FACTS,
    ORDERS,
    _build_dimensions,
    build_sales_mart,
)
from tests.shop import SHOP_TABLES
from tests.support import assert_matches_spec, settings, write_dataset
from tests.test_query_plans import NO_AUTO_BROADCAST_CONF, get_query_plan


def test_star_join_shuffles_facts_twice_without_sorting(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HASHED_ROWS", 0, raising=False)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        mart_df = build_sales_mart(spark, awkward_dir)
        plan = get_query_plan(mart_df)
        assert_matches_spec(mart_df, build_sales_mart, awkward_dir)
    assert len(re.findall(r"\) Exchange\nInput.*order_detail_id", plan)) == 2
    assert "Sort" not in plan


@pytest.mark.parametrize("months, files", [(2, 2 * 4), (30, 30)])
def test_facts_are_repartitioned_by_month_only_when_month_count_is_high(
    spark, tmp_path, out_dir, months, files
):
    dates = [datetime(2020 + n // 12, 1 + n % 12, 5) for n in range(months)]
    tables = {
        "food_orders": [(key, 1, dates[key % months], "pending") for key in range(120)],
        "order_lines": [(key, key, 1, 1, 350) for key in range(120)],
    }
    data_dir = write_dataset(tmp_path / "input", SHOP_TABLES | tables)
    four_partitions_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | four_partitions_conf):
        assert_matches_spec(
            build_sales_mart(spark, data_dir, out_dir), build_sales_mart, data_dir
        )
    assert len(list(Path(out_dir, FACTS).glob("*/order_month=*/*.parquet"))) == files


def test_order_timestamps_are_truncated_to_date_before_shuffle(spark, awkward_dir):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_query_plan(
            _build_dimensions(read_tables(spark, awkward_dir))[ORDERS]
        )
    (exchange,) = re.findall(r"\) Exchange\nInput.*customer_id.*", plan)
    assert "order_day" in exchange and "order_date" not in exchange


def test_export_matches_sql_spec_with_nulls_and_duplicates(spark, tmp_path):
    edge_cases = {
        "customers": [SHOP_TABLES["customers"][0], (3,)],
        "food_orders": [
            (3,),
            (4, 3, datetime(2025, 1, 31, 23, 59), "Pending "),
            (None, 1),
        ],
        "order_lines": [
            (6, 3, 1, 1),
            (6, 3, 1, 1),
            (7, 4),
            (8, None, 2, 1),
            (None, 99, 99, 0),
        ],
        "payments": [(3, 4), (4, 4, "Card", "failed"), (5, None, "Cash")],
    }
    data_dir = write_dataset(
        tmp_path,
        SHOP_TABLES
        | {name: SHOP_TABLES[name] + edge_cases[name] for name in edge_cases},
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert_matches_spec(
            build_sales_mart(spark, data_dir), build_sales_mart, data_dir
        )


def test_export_fails_on_duplicate_orders(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, SHOP_TABLES | {"food_orders": SHOP_TABLES["food_orders"] * 2}
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        build_sales_mart(spark, data_dir)


def test_hash_join_hint_requires_large_table_within_partition_row_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HASHED_ROWS", 10)
    monkeypatch.setattr(joins, "MAX_HASHED_ROWS", 5)

    def uses_hash_join(num_rows: int) -> bool:
        joined_df = spark.range(100).join(
            joins.hint_hash_join_if_large(spark.range(num_rows)), "id"
        )
        return "ShuffledHashJoin" in get_query_plan(joined_df)

    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert [uses_hash_join(n) for n in (10, 11, 40, 41)] == [
            False,
            True,
            True,
            False,
        ]
