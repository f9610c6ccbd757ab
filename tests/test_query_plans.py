"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow import read_tables
from plateflow.operators import joins, views
from plateflow.operators.joins import lookup_join
from plateflow.operators.running import OrderedGroups, position
from plateflow.plans.accounts.signup import customer_directory, match_logins
from plateflow.plans.insights.revenue import top_items_per_restaurant
from plateflow.plans.lookups.orders import lines_with_items
from plateflow.plans.lookups.requests import basket_queue_numbers, typed_menu_offers
from plateflow.plans.orders.tracking import order_summary
from plateflow.sources.bucketed import save_bucketed
from tests.support import assert_matches_spec, settings

pytestmark = pytest.mark.usefixtures("tiny_slices")

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_lookup_join_between_aggregates_splits_skewed_partition(spark):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(0, 300_000, numPartitions=8).withColumn("key", skewed_key)
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), "key")
        result_df = joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
        result_df.collect()
        assert "skew=true" in get_query_plan(result_df)


def test_summary_shuffles_orders_twice_and_other_tables_once(spark, sample_dir):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = get_query_plan(order_summary(spark, sample_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 5
    assert "ReadSchema: struct<order_id:bigint>" in plan
    assert "Broadcast" not in plan


def test_summary_on_bucketed_tables_shuffles_only_for_customer_join(
    spark, awkward_dir, tmp_path
):
    tables = save_bucketed(
        read_tables(spark, awkward_dir), "colocated", str(tmp_path), buckets=4
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        summary_df = views.order_summary(tables)
        assert (
            re.findall(r"hashpartitioning\((\w+)", get_query_plan(summary_df))
            == ["customer_id"] * 2
        )
    assert_matches_spec(summary_df, order_summary, awkward_dir)


def test_row_numbering_is_correct_with_many_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        ordered_groups = OrderedGroups.of(spark.range(1_000_000), [], ["id"])
    numbered_df = ordered_groups.scan(number=position()).rows
    assert ordered_groups.sliced.select("_slice").distinct().count() > 10_000
    assert numbered_df.filter(F.col("number") != F.col("id") + 1).isEmpty()


def test_customer_directory_prunes_password_hash_column(spark, sample_dir):
    assert "password_hash" not in get_query_plan(customer_directory(spark, sample_dir))


def test_action_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(action,login)" in get_query_plan(match_logins(spark, sample_dir))


def test_key_assignment_shuffles_requests_only_by_slice(spark, sample_dir):
    nodes = get_query_plan(basket_queue_numbers(spark, sample_dir)).split("\n\n")
    shuffles = [
        node
        for node in nodes
        if re.match(r"\(\d+\) Exchange", node) and "request_id" in node
    ]
    assert shuffles and all("hashpartitioning(_slice" in node for node in shuffles)


def test_top_items_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_items_per_restaurant(spark, sample_dir)
    )


def test_json_payload_is_parsed_once(spark, sample_dir):
    assert get_query_plan(typed_menu_offers(spark, sample_dir)).count("from_json") == 1


def test_menu_view_filter_is_pushed_down_to_both_scans(spark, sample_dir):
    filtered_df = views.full_menu(read_tables(spark, sample_dir)).filter(
        "restaurant_id = 5"
    )
    assert get_query_plan(filtered_df).count("EqualTo(restaurant_id,5)") == 2


def test_request_deduplication_avoids_sort_aggregate(spark, sample_dir):
    assert "SortAggregate" not in get_query_plan(match_logins(spark, sample_dir))


def test_large_menu_join_uses_shuffled_hash_join_without_sort(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_HASHED_ROWS", 0, raising=False)
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        lines_df = lines_with_items(spark, awkward_dir)
        for joined_df in lines_df, views.lines_with_restaurant(
            read_tables(spark, awkward_dir)
        ):
            assert "ShuffledHashJoin Inner BuildRight" in get_query_plan(joined_df)
            assert "Sort" not in get_query_plan(joined_df)
        assert_matches_spec(lines_df, lines_with_items, awkward_dir)
