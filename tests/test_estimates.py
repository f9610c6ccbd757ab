"""Check that sketch-based jobs stay within their error bounds."""

from __future__ import annotations

import math

import pytest

from plateflow.plans.insights import estimates
from tests.support import connect_duckdb, collect_sorted_rows, write_dataset


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT date_trunc('month', order_date)::DATE, lower(rtrim(status, ' ')),
            list(total_amount ORDER BY total_amount)
        FROM food_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
    """)
    totals = {(month, status): amounts for month, status, amounts in groups.fetchall()}
    rows = collect_sorted_rows(estimates.approx_order_value_quantiles(spark, data_dir))
    assert len(rows) == len(totals)
    for month, status, count, *quantiles in rows:
        assert count == len(totals[month, status])
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((prob - 0.005) * count), 1)
            assert (
                value
                in totals[month, status][
                    min_rank - 1 : math.ceil((prob + 0.005) * count)
                ]
            )


def test_distinct_customers_are_within_tolerance_and_order_counts_are_exact(
    spark, data_dir
):
    groups = connect_duckdb(data_dir).sql("""
        SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month,
            count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM food_orders JOIN order_lines USING (order_id) JOIN menu_items USING (item_id)
        WHERE order_date IS NOT NULL GROUP BY restaurant_id, ROLLUP (month)
    """)
    exact_counts = {
        (restaurant, month): counts for restaurant, month, *counts in groups.fetchall()
    }
    rows = collect_sorted_rows(estimates.approx_restaurant_customers(spark, data_dir))
    assert len(rows) == len(exact_counts)
    for restaurant, month, order_count, estimate in rows:
        expected_orders, expected_customers = exact_counts[restaurant, month]
        assert order_count == expected_orders
        assert estimate >= 1 and estimate == pytest.approx(
            expected_customers, rel=0.05, abs=2
        )


def assert_popular_items_within_bounds(spark, data_dir: str) -> None:
    counts = (
        connect_duckdb(data_dir)
        .sql("SELECT item_id, count(*) FROM order_lines GROUP BY 1")
        .fetchall()
    )
    remaining_counts = dict(counts)
    max_error = math.ceil(sum(remaining_counts.values()) / 10_000)
    rows = collect_sorted_rows(estimates.approx_popular_items(spark, data_dir))
    rows.sort(key=lambda row: (-row[1], row[0]))
    assert [rank for _, _, rank in rows] == list(range(1, min(100, len(counts)) + 1))
    exact_counts = [remaining_counts.pop(item) for item, _, _ in rows]
    assert [estimate for _, estimate, _ in rows] == pytest.approx(
        exact_counts, abs=max_error
    )
    assert all(
        count <= min(exact_counts) + 2 * max_error
        for count in remaining_counts.values()
    )


def test_popular_items_are_within_error_bounds(spark, data_dir):
    assert_popular_items_within_bounds(spark, data_dir)


@pytest.mark.parametrize("favourites", [0, 150])
def test_popular_items_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, favourites
):
    items = [
        *range(200_000),
        *(item for item in range(favourites) for _ in range(item + 50)),
    ]
    lines = [(key, key, item, 1) for key, item in enumerate(items)]
    assert_popular_items_within_bounds(
        spark, write_dataset(tmp_path, {"order_lines": lines})
    )
