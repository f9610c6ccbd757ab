"""Tests for checkout scan efficiency and edge-case request handling."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from plateflow import read_tables
from plateflow.operators import joins, payments, requests
from plateflow.streaming import checkout
from tests.shop import NOW, SHOP_TABLES, make_df, reasons, build_shop_tables
from tests.support import collect_sorted_rows, write_dataset
from tests.test_query_plans import get_query_plan


def record_plans(monkeypatch, module, func_name: str) -> list[str]:
    """Patch `func_name` in `module` to record its first argument's query plan on each call."""
    plans: list[str] = []
    original: Callable = getattr(module, func_name)

    def spy(df, *args):
        plans.append(get_query_plan(df))
        return original(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return plans


def test_large_batch_pushes_down_new_order_id_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "_NARROWING_ROWS", 1)
    validation_plans = record_plans(monkeypatch, payments, "stage_with_last_keys")
    feeds = {
        "basket_requests": [(key, None, 1, "4", "1") for key in (11, 12, 13)],
        "basket_payments": [(1, None, 11, "Cash"), (2, None, 13, "Card")],
    }
    result = checkout.stream_checkout(
        spark, write_dataset(tmp_path, SHOP_TABLES | feeds)
    )
    assert collect_sorted_rows(result, "order_id", "payment_method") == [
        (3, "Cash"),
        (4, None),
        (5, "Card"),
    ]

    pushed_filters = "GreaterThanOrEqual(order_id,3), LessThanOrEqual(order_id,5)"
    assert get_query_plan(result).count(pushed_filters) >= 3
    assert validation_plans[0].count(pushed_filters) >= 2


def test_feeds_are_scanned_once_per_batch(spark, tmp_path, monkeypatch):
    staged_plans = [
        record_plans(monkeypatch, module, "stage") for module in (checkout, requests)
    ]
    feeds = {
        "basket_requests": [(11, None, 1, "4", "1")],
        "basket_payments": [(1, None, 11)],
    }
    checkout.stream_checkout(spark, write_dataset(tmp_path, SHOP_TABLES | feeds))
    assert (
        sum(
            plan.count(") Scan ExistingRDD") for plans in staged_plans for plan in plans
        )
        == 1
    )


def test_payment_ids_are_assigned_once_for_table_and_outcome_log(spark):
    requests_df = make_df(
        spark, "payment_requests", [(1, None, 2), (1, None, 2), (2,), (3, None, 1)]
    )
    appended = payments.record_payments(
        build_shop_tables(spark, payments=[]), requests_df, NOW
    ).appended
    assert not any("Window" in get_query_plan(df) for df in appended.values())
    assert collect_sorted_rows(appended["payments"], "payment_id", "order_id") == [
        (1, 2),
        (2, 1),
    ]
    assert reasons(appended[payments.PAYMENT_OUTCOMES]) == [None, "no_such_order", None]


@pytest.mark.parametrize(
    "baskets, placed, outcomes",
    [
        ([], [], []),
        (
            [(11, None, None, "4", "1")],
            [],
            [(1, "no_such_order"), (3, "no_such_order")],
        ),
        (
            [(11, None, 1, "4", "2")] * 2
            + [(12, None, 2, None, None), (None, None, 2, "4", "1")],
            [
                (None, 3, "Bo", 40, 1, None, None, None),
                (11, 4, "Ada", 80, 1, 1, None, "pending"),
                (12, 5, "Bo", 0, 0, None, None, None),
            ],
            [(1, None), (3, "duplicate_payment")],
        ),
    ],
    ids=["no basket", "none accepted", "nulls and repeats"],
)
def test_edge_case_request_outcomes(
    spark, tmp_path, out_dir, baskets, placed, outcomes
):
    edge_cases = {
        "order_lines": SHOP_TABLES["order_lines"] + [(6, None, 4, 1, 40)],
        "basket_requests": baskets,
        "basket_payments": [
            (1, None, 11),
            (1, None, 11),
            (2, None, None),
            (3, None, 11, "Cash"),
        ],
    }
    result = checkout.stream_checkout(
        spark, write_dataset(tmp_path / "input", SHOP_TABLES | edge_cases), out_dir
    )
    assert collect_sorted_rows(result.drop("order_date", "payment_date")) == placed
    outcomes_df = read_tables(spark, out_dir)[checkout.BASKET_PAYMENT_OUTCOMES]
    assert collect_sorted_rows(outcomes_df, "request_id", "reason") == outcomes
