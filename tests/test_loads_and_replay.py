"""Tests for the load and replay jobs, which write all six tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from plateflow import Warehouse, read_tables
from plateflow.operators import pricing
from plateflow.operators.constraints import QUARANTINE
from plateflow.plans.integrity.stored import check_foreign_keys, check_primary_key
from plateflow.plans.orders.placing import place_orders
from plateflow.plans.orders.totals import line_subtotals, order_totals
from plateflow.plans.upkeep.loads import (
    QUARANTINED_PAYMENTS,
    load_valid_tables,
    rebuild_database,
    reload_tables,
)
from plateflow.plans.upkeep.replay import replay_all_requests
from plateflow.schema import FEEDS, STORED_TABLES
from plateflow.streaming.requests import stream_place_orders
from tests.shop import NOON, NOW, SHOP_TABLES, totals
from tests.support import collect_column_by_key, collect_sorted_rows, write_dataset


def test_rebuild_derives_totals_before_payments_and_writes_reports(
    spark, tmp_path, out_dir
):
    orphan_payment = (3, 9, None, "failed", 1, None)
    raw_tables = {
        "food_orders": [order[:4] for order in SHOP_TABLES["food_orders"]],
        "order_lines": [line[:4] for line in SHOP_TABLES["order_lines"]],
        "payments": [
            *[(*payment[:4], 0, NOON) for payment in SHOP_TABLES["payments"]],
            orphan_payment,
        ],
    }
    data_dir = write_dataset(tmp_path / "input", SHOP_TABLES | raw_tables)
    for _ in range(2):
        rebuild_database(spark, data_dir, out_dir)
    tables = read_tables(spark, out_dir)
    assert {
        name: collect_sorted_rows(tables[name]) for name in STORED_TABLES
    } == SHOP_TABLES
    assert collect_sorted_rows(tables[QUARANTINED_PAYMENTS]) == [
        (*orphan_payment, "no_such_order")
    ]
    reports = ("restaurant", "menu", "customer", "order_summary")
    assert [tables[f"{name}_report"].count() for name in reports] == [3, 12, 2, 2]
    assert collect_sorted_rows(
        spark.table("order_summary"), "order_id", "item_count"
    ) == [(1, 3), (2, 2)]
    assert spark.table("full_menu").count() == 12


def test_reloading_validated_tables_quarantines_nothing(spark, awkward_dir, out_dir):
    first_load_df = load_valid_tables(spark, awkward_dir, out_dir)
    assert not read_tables(spark, out_dir)[QUARANTINE].isEmpty()
    assert collect_sorted_rows(
        load_valid_tables(spark, out_dir)
    ) == collect_sorted_rows(first_load_df.filter("outcome = 'loaded'"))


def test_full_reload_resets_request_history_but_reserves_quarantined_keys(
    spark, tmp_path, out_dir
):
    orders = [*SHOP_TABLES["food_orders"], (8, 1, NOON, "shipped", None)]
    feeds = {"basket_requests": [(1, None, 1, "4", "1")]}
    data_dir = write_dataset(
        tmp_path / "input", SHOP_TABLES | feeds | {"food_orders": orders}
    )
    for _ in range(2):
        load_valid_tables(spark, data_dir, out_dir)
        assert totals(read_tables(spark, out_dir)) == {1: 980, 2: 770}
        stream_place_orders(spark, data_dir, out_dir)
        assert totals(read_tables(spark, out_dir)) == {1: 980, 2: 770, 9: 40}

    reload_tables(spark, out_dir, out_dir)
    assert collect_sorted_rows(place_orders(spark, data_dir, out_dir), "order_id") == [
        (9,)
    ]


def test_replay_completes_new_customer_order_and_payment_after_interruption(
    spark, tmp_path, out_dir, monkeypatch
):
    early, period_end, late = (datetime(2026, 1, day) for day in (1, 2, 3))
    # Dummy credentials for this test only.
    account = {
        "requested_at": early,
        "name": "Cy",
        "email": "cy@example.test",
        "password": "pw",
    }
    price_update = {"action": "set_price", "item_id": 1}
    feeds = {
        "account_requests": [
            {"request_id": 1, "action": "register", **account},
            {"request_id": 2, "action": "login", **account},
            {"request_id": 3, "action": "logout", **account},
        ],
        "admin_requests": [
            {"request_id": 1, "requested_at": early, "price": 400, **price_update},
            {"request_id": 2, "requested_at": late, "price": 500, **price_update},
            {
                "request_id": 3,
                "action": "set_payment_status",
                "order_id": 3,
                "status": "completed",
            },
        ],
        "basket_requests": [(1, early, 3, "1", "2")],
        "payment_requests": [(1, early, 3, "Card")],
    }
    data_dir = write_dataset(tmp_path / "input", SHOP_TABLES | feeds)
    options = {"as_of": NOW, "period_ends": (period_end,)}
    original_commit = Warehouse.commit

    def fail_on_payments_commit(warehouse, change):
        if "payments" in change.touched:
            raise InterruptedError
        return original_commit(warehouse, change)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "commit", fail_on_payments_commit)
        replay_all_requests(spark, data_dir, out_dir, **options)
    outcomes_df = replay_all_requests(spark, data_dir, out_dir, **options)

    expected = ["accepted", "success", "ignored"] + ["accepted"] * 5
    assert [outcome for *_, outcome in collect_sorted_rows(outcomes_df)] == expected
    tables = read_tables(spark, out_dir)
    assert totals(tables) == {1: 1280, 2: 770, 3: 1000}
    assert collect_sorted_rows(tables["payments"])[2:] == [
        (3, 3, "Card", "completed", 800, period_end)
    ]


def test_replay_prices_order_lines_once_across_multiple_steps(
    spark, tmp_path, out_dir, monkeypatch
):
    feeds = {
        "payments": SHOP_TABLES["payments"][:1],
        "admin_requests": [
            {"request_id": 1, "action": "set_price", "item_id": 1, "price": 400},
            {"request_id": 2, "action": "delete_order", "order_id": 2},
        ],
        "insert_requests": [
            (1, NOON, "menu_items", '{"restaurant_id": 1, "name": "Tea", "price": 30}')
        ],
        "basket_requests": [(1, NOON, 2, "1,13", "2,1")],
        "line_changes": [{"request_id": 1, "op": "delete", "order_detail_id": 3}],
        "payment_requests": [(1, NOON, 3, "Card")],
    }
    calls = []
    original_price_lines = pricing.price_lines
    monkeypatch.setattr(
        pricing,
        "price_lines",
        lambda *args: calls.append(args) or original_price_lines(*args),
    )
    replay_all_requests(
        spark, write_dataset(tmp_path / "input", SHOP_TABLES | feeds), out_dir
    )

    tables = read_tables(spark, out_dir)
    subtotals = collect_column_by_key(
        tables["order_lines"], "order_detail_id", "subtotal"
    )
    assert subtotals == {1: 800, 2: 160, 6: 800, 7: 30}
    assert totals(tables) == {1: 960, 3: 830}
    assert collect_column_by_key(tables["payments"], "order_id", "amount") == {
        1: 980,
        3: 830,
    }
    assert len(calls) == 1


def test_replay_emits_one_outcome_per_request_and_preserves_integrity(
    spark, awkward_dir, out_dir
):
    outcomes_df = replay_all_requests(spark, awkward_dir, out_dir)
    tables = read_tables(spark, out_dir)
    request_keys = {
        (name, key)
        for name in FEEDS
        for (key,) in collect_sorted_rows(tables[name], "request_id")
    }
    assert collect_sorted_rows(outcomes_df, "feed", "request_id") == sorted(
        request_keys
    )

    duplicate_counts = collect_column_by_key(
        check_primary_key(spark, out_dir), "table_name", "repeated_keys"
    )
    assert not any(duplicate_counts[name] for name in STORED_TABLES)
    new_orphans_df = check_foreign_keys(spark, out_dir).subtract(
        check_foreign_keys(spark, awkward_dir)
    )
    assert new_orphans_df.isEmpty()
    assert collect_sorted_rows(tables["order_lines"]) == collect_sorted_rows(
        line_subtotals(spark, out_dir)
    )
    assert collect_sorted_rows(tables["food_orders"]) == collect_sorted_rows(
        order_totals(spark, out_dir)
    )
