"""Tests for order placement, order line changes and order total recomputation."""

from __future__ import annotations

import pytest

from plateflow.operators.baskets import BASKET_OUTCOMES, place_orders
from plateflow.operators.line_changes import LINE_CHANGE_OUTCOMES, apply_line_changes
from plateflow.operators.menu import change_menu
from plateflow.operators.pricing import TOTALS, recompute_totals
from plateflow.operators.views import full_menu, order_summary
from tests.shop import (
    NOON,
    NOW,
    SHOP_TABLES,
    reasons,
    requests,
    build_shop_tables,
    totals,
)
from tests.support import collect_column_by_key, collect_sorted_rows

# (customer_id, item_ids, quantities, expected rejection reason or (line count, total))
BASKET_CASES = [
    (1, "1,4", "2,4", (2, 860)),
    (1, "1,4,3", "2,4", (2, 860)),
    (1, "1", "2,4", (1, 700)),
    (1, "1,2,x", "1,1", (2, 650)),
    (1, " 1 , +02", "1,1", (2, 650)),
    (1, "1,1", "1,2", (2, 1050)),
    (1, "1,12", "1,1", (2, 1550)),
    (1, None, "1", (0, 0)),
    (1, "", "", "bad_quantity"),
    (1, ",1", "1,1", "unknown_item"),
    (1, "1,x", "0,1", "bad_token"),
    (1, "1", "1.5", "bad_token"),
    (1, "1", "2147483648", "bad_token"),
    (1, "99,2", "1,0", "bad_quantity"),
    (1, "1,99", "1,1", "unknown_item"),
    (99, "x", "1", "unknown_customer"),
    (None, "1", "1", "unknown_customer"),
    (1, "12", "83333", (1, 99_999_600)),
    (1, "12", "83334", "overflow"),
    (1, "12,12", "50000,50000", "overflow"),
]


def create_basket_requests(spark, *rows):
    columns = ("customer_id", "item_ids", "quantities")
    return requests(
        spark, "basket_requests", *[dict(zip(columns, row)) for row in rows]
    )


def raise_item_1_price_to_400(spark, tables):
    price_update_df = requests(
        spark, "admin_requests", {"action": "set_price", "item_id": 1, "price": 400}
    )
    return tables.after(change_menu(tables, price_update_df))


def change_lines(spark, tables, *rows, first_id=1):
    columns = ("op", "order_detail_id", "order_id", "item_id", "quantity")
    batch = [dict(zip(columns, row)) for row in rows]
    changes_df = requests(spark, "line_changes", *batch, first_id=first_id)
    return tables.after(apply_line_changes(tables, changes_df))


@pytest.fixture(scope="module")
def placed(spark):
    tables = build_shop_tables(spark)
    return tables.after(
        place_orders(tables, create_basket_requests(spark, *BASKET_CASES), NOW)
    )


def test_summary_counts_lines_and_keeps_unpaid_empty_orders(spark):
    tables = build_shop_tables(
        spark,
        food_orders=[*SHOP_TABLES["food_orders"], (3, 1, None, "cancelled", None)],
    )
    assert collect_sorted_rows(order_summary(tables)) == [
        (
            1,
            "Ada",
            "ada@example.test",
            NOON,
            "completed",
            980,
            "JazzCash",
            "completed",
            3,
        ),
        (2, "Bo", "bo@example.test", NOON, "pending", 770, "Cash", "pending", 2),
        (3, "Ada", "ada@example.test", None, "cancelled", None, None, None, 0),
    ]
    assert full_menu(tables).count() == 12


def test_each_basket_has_expected_outcome(placed):
    outcomes = collect_sorted_rows(placed[BASKET_OUTCOMES].drop("order_id", "message"))
    assert [reason or tuple(rest) for _, reason, *rest in outcomes] == [
        row[3] for row in BASKET_CASES
    ]


def test_only_accepted_baskets_create_orders_and_lines(placed):
    accepted = [row[3] for row in BASKET_CASES if isinstance(row[3], tuple)]
    expected = [
        (key, 1, NOW, "pending", total)
        for key, (_, total) in enumerate(accepted, start=3)
    ]
    assert collect_sorted_rows(placed["food_orders"])[2:] == expected
    lines = collect_sorted_rows(placed["order_lines"])
    assert [line[0] for line in lines] == list(
        range(1, 6 + sum(count for count, _ in accepted))
    )
    assert lines[5:8] == [(6, 3, 1, 2, 700), (7, 3, 4, 4, 160), (8, 4, 1, 2, 700)]
    assert collect_sorted_rows(placed["payments"]) == SHOP_TABLES["payments"]


def test_price_change_reprices_all_orders_on_next_line_change(spark):
    tables = raise_item_1_price_to_400(spark, build_shop_tables(spark))
    assert totals(tables) == {1: 980, 2: 770}
    tables = change_lines(spark, tables, ("delete", 5))
    assert totals(tables) == {1: 1080, 2: 650}
    assert collect_sorted_rows(tables["payments"]) == SHOP_TABLES["payments"]


def test_only_accepted_baskets_trigger_repricing(spark):
    tables = raise_item_1_price_to_400(spark, build_shop_tables(spark))
    after_rejected = tables.after(
        place_orders(tables, create_basket_requests(spark, (1, "99", "1")), NOW)
    )
    assert totals(after_rejected) == {1: 980, 2: 770}
    after_empty = tables.after(
        place_orders(tables, create_basket_requests(spark, (1, None, None)), NOW)
    )
    assert totals(after_empty) == {1: 1080, 2: 770, 3: 0}


def test_price_change_invalidates_incremental_totals(spark):
    tables = build_shop_tables(spark)
    tables = tables.after(recompute_totals(tables))
    assert TOTALS in tables.fresh
    assert TOTALS not in raise_item_1_price_to_400(spark, tables).fresh


def test_line_changes_apply_in_request_order(spark):
    tables = change_lines(
        spark,
        build_shop_tables(spark),
        ("update", 1, 1, 1, 9),
        ("update", 1, 2, 2, 1),
        ("update", 1, 1, 1, 0),
        ("delete", 2),
        ("update", 2, 1, 1, 1),
        ("insert", 3, 2, 4, 1),
        ("delete", 6),
        ("delete", 3),
        ("Insert", None, 1, 1, 1),
        ("insert", None, 1, 12, 83334),
    )
    assert reasons(tables[LINE_CHANGE_OUTCOMES]) == [
        *[None, None, "bad_quantity", None, "no_such_line"],
        *[None, "no_such_line", None, "unknown_op", "overflow"],
    ]
    updated_line = (1, 2, 2, 1, 300)
    inserted_line = (6, 2, 4, 1, 40)
    assert collect_sorted_rows(tables["order_lines"]) == [
        updated_line,
        *SHOP_TABLES["order_lines"][3:],
        inserted_line,
    ]
    assert totals(tables) == {1: 0, 2: 1110}


def test_recompute_is_idempotent_and_handles_overflow_and_unknown_items(spark):
    orders = [(key, 1, NOON, "pending", 1) for key in (1, 2, 3)]
    lines = [
        (1, 1, 12, 83334, 1),
        (2, 2, 12, 50000, 1),
        (3, 2, 12, 50000, 1),
        (4, 3, 99, 2, 7),
    ]
    tables = build_shop_tables(spark, food_orders=orders, order_lines=lines)
    for _ in range(2):
        tables = tables.after(recompute_totals(tables))
        assert totals(tables) == {1: None, 2: None, 3: 7}
        subtotals = collect_column_by_key(
            tables["order_lines"], "order_detail_id", "subtotal"
        )
        assert subtotals == {1: None, 2: 60_000_000, 3: 60_000_000, 4: 7}
