"""Tests for report and update jobs on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from plateflow import read_tables
from plateflow.operators.statuses import ORDER_STATUS_OUTCOMES
from plateflow.plans.accounts.abuse import failed_login_bursts
from plateflow.plans.accounts.funnel import signup_funnel
from plateflow.plans.accounts.merging import MERGED_CUSTOMERS, merge_duplicate_customers
from plateflow.plans.insights import mart
from plateflow.plans.insights.restaurants import restaurant_rank
from plateflow.plans.menu.changes import (
    menu_price_history,
    reprice_after_price_changes,
    upsert_menu_items,
)
from plateflow.plans.orders.totals import recompute_totals
from plateflow.plans.orders.tracking import order_receipts, update_order_status
from plateflow.plans.payments.accounting import restaurant_payouts
from plateflow.plans.payments.recording import settle_payments
from tests.shop import NOON, SHOP_TABLES, reasons, totals
from tests.support import collect_column_by_key, collect_sorted_rows, write_dataset


@pytest.fixture
def shop_with(tmp_path):
    """Return a shop dataset writer that accepts table overrides. Dict requests get IDs from 1."""

    def assign_request_ids(rows: list) -> list:
        return [
            {"request_id": n} | r if isinstance(r, dict) else r
            for n, r in enumerate(rows, 1)
        ]

    def write_shop_dataset(**tables: list) -> str:
        overrides = {name: assign_request_ids(rows) for name, rows in tables.items()}
        return write_dataset(tmp_path / "input", SHOP_TABLES | overrides)

    return write_shop_dataset


def after(seconds: float):
    return NOON + timedelta(seconds=seconds)


def test_recompute_totals_updates_orders_and_order_lines(spark, shop_with, out_dir):
    lines = [
        (1, 1, 1, 2, 1),
        (2, 1, 99, 1, 5),
        (3, 2, 12, 100_000, 9),
        (4, 2, 4, 1, 40),
    ]
    report_df = recompute_totals(
        spark, shop_with(order_lines=[*lines, (5, 77, 4, 2, None)]), out_dir
    )
    assert collect_sorted_rows(report_df) == [
        (1, 980, 705, 1, False),
        (2, 770, None, 1, True),
    ]
    tables = read_tables(spark, out_dir)
    assert [row[4:] for row in collect_sorted_rows(tables["order_lines"])] == [
        *zip([700, 5, None, 40, 80])
    ]
    assert collect_sorted_rows(tables["food_orders"])[0] == (
        1,
        1,
        NOON,
        "completed",
        705,
    )
    assert totals(tables) == {1: 705, 2: None}
    assert collect_sorted_rows(tables["payments"]) == SHOP_TABLES["payments"]


def test_status_updates_return_same_report_on_rerun(spark, shop_with, out_dir):
    updates = [
        (2, "confirmed"),
        (2, "Cancelled "),
        (2, "shipped"),
        (1, None),
        (9, "pending"),
    ]
    requests = [
        {"action": "set_order_status", "order_id": n, "status": status}
        for n, status in updates
    ]
    requests += [{"action": "set_payment_status", "order_id": 2, "status": "failed"}]
    data_dir = shop_with(admin_requests=requests)
    for _ in range(2):
        assert collect_sorted_rows(update_order_status(spark, data_dir, out_dir)) == [
            (1, "completed", "completed", 0),
            (2, "pending", "Cancelled ", 2),
        ]
        assert collect_sorted_rows(settle_payments(spark, data_dir, out_dir)) == [
            (1, 1, 980, "completed", "completed", None),
            (2, 2, 770, "pending", "failed", 6),
        ]
    logged_reasons = reasons(read_tables(spark, out_dir)[ORDER_STATUS_OUTCOMES])
    assert logged_reasons == [
        None,
        None,
        "bad_domain",
        "missing_value",
        "no_such_order",
    ]


def test_menu_changes_return_same_report_on_rerun(spark, shop_with, out_dir):
    prices = [(4, 99), (4, 45), (9, 60), (2, 1)]
    requests = [
        {"action": "set_price", "item_id": item_id, "price": price}
        for item_id, price in prices
    ]
    upsert = {"action": "save_item", "restaurant_id": 3, "name": "New", "price": 5}
    data_dir = shop_with(
        admin_requests=[*requests, upsert | {"item_id": 12}, upsert | {"item_id": 13}]
    )
    for _ in range(2):
        repriced_df = reprice_after_price_changes(spark, data_dir, out_dir)
        assert collect_sorted_rows(repriced_df) == [(1, 980, 1000, 20, 980)]
        changes = collect_column_by_key(
            upsert_menu_items(spark, data_dir, out_dir), "item_id", "change"
        )
        assert list(changes.values()) == ["unchanged"] * 11 + ["updated", "inserted"]


def test_price_history_is_ordered_by_request_time(spark, shop_with):
    changes = [
        (after(30), 40),
        (after(10), 1),
        (after(10), 50),
        (after(20), 50),
        (None, 3),
    ]
    requests = [
        dict(action="set_price", item_id=4, requested_at=ts, price=p)
        for ts, p in changes
    ]
    history_df = menu_price_history(spark, shop_with(admin_requests=requests))
    assert collect_sorted_rows(history_df.filter("item_id IN (4, 5)")) == [
        (4, 1, 40, None, after(10)),
        (4, 2, 50, after(10), after(30)),
        (4, 3, 40, after(30), None),
        (5, 1, 150, None, None),
    ]


def test_payout_rounding_remainder_goes_to_largest_share(spark, shop_with):
    lines = [(1, 1, 1, 1, 10), (2, 1, 6, 1, 30), (3, 1, 11, 1, 30), (4, 2, 1, 1, -5)]
    attempts = [
        (1, "completed", 1),
        (1, "Completed ", -1),
        (2, "completed", 8),
        (1, "failed", 9),
    ]
    payments = [
        (n, order_id, None, *rest) for n, (order_id, *rest) in enumerate(attempts, 1)
    ]
    payouts_df = restaurant_payouts(
        spark, shop_with(order_lines=lines, payments=payments)
    )
    expected_shares = {1: Decimal("0.14"), 2: Decimal("0.44"), 3: Decimal("0.42")}
    assert collect_sorted_rows(payouts_df, "payment_id", "restaurant_id", "payout") == [
        *(
            (1, restaurant_id, share)
            for restaurant_id, share in expected_shares.items()
        ),
        *(
            (2, restaurant_id, -share)
            for restaurant_id, share in expected_shares.items()
        ),
        (3, None, 8),
    ]


def test_restaurant_with_incoming_switches_ranks_first(spark, shop_with):
    orders = [(1, 1, after(0), "completed"), (2, 1, after(1), "pending")]
    ranks = collect_sorted_rows(restaurant_rank(spark, shop_with(food_orders=orders)))
    # All three get the same base score x, and restaurant 2 also gets 0.85 * x from restaurant 1.
    assert [score for _, score, _ in ranks] == pytest.approx(
        [1 / 3.85, 1.85 / 3.85, 1 / 3.85]
    )
    assert [switches for *_, switches in ranks] == [0, 1, 0]


def test_login_burst_ends_after_five_minutes_without_failures(spark, shop_with):
    def build_login(offset_seconds: float, password: str = "a guess") -> dict:
        credentials = {"email": "ADA@example.test ", "password": password}
        return {"action": "login", "requested_at": after(offset_seconds), **credentials}

    failure_offsets = [
        0,
        1,
        2,
        3,
        303,
        603.5,
        604,
        605,
        606,
        607,
        2000,
        2001,
        2002,
        2003,
    ]
    requests = [
        *map(build_login, failure_offsets),
        build_login(603, "SECRET1"),
        build_login(908, "SECRET1"),
    ]
    assert collect_sorted_rows(
        failed_login_bursts(spark, shop_with(account_requests=requests))
    ) == [
        ("ada@example.test", after(0), after(303), 5, True),
        ("ada@example.test", after(603.5), after(607), 5, False),
    ]


def test_receipt_lines_are_sorted_by_line_id(spark, shop_with):
    lines = [(7, 1, 6, 1, 650), (5, 1, 99, 2, None), (6, 1, 4, 3, 120)]
    receipt, empty_receipt = collect_sorted_rows(
        order_receipts(spark, shop_with(order_lines=lines))
    )
    assert (receipt[:5], empty_receipt) == (
        (1, 1, NOON, 980, 2),
        (2, 2, NOON, 770, 0, []),
    )
    assert [tuple(line.values()) for line in receipt[5]] == [
        (5, 99, None, None, 2, None),
        (6, 4, "Dish 4", 1, 3, 120),
        (7, 6, "Dish 6", 2, 1, 650),
    ]


def test_customer_merge_fills_missing_contacts_and_reassigns_orders(
    spark, shop_with, out_dir
):
    # These accounts are synthetic test data.
    duplicates = [(5, "A", "ADA@example.test ", None, "", "x")]
    duplicates += [(9, "B", "ada@example.test", "1", "Y", "y")]
    orders = [
        (n, customer_id, NOON, "pending") for n, customer_id in enumerate([1, 9, 9, 77])
    ]
    data_dir = shop_with(
        customers=SHOP_TABLES["customers"] + duplicates, food_orders=orders
    )
    for _ in range(2):
        assert collect_sorted_rows(
            merge_duplicate_customers(spark, data_dir, out_dir)
        ) == [
            (1, "Ada", "ada@example.test", "1", "", 2, 2, 3),
            (2, "Bo", "bo@example.test", None, None, 0, 0, 0),
        ]
    tables = read_tables(spark, out_dir)
    assert collect_sorted_rows(tables[MERGED_CUSTOMERS]) == [(5, 1, 0), (9, 1, 2)]
    assert collect_sorted_rows(tables["food_orders"], "customer_id") == [
        (1,),
        (1,),
        (1,),
        (77,),
    ]
    assert tables.last_key("customers") == 9


def test_sales_mart_is_partitioned_by_month_and_excludes_contact_data(
    spark, shop_with, out_dir
):
    data_dir = shop_with(
        food_orders=[SHOP_TABLES["food_orders"][0], (2, 2, None, "Pending ")]
    )
    for _ in range(2):
        mart_df = mart.build_sales_mart(spark, data_dir, out_dir)
    assert collect_sorted_rows(mart_df)[3:4] == [
        (4, 2, None, None, "pending", 2, "Bo", "cash", "pending")
        + (6, "Dish 6", "main", 2, "Kitchen 2", "old town", 1, 650)
    ]
    partitions = sorted(
        path.name for path in Path(out_dir, mart.FACTS).glob("v2-*/order_month=*")
    )
    assert partitions == [
        "order_month=2025-06-01",
        "order_month=__HIVE_DEFAULT_PARTITION__",
    ]
    assert mart_df.count() == 5
    assert read_tables(spark, out_dir)[mart.CUSTOMERS].columns == [
        "customer_id",
        "customer_name",
    ]


def test_signup_funnel_ignores_out_of_order_steps(spark, shop_with):
    # These accounts are synthetic test data.
    registration = {
        "action": "register",
        "requested_at": NOON,
        "name": "New",
        "password": "pw",
    }
    emails = [f"{name}@example.test" for name in ("a", "b", "c", "ada")]
    baskets = [(1, after(10), 1), (2, after(90), 1), (3, after(21), 2)]
    baskets += [(4, after(-1), 3), (5, NOON, 4)]
    payments = [
        (1, after(90), 2, None, "Completed "),
        (2, after(20), 3, None, "completed"),
    ]
    data_dir = shop_with(
        account_requests=[registration | {"email": email} for email in emails],
        newcomer_baskets=baskets,
        basket_payments=payments,
    )
    assert collect_sorted_rows(signup_funnel(spark, data_dir)) == [
        (date(2025, 6, 1), 3, 2, 1, 15.5)
    ]
