"""Tests for registration, login and payments. All emails and passwords are synthetic."""

from __future__ import annotations

from plateflow.operators import accounts
from plateflow.operators.payments import PAYMENT_OUTCOMES, record_payments
from plateflow.operators.statuses import SETTLEMENT_OUTCOMES, settle_payments
from tests.shop import NOON, NOW, SHOP_TABLES, reasons, requests, build_shop_tables
from tests.support import collect_sorted_rows


def account_requests(spark, *rows, first_id=1):
    batch = [dict(zip(("email", "password", "name"), row)) for row in rows]
    return requests(spark, "account_requests", *batch, first_id=first_id)


def test_registration_accepts_first_complete_request_for_unused_email(spark):
    batch = account_requests(
        spark,
        ("ADA@example.test ", "x", "Taken"),
        ("new@example.test", "x", None),
        ("New@example.test", "first", "n" * 101),
        ("new@example.test", "x", None),
        (" new@example.test", "", ""),
    )
    tables = build_shop_tables(spark)
    tables = tables.after(accounts.register_customers(tables, batch.union(batch)))
    outcomes = tables[accounts.REGISTRATION_OUTCOMES]
    assert reasons(outcomes) == [
        "duplicate_email",
        "missing_value",
        None,
        "duplicate_email",
        None,
    ]
    assert collect_sorted_rows(tables["customers"])[2:] == [
        (3, "n" * 100, "New@example.test", None, None, "first"),
        (4, "", " new@example.test", None, None, ""),
    ]


def test_login_email_is_case_insensitive_and_password_is_case_sensitive(spark):
    logins = account_requests(
        spark,
        ("ADA@example.test  ", "SECRET1"),
        ("ada@example.test", "secret1"),
        ("ada@example.test", "SECRET1 "),
        ("ada@example.test", None),
    )
    matches = accounts.match_logins(logins, build_shop_tables(spark)["customers"])
    assert collect_sorted_rows(matches) == [
        (1, 1, "Ada", "ada@example.test", None, None)
    ]


def test_login_before_registration_returns_unknown_email(spark):
    tables = build_shop_tables(spark)
    registration = account_requests(
        spark, ("new@example.test", "pw", "New"), first_id=5
    )
    tables = tables.after(accounts.register_customers(tables, registration))
    attempts = [("new@example.test", "pw"), ("new@example.test", "no")]
    before, after = (
        account_requests(spark, *attempts, first_id=first_id) for first_id in (1, 6)
    )
    logins = before.union(after)
    assert collect_sorted_rows(
        tables.after(accounts.log_in(tables, logins))[accounts.LOGIN_OUTCOMES]
    ) == [
        (1, "unknown_email", None),
        (2, "unknown_email", None),
        (6, "success", 3),
        (7, "wrong_password", None),
    ]


def test_records_one_payment_per_order_for_total_amount(spark):
    unpaid_orders = [(3, 1, NOON, "cancelled", 12.5), (4, 1, NOON, "pending", None)]
    tables = build_shop_tables(
        spark, food_orders=SHOP_TABLES["food_orders"] + unpaid_orders
    )
    rows = [
        (1, "Cash"),
        (99, "Cash"),
        (4, "Cash"),
        (3, "Cheque"),
        (3, None),
        (3, "Card"),
    ]
    batch = [
        {"order_id": order_id, "payment_method": method} for order_id, method in rows
    ]
    tables = tables.after(
        record_payments(tables, requests(spark, "payment_requests", *batch), NOW)
    )
    assert reasons(tables[PAYMENT_OUTCOMES]) == [
        *["duplicate_payment", "no_such_order", "missing_value"],
        *["bad_domain", None, "duplicate_payment"],
    ]
    assert collect_sorted_rows(tables["payments"]) == [
        *SHOP_TABLES["payments"],
        (3, 3, None, "pending", 12.5, NOW),
    ]


def test_settlement_updates_only_status_of_first_payment(spark):
    second_payment = (3, 2, "Card", "pending", 1, None)
    tables = build_shop_tables(
        spark, payments=[*SHOP_TABLES["payments"], second_payment]
    )
    rows = [(2, "failed"), (2, "Completed "), (2, "refunded"), (2, None), (9, "failed")]
    batch = [{"order_id": order_id, "status": status} for order_id, status in rows]
    tables = tables.after(
        settle_payments(tables, requests(spark, "admin_requests", *batch))
    )
    expected = [None, None, "bad_domain", "missing_value", "no_such_payment"]
    assert reasons(tables[SETTLEMENT_OUTCOMES]) == expected
    settled_payment = (2, 2, "Cash", "Completed ", 770, NOON)
    assert collect_sorted_rows(tables["payments"]) == [
        SHOP_TABLES["payments"][0],
        settled_payment,
        second_payment,
    ]
