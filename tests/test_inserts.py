"""Tests for direct inserts. The malformed payloads are synthetic test data."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from plateflow.operators.inserts import (
    insert_outcomes_table_name,
    insert_payloads,
    insert_rows,
)
from plateflow.operators.pricing import recompute_totals
from plateflow.plans.integrity.offered import check_money_range, check_not_null
from plateflow.schema import (
    CUSTOMERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    ORDER_LINES,
    RESTAURANTS,
)
from tests.shop import NOW, reasons, requests, build_shop_tables, totals
from tests.support import collect_sorted_rows, write_dataset


def insert(spark, table, payloads):
    tables = build_shop_tables(spark)
    batch = requests(
        spark, "insert_requests", *[{"payload": payload} for payload in payloads]
    )
    tables = tables.after(insert_payloads(tables, batch, table, NOW))
    return tables, tables[insert_outcomes_table_name(table)]


def test_defaults_fill_omitted_fields_but_not_explicit_nulls(spark):
    cases = {
        '{"customer_id": 1}': None,
        '{"customer_id": "2", "order_date": null, "status": "Confirmed "}': None,
        '{"customer_id": 1, "order_date": "2025-03-09 02:30:00", "total_amount": 5}': None,
        '{"customer_id": 1, "status": null}': "missing_value",
        '{"customer_id": 1, "order_date": "2025-02-29 00:00:00"}': "malformed",
        '{"customer_id": 1, "order_date": "2025-02-28 24:00:00"}': "malformed",
        '{"customer_id": 9, "status": "shipped"}': "bad_domain",
        '{"customer_id": 9}': "unknown_customer",
    }
    tables, outcomes_df = insert(spark, FOOD_ORDERS, cases)
    assert reasons(outcomes_df) == list(cases.values())
    assert reasons(outcomes_df, "payload") == [
        reason and text for text, reason in cases.items()
    ]
    assert collect_sorted_rows(tables["food_orders"])[2:] == [
        (3, 1, NOW, "pending", None),
        (4, 2, None, "Confirmed ", None),
        (5, 1, datetime(2025, 3, 9, 2, 30), "pending", 5),
    ]
    assert totals(tables.after(recompute_totals(tables))) == {
        1: 980,
        2: 770,
        3: 0,
        4: 0,
        5: 0,
    }


def test_prices_are_parsed_as_exact_decimals(spark):
    cases = {
        "1.005": Decimal("1.01"),
        '"-1.005"': Decimal("-1.01"),
        "1.00499999999999999999999": Decimal("1.00"),
        "99999999.99499999999": Decimal("99999999.99"),
        "25e-1": Decimal("2.50"),
        "1.00499999999999999999e0": Decimal("1.00"),
        "9.9999999994999999e7": Decimal("99999999.99"),
        "99999999.994" + "9" * 30: Decimal("99999999.99"),
        f"0.{'0' * 2000}125e2001": Decimal("1.25"),
        '"-.005"': Decimal("-0.01"),
        '"+000000000012."': Decimal("12.00"),
        '"0e99"': Decimal("0.00"),
        '"1e-999999999"': Decimal("0.00"),
        "9e-20000000": Decimal("0.00"),
        f"1e{'9' * 400}": "overflow",
        "01.5": "malformed",
        "NaN": "malformed",
        "99999999.995": "overflow",
        "1" + "0" * 45: "overflow",
        "1e999": "overflow",
        '"Infinity"': "malformed",
        '"1,5"': "malformed",
        "true": "malformed",
        "null": "missing_value",
    }
    payloads = [
        f'{{"restaurant_id": 1, "name": "Tea", "price": {price}}}' for price in cases
    ]
    _, outcomes_df = insert(spark, MENU_ITEMS, payloads)
    results = collect_sorted_rows(outcomes_df, "request_id", "reason", "price")
    assert [reason or price for _, reason, price in results] == list(cases.values())


def test_payload_must_be_single_valid_json_object(spark):
    valid = '{"name": "Caf\\u00e9", "location": ""}'
    malformed = [
        None,
        "",
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        f"{valid},{valid}",
        "{'a': 1}",
    ]
    malformed += [
        valid + ',"x":{}',
        valid + "}] junk {}",
        valid + ',{"seal":""}]}',
        "null",
        "12",
    ]
    malformed += [
        valid.replace('""', value)
        for value in ('"\\q"', '{"x": 01}', '"", 1.5: 2', '"\n"')
    ]
    too_long = valid.replace("Caf", "n" * 100)
    tables, outcomes_df = insert(
        spark, RESTAURANTS, [f" {valid}\n", too_long, "{}", *malformed]
    )
    assert reasons(outcomes_df) == [None, "too_long", "missing_value"] + [
        "malformed"
    ] * len(malformed)
    assert collect_sorted_rows(tables["restaurants"])[3:] == [(4, "Café", "", None)]


def test_string_columns_preserve_numeric_literals_and_duplicate_unknown_fields_are_ignored(
    spark,
):
    payload = '{"note":1,"name":1.50,"location":"at \\"2.50\\", 3","contact_number":1e3,"note":2}'
    tables, _ = insert(spark, RESTAURANTS, [payload])
    assert collect_sorted_rows(tables["restaurants"])[3:] == [
        (4, "1.50", 'at "2.50", 3', "1e3")
    ]


def test_password_hash_is_stored_but_not_logged(spark):
    payload = '{"name": "Cy", "email": "cy@example.test", "password_hash": "made-up"}'
    tables, outcomes_df = insert(spark, CUSTOMERS, [payload])
    assert "made-up" in collect_sorted_rows(tables["customers"])[-1]
    assert "made-up" not in str(collect_sorted_rows(outcomes_df))


def test_checks_report_each_invalid_field_and_skip_malformed_json(spark, tmp_path):
    payloads = [
        '{"note": 1, "note": 2, "name": null, "price": 99999999.995}',
        '{"restaurant_id": 1, "name": "", "price": "1e-999999999"}',
        '{"restaurant_id": [], "name": 1, "price": 9.9999999994999999e7}',
        '{"restaurant_id": 1, "Name": "x", "price": true}',
        '{"price": "x"},"y":{}',
        '{"price": "x"}}] junk {}',
    ]
    feed = [(n, None, "menu_items", payload) for n, payload in enumerate(payloads, 1)]
    feed += [(7, None, "food_orders", '{"customer_id": 1, "total_amount": "0e99"}')]
    data_dir = write_dataset(tmp_path, {"insert_requests": feed})
    assert collect_sorted_rows(
        check_not_null(spark, data_dir), "request_id", "column_name", "problem"
    ) == [
        (1, "name", "explicit_null"),
        (1, "restaurant_id", "omitted"),
        (4, "name", "omitted"),
    ]
    violations = collect_sorted_rows(
        check_money_range(spark, data_dir), "request_id", "problem"
    )
    assert violations == [(1, "out_of_range"), (4, "not_a_number")]


def test_supplied_subtotal_is_overwritten_and_total_is_recomputed(spark):
    payload = '{"order_id": 2, "item_id": 4, "quantity": 2, "subtotal": "free"}'
    tables, outcomes_df = insert(
        spark, ORDER_LINES, [payload, payload.replace("4", "4.0")]
    )
    assert reasons(outcomes_df) == [None, "malformed"]
    assert collect_sorted_rows(tables["order_lines"])[5:] == [(6, 2, 4, 2, 80)]
    assert totals(tables) == {1: 980, 2: 850}


def test_typed_rows_are_cast_to_table_schema_and_keys_start_at_1(spark):
    tables = build_shop_tables(spark, menu_items=[])
    input_df = spark.sql(
        "VALUES (20, 1, 'Tea', 3), (10, 2, 'Soup', 7), (15, 9, 'Lost', 1)"
        " AS rows(request_id, restaurant_id, name, price)"
    )
    menu_df = tables.after(insert_rows(tables, input_df, MENU_ITEMS, NOW, "log"))[
        "menu_items"
    ]
    assert menu_df.dtypes == tables["menu_items"].dtypes
    assert collect_sorted_rows(menu_df) == [
        (1, 2, "Soup", None, 7),
        (2, 1, "Tea", None, 3),
    ]
