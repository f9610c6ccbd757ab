"""Tests for menu item upserts and price updates."""

from __future__ import annotations

from plateflow import Warehouse, read_tables
from plateflow.operators.menu import MENU_OUTCOMES, change_menu
from plateflow.plans.menu.changes import upsert_menu_items
from tests.shop import SHOP_TABLES, make_df, reasons, build_shop_tables
from tests.support import collect_sorted_rows, write_dataset


def make_save_item_request(request_id: int, item_id: int | None, **overrides) -> dict:
    item = {"item_id": item_id, "restaurant_id": 1, "name": "Tea", "price": 2}
    return {"request_id": request_id, "action": "save_item", **item, **overrides}


def set_price(request_id: int, item_id: int, price: int | None) -> dict:
    return {
        "request_id": request_id,
        "action": "set_price",
        "item_id": item_id,
        "price": price,
    }


def apply_batches(spark, *batches):
    tables = build_shop_tables(spark, menu_items=[])
    for batch in batches:
        tables = tables.after(
            change_menu(tables, make_df(spark, "admin_requests", batch))
        )
    return tables


def test_invalid_request_is_logged_with_reason_and_does_not_override_valid_changes(
    spark,
):
    requests_and_reasons = [
        (set_price(1, 20, 9), "unknown_item"),
        (make_save_item_request(2, 20), None),
        (set_price(3, 20, 5), None),
        (set_price(4, 20, None), "missing_value"),
        (make_save_item_request(5, 20, name="n" * 101), "too_long"),
        (make_save_item_request(6, 20, restaurant_id=9), "unknown_restaurant"),
        (make_save_item_request(7, None), "missing_value"),
    ]
    tables = apply_batches(spark, [request for request, _ in requests_and_reasons])
    assert reasons(tables[MENU_OUTCOMES]) == [
        reason for _, reason in requests_and_reasons
    ]
    assert collect_sorted_rows(tables["menu_items"]) == [(20, 1, "Tea", None, 5)]


def test_price_update_applies_when_preceding_save_arrives_late(spark):
    tables = apply_batches(
        spark,
        [set_price(9, 20, 5)],
        [make_save_item_request(7, 20)],
        [make_save_item_request(3, 20, name="Old")],
    )
    assert collect_sorted_rows(tables["menu_items"]) == [(20, 1, "Tea", None, 5)]


def test_upsert_is_idempotent_and_leaves_order_lines_unchanged(
    spark, tmp_path, out_dir
):
    feeds = {
        "admin_requests": [make_save_item_request(1, 1), make_save_item_request(2, 20)]
    }
    data_dir = write_dataset(tmp_path / "input", SHOP_TABLES | feeds)
    expected = [(1, "updated"), (20, "inserted")]
    for _ in range(2):
        merged_df = upsert_menu_items(spark, data_dir, out_dir)
        assert (
            collect_sorted_rows(
                merged_df.filter("change <> 'unchanged'"), "item_id", "change"
            )
            == expected
        )
    assert Warehouse(spark, out_dir).version == 1
    tables = read_tables(spark, out_dir)
    assert collect_sorted_rows(tables["menu_items"]) == collect_sorted_rows(
        merged_df.drop("change")
    )
    assert collect_sorted_rows(tables["order_lines"]) == SHOP_TABLES["order_lines"]
