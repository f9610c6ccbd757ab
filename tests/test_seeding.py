"""Tests for seeding tables from literal rows."""

from __future__ import annotations

from decimal import Decimal

from plateflow import Warehouse, read_tables
from plateflow.functions.times import utc_now
from plateflow.plans.upkeep.seeding import SeedReference, seed, seed_starter_rows
from plateflow.schema import FOOD_ORDERS
from plateflow.sources.literals import load_values
from tests.shop import NOON, NOW, SHOP_TABLES, reasons
from tests.support import collect_sorted_rows, write_dataset


def test_load_values_casts_types_applies_defaults_and_flags_invalid_rows(spark):
    rows = [
        {"customer_id": 1, "total_amount": Decimal("1.005")},
        {
            "customer_id": "2",
            "order_date": NOON,
            "status": "confirmed",
            "total_amount": 3,
        },
        {"customer_id": 1, "order_date": None, "status": None},
    ]
    loaded_df = load_values(spark, rows, FOOD_ORDERS, as_of=NOW)
    assert collect_sorted_rows(
        loaded_df, "request_id", *FOOD_ORDERS.columns[1:], "reason"
    ) == [
        (1, 1, NOW, "pending", Decimal("1.01"), None),
        (2, 2, NOON, "confirmed", 3, None),
        (3, 1, None, None, None, "missing_value"),
    ]


def test_seed_starter_rows_populates_views_and_is_idempotent(spark, empty_dir, out_dir):
    started_at = utc_now()
    assert seed_starter_rows(spark, empty_dir, out_dir).filter("seeded").count() == 26
    summary = collect_sorted_rows(
        spark.table("order_summary").drop("customer_name", "email")
    )
    assert [row[2:] for row in summary] == [
        ("completed", 980, "JazzCash", "completed", 3),
        ("pending", 770, "Cash", "pending", 2),
    ]
    assert all(started_at <= row[1] <= utc_now() for row in summary)
    assert spark.table("full_menu").count() == 12
    assert collect_sorted_rows(read_tables(spark, out_dir)["payments"], "amount") == [
        (770,),
        (980,),
    ]
    seed_starter_rows(spark, empty_dir, out_dir)
    assert Warehouse(spark, out_dir).version == 1


def test_rejection_cascades_to_referencing_rows(spark, tmp_path, out_dir):
    rows = {
        "restaurants": [
            {"name": "Nowhere"},
            {"name": "Corner", "location": "Old Town"},
        ],
        "menu_items": [
            {"restaurant_id": key, "name": "Tea", "price": 2}
            for key in (
                SeedReference("restaurants", 1),
                SeedReference("restaurants", 2),
                99,
            )
        ],
    }
    tables = seed(
        Warehouse(spark, out_dir, write_dataset(tmp_path / "input", SHOP_TABLES)), rows
    )
    outcomes = reasons(tables["menu_items_seed_outcomes"])
    assert outcomes == ["missing_value", None, "unknown_restaurant"]
    assert collect_sorted_rows(tables["menu_items"])[12:] == [(13, 4, "Tea", None, 2)]
