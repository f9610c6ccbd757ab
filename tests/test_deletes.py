"""Compare batch deletes with a sequential reference implementation."""

from __future__ import annotations

import pytest

from plateflow import read_tables
from plateflow.operators.deletes import (
    DELETE_ACTIONS,
    delete_outcomes_table_name,
    delete_rows,
)
from plateflow.plans.integrity.stored import check_foreign_keys
from plateflow.plans.upkeep.deletes import replay_deletes
from plateflow.schema import FOOD_ORDERS, RESTAURANTS, STORED_TABLES
from tests.shop import NOON, SHOP_TABLES, reasons, requests, build_shop_tables, totals
from tests.support import connect_duckdb, collect_sorted_rows, write_dataset


def replay_deletes_sequentially(data_dir: str) -> tuple[list[tuple], dict[str, dict]]:
    """Apply deletes in request order; return outcomes and each table's remaining rows by key."""
    connection = connect_duckdb(data_dir)

    def fetch_rows(query: str) -> list[dict]:
        return connection.sql(query).to_arrow_table().to_pylist()

    rows_by_table = {
        name: {row[table.key]: row for row in fetch_rows(f"FROM {name}")}
        for name, table in STORED_TABLES.items()
    }

    def find_child_keys(
        table_name: str, column: str, parent_keys: set[int]
    ) -> set[int]:
        return {
            key
            for key, row in rows_by_table[table_name].items()
            if row[column] in parent_keys
        }

    table_by_action = {action: table for table, action in DELETE_ACTIONS.items()}
    outcomes = []
    for request in fetch_rows(
        "SELECT DISTINCT * FROM admin_requests ORDER BY request_id"
    ):
        action = request["action"]
        if action not in table_by_action:
            continue
        key = request[table_by_action[action].key]
        outcome, to_delete = "not_found", {table_by_action[action].name: {key}}
        if key in rows_by_table[table_by_action[action].name]:
            if action == "delete_order":
                to_delete["order_lines"] = find_child_keys(
                    "order_lines", "order_id", {key}
                )
                blocking_keys = find_child_keys("payments", "order_id", {key})
            elif action == "delete_customer":
                blocking_keys = find_child_keys("food_orders", "customer_id", {key})
            else:
                to_delete.setdefault(
                    "menu_items", find_child_keys("menu_items", "restaurant_id", {key})
                )
                blocking_keys = find_child_keys(
                    "order_lines", "item_id", to_delete["menu_items"]
                )
            outcome = "blocked" if blocking_keys else "deleted"
        deleted_rows = []
        if outcome == "deleted":
            deleted_rows = [
                rows_by_table[name].pop(k)
                for name, keys in to_delete.items()
                for k in keys
            ]
        outcomes.append(
            (request["request_id"], action, key, outcome, len(deleted_rows))
        )
    return outcomes, rows_by_table


@pytest.fixture
def chain_dir(tmp_path) -> str:
    """Write data where only unpaid order 3 blocks deleting customer 3, item 11 and restaurant 3."""
    entities = [
        "customer",
        "item",
        "restaurant",
        "order",
        "item",
        "customer",
        "restaurant",
        "order",
    ]
    keys = {"customer_id": 3, "item_id": 11, "restaurant_id": 3, "order_id": 3}
    feed = [
        {"request_id": n, "action": f"delete_{entity}", **keys}
        for n, entity in enumerate(entities)
    ]
    extra_rows = {
        "customers": [(3, "Cy", "cy@example.test", None, None, "made-up")],
        "food_orders": [(3, 3, NOON, "pending", 850)],
        "order_lines": [(6, 3, 11, 1, 850)],
        "admin_requests": [
            *feed,
            {"request_id": 9, "action": "delete_item", "item_id": 12},
        ],
    }
    return write_dataset(
        tmp_path,
        SHOP_TABLES | {k: SHOP_TABLES.get(k, []) + v for k, v in extra_rows.items()},
    )


@pytest.mark.parametrize(
    "dataset", ["chain_dir", "awkward_dir", "sample_dir", "empty_dir"]
)
def test_replay_matches_sequential_processing(spark, request, dataset, out_dir):
    data_dir = request.getfixturevalue(dataset)
    expected_outcomes, remaining_rows = replay_deletes_sequentially(data_dir)
    assert (
        collect_sorted_rows(replay_deletes(spark, data_dir, out_dir))
        == expected_outcomes
    )
    tables = read_tables(spark, out_dir)
    for name, table in STORED_TABLES.items():
        assert [
            key for (key,) in collect_sorted_rows(tables[name], table.key)
        ] == sorted(remaining_rows[name])
    new_orphans_df = check_foreign_keys(spark, out_dir).subtract(
        check_foreign_keys(spark, data_dir)
    )
    assert new_orphans_df.isEmpty()


def delete(spark, tables, table, *keys):
    batch = requests(spark, "admin_requests", *[{table.key: key} for key in keys])
    tables = tables.after(delete_rows(tables, batch, table))
    return tables, reasons(tables[delete_outcomes_table_name(table)], "outcome")


def test_ordered_item_blocks_restaurant_cascade_delete(spark):
    tables, outcomes = delete(
        spark, build_shop_tables(spark), RESTAURANTS, 1, 3, 9, None
    )
    assert outcomes == ["blocked", "deleted", "not_found", "not_found"]
    assert collect_sorted_rows(tables["restaurants"]) == SHOP_TABLES["restaurants"][:2]
    assert collect_sorted_rows(tables["menu_items"]) == SHOP_TABLES["menu_items"][:10]
    assert (tables.last_key("restaurants"), tables.last_key("menu_items")) == (3, 12)


def test_totals_are_recomputed_only_if_deleted_order_had_lines(spark):
    stale_orders = [(key, 1, NOON, "pending", 1) for key in (1, 2, 3)]
    tables = build_shop_tables(
        spark, food_orders=stale_orders, payments=SHOP_TABLES["payments"][:1]
    )
    without_empty_order, outcomes = delete(spark, tables, FOOD_ORDERS, 1, 3)
    assert outcomes == ["blocked", "deleted"]
    assert totals(without_empty_order) == {1: 1, 2: 1}
    without_nonempty_order, _ = delete(spark, tables, FOOD_ORDERS, 2)
    assert totals(without_nonempty_order) == {1: 980, 3: 0}
    assert (
        collect_sorted_rows(without_nonempty_order["order_lines"])
        == SHOP_TABLES["order_lines"][:3]
    )
