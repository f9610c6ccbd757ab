"""Compare batch processing of all back-office request types with a sequential reference model."""

from __future__ import annotations

import random

import pytest

from plateflow import read_tables
from plateflow.operators.back_office import ACTIONS, BACK_OFFICE_OUTCOMES
from plateflow.operators.deletes import DELETE_ACTIONS
from plateflow.plans import intake
from plateflow.plans.upkeep.replay import replay_all_requests
from plateflow.schema import MENU_ITEMS, ORDER_STATUSES, PAYMENT_STATUSES, STORED_TABLES
from tests.shop import NOON, SHOP_TABLES, reasons
from tests.support import connect_duckdb, collect_sorted_rows, write_dataset

TABLE_BY_DELETE_ACTION = {action: table for table, action in DELETE_ACTIONS.items()}


class ShopReferenceModel:
    """In-memory model of the stored tables that applies requests sequentially."""

    def __init__(self, data_dir: str):
        self._connection = connect_duckdb(data_dir)
        self.rows = {
            name: {row[table.key]: row for row in self.read(f"FROM {name}")}
            for name, table in STORED_TABLES.items()
        }

    def read(self, query: str) -> list[dict]:
        return self._connection.sql(query).to_arrow_table().to_pylist()

    def handle(self, request: dict) -> str:
        return getattr(self, request["action"], self.delete)(request)

    def save_item(self, request: dict) -> str:
        if None in (request["item_id"], request["price"], request["name"]):
            return "missing_value"
        if (
            len(request["name"].rstrip(" ")) > 100
            or len((request["category"] or "").rstrip()) > 50
        ):
            return "too_long"
        if request["restaurant_id"] not in self.rows["restaurants"]:
            return "unknown_restaurant"
        self.rows["menu_items"][request["item_id"]] = {
            c: request[c] for c in MENU_ITEMS.columns
        }
        return "accepted"

    def set_price(self, request: dict) -> str:
        if None in (request["item_id"], request["price"]):
            return "missing_value"
        if request["item_id"] not in self.rows["menu_items"]:
            return "unknown_item"
        self.rows["menu_items"][request["item_id"]]["price"] = request["price"]
        return "accepted"

    def set_order_status(self, request: dict) -> str:
        order = self.rows["food_orders"].get(request["order_id"])
        return (
            self._set(order, "status", request, ORDER_STATUSES)
            if order
            else "no_such_order"
        )

    def set_payment_status(self, request: dict) -> str:
        if not (
            payment_ids := self._referring(
                "payments", "order_id", {request["order_id"]}
            )
        ):
            return "no_such_payment"
        payment = self.rows["payments"][min(payment_ids)]
        return self._set(payment, "payment_status", request, PAYMENT_STATUSES)

    def delete(self, request: dict) -> str:
        table = TABLE_BY_DELETE_ACTION[request["action"]]
        keys = {request[table.key]}
        if not keys <= self.rows[table.name].keys():
            return "not_found"
        to_delete = {table.name: keys}
        if table.name == "food_orders":
            to_delete["order_lines"] = self._referring("order_lines", "order_id", keys)
            blocking_keys = self._referring("payments", "order_id", keys)
        elif table.name == "customers":
            blocking_keys = self._referring("food_orders", "customer_id", keys)
        else:
            to_delete.setdefault(
                "menu_items", self._referring("menu_items", "restaurant_id", keys)
            )
            blocking_keys = self._referring(
                "order_lines", "item_id", to_delete["menu_items"]
            )
        if blocking_keys:
            return "blocked"
        for name, ids in to_delete.items():
            self.rows[name] = {
                key: row for key, row in self.rows[name].items() if key not in ids
            }
        return "deleted"

    def _referring(self, table_name: str, column: str, keys: set) -> set[int]:
        return {
            key for key, row in self.rows[table_name].items() if row[column] in keys
        }

    def _set(
        self, row: dict, column: str, request: dict, valid_statuses: tuple[str, ...]
    ) -> str:
        if request["status"] is None:
            return "missing_value"
        if request["status"].rstrip(" ").lower() not in valid_statuses:
            return "bad_domain"
        row[column] = request["status"]
        return "accepted"


@pytest.fixture
def churn_dir(tmp_path) -> str:
    """Write many small restaurants and a random feed mixing item reassignments with deletes."""
    rng, num_keys = random.Random(3), 30
    actions = ["save_item"] * 3 + [
        "set_price",
        "set_order_status",
        *DELETE_ACTIONS.values(),
    ]
    key_columns = ("restaurant_id", "item_id", "order_id", "customer_id")
    tables = {
        "restaurants": [(n, "Kitchen", "Old Town") for n in range(num_keys)],
        "menu_items": [(n, n, "Dish", None, 5) for n in range(24)],
        "customers": SHOP_TABLES["customers"],
        "food_orders": [(n, 1, NOON, "pending") for n in range(num_keys + 6)],
        "order_lines": [
            (n, n, rng.randrange(num_keys), 1) for n in range(num_keys + 6)
        ],
        "admin_requests": [
            {
                "request_id": n,
                "action": rng.choice(actions),
                "name": f"Dish {n}",
                "price": n,
            }
            | {"status": rng.choice(ORDER_STATUSES)}
            | {column: rng.randrange(num_keys) for column in key_columns}
            for n in range(-150, 150)
        ],
    }
    return write_dataset(tmp_path / "input", tables)


@pytest.mark.parametrize(
    "dataset", ["churn_dir", "awkward_dir", "sample_dir", "empty_dir"]
)
def test_batch_matches_sequential_processing(spark, request, dataset, out_dir):
    model = ShopReferenceModel(data_dir := request.getfixturevalue(dataset))
    feed = model.read(
        f"SELECT DISTINCT * FROM admin_requests WHERE action IN {ACTIONS} ORDER BY 1"
    )
    expected = [(row["request_id"], model.handle(row)) for row in feed]

    tables = intake.process_feed(spark, data_dir, out_dir, intake.BACK_OFFICE).after
    assert collect_sorted_rows(tables[BACK_OFFICE_OUTCOMES]) == expected
    for name, table in STORED_TABLES.items():
        columns = [
            column
            for column in table.columns
            if column not in ("subtotal", "total_amount")
        ]
        rows = [
            tuple(map(row.get, columns)) for _, row in sorted(model.rows[name].items())
        ]
        assert collect_sorted_rows(tables[name], *columns) == rows, name


def test_full_replay_preserves_arrival_order(spark, tmp_path, out_dir):
    steps = [
        ({"action": "delete_item", "item_id": 12}, "deleted"),
        (
            {"action": "save_item", "item_id": 12, "restaurant_id": 2, "name": "Back"},
            "accepted",
        ),
        ({"action": "delete_item", "item_id": 10}, "deleted"),
        ({"action": "set_price", "item_id": 10}, "unknown_item"),
        ({"action": "set_order_status", "order_id": 2}, "accepted"),
        ({"action": "delete_order", "order_id": 2}, "deleted"),
        ({"action": "set_order_status", "order_id": 2}, "no_such_order"),
    ]
    defaults = {"price": 7, "status": "confirmed"}
    feed = [{"request_id": n, **defaults, **step} for n, (step, _) in enumerate(steps)]
    data_dir = write_dataset(
        tmp_path / "input", SHOP_TABLES | {"payments": [], "admin_requests": feed}
    )
    outcomes_df = replay_all_requests(spark, data_dir, out_dir)
    assert reasons(outcomes_df, "outcome") == [outcome for _, outcome in steps]
    assert collect_sorted_rows(read_tables(spark, out_dir)["menu_items"])[9:] == [
        SHOP_TABLES["menu_items"][10],
        (12, 2, "Back", None, 7),
    ]
