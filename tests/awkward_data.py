"""Generate small, low-cardinality random tables with frequent ties, collisions and invalid values.

All names, emails, passwords and malformed payloads here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from plateflow.schema import ID, INT, MONEY, STORED_TABLES, TIME

ORDER_STATUSES = ["completed"] * 6 + [
    "Completed  ",
    "pending",
    "CONFIRMED",
    "cancelled",
] * 2
PAYMENT_STATUSES = ["completed"] * 4 + ["COMPLETED ", "pending", "failed", "Failed"]
METHODS = ["Cash", "Card", "card ", "JazzCash", "EASYPAISA", None]
BAD_ENUM_VALUES = ["", " pending", "shipped", "x" * 51]
CATEGORIES = [
    "Grills",
    "grills  ",
    "WRAPS",
    "Noodles",
    " Wraps",
    "",
    None,
    "é" * 50,
    "é" * 51,
]
PRICES = [1, 2.5, 2.5, 9.99, 15, 15.01, 40] * 3 + [0, -3.33, 99999999.99, -60000000]
QUANTITIES = [1, 1, 1, 2, 3, 7] * 4 + [0, -2, 2147483647, 9000000]
BAD_TOKENS = [
    "",
    " ",
    "x",
    "1.5",
    "1e2",
    "0x10",
    "٢",
    "1 2",
    "1\n",
    "\t1",
    "-",
    "9" * 20,
    "-0",
]
BAD_PAYLOADS = [
    None,
    "",
    "[]",
    "[{}]",
    "null",
    "{}",
    '{"name": "cut',
    '{"name": 1} x',
    "{'a': 1}",
]
BAD_NUMBERS = [True, "", "n/a", "1,5", 1.5, 2.0, 10**20, "1.0", [1]]
AMOUNTS = [
    5,
    "7",
    1.005,
    "-1.005",
    99999999.994,
    99999999.995,
    "-99999999.995",
    1e3,
    "free",
    True,
]
TIMES = ["2025-03-09 02:30:00"] * 4 + [
    "2025-02-30 10:00:00",
    "2025-3-9 1:00:00",
    "2025-03-09",
    5,
]


class RandomValueGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.07):
        """Return None with probability `null_probability`, otherwise `value`."""
        return None if self.random() < null_probability else value

    def mostly(self, common_values: list, rare_values: list):
        return self.choice(rare_values if self.random() < 0.1 else common_values)

    def key_of(self, keys: list[int]) -> int:
        """Sample a skewed key: the first a third of the time, occasionally a nonexistent one."""
        return keys[0] if self.random() < 0.33 else self.mostly(keys, [-77, 999_999])

    def time(self, start: datetime, steps: list[int]) -> datetime | None:
        offset = timedelta(seconds=sum(self.randrange(4) * step for step in steps))
        return self.maybe(
            start + offset + timedelta(microseconds=self.mostly([0], [1, 999_999]))
        )

    def email(self, cardinality: int) -> str:
        base = f"zoë{self.mostly(list(range(cardinality)), [0])}@example.test"
        edge_cases = [
            base.upper(),
            base + "  ",
            " " + base,
            "",
            "e" * 150 + base,
            "E" * 150,
        ]
        return self.choice(edge_cases) if self.random() < 0.3 else base

    def secret(self) -> str:
        return self.mostly(
            ["pw", "pw", "other"], ["PW", "pw ", "", "s" * 256, "s" * 257]
        )

    def name(self) -> str:
        return self.mostly(
            ["Plain", "Café 🍜", ""], ["n" * 100 + "  ", "🍜" * 100, "n" * 101]
        )

    def contact(self, max_length: int) -> str | None:
        edge_cases = ["", " ", "C1 ", "7" * max_length]
        return self.maybe(self.mostly([f"c{self.randrange(90)}"], edge_cases), 0.3)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = RandomValueGenerator(seed)
    keys = {
        "restaurant_id": [3, -1, 0, 5, 8, 13, 21, 2**40],
        "customer_id": [*range(-2, 58), 2**41],
        "item_id": [4, 0, *range(10, 48), 2**42],
        "order_id": [*range(1, 400, 2), 2**43],
        "order_detail_id": list(range(5, 1500, 3)),
    }
    feeds = {
        name: _simulate_delivery(rng, rows)
        for name, rows in _generate_requests(rng, keys).items()
    }
    return _stored(rng, keys) | feeds | _generate_follow_up_feeds(rng, feeds)


def _generate_follow_up_feeds(
    rng: RandomValueGenerator, feeds: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    def build_feed(
        foreign_key: str, parent_feed: str, template_feed: str, *columns: str
    ) -> list[dict]:
        parent_ids = [row["request_id"] for row in feeds[parent_feed]]
        rows = (
            {name: row[name] for name in columns} for row in feeds[template_feed] * 2
        )
        return _simulate_delivery(
            rng, [{foreign_key: rng.key_of(parent_ids), **row} for row in rows]
        )

    return {
        "newcomer_baskets": build_feed(
            "account_request_id",
            "account_requests",
            "basket_requests",
            "item_ids",
            "quantities",
        ),
        "basket_payments": build_feed(
            "basket_request_id",
            "basket_requests",
            "payment_requests",
            "payment_method",
            "payment_status",
        ),
    }


def _stored(rng: RandomValueGenerator, keys: dict[str, list[int]]) -> dict[str, list]:
    def random_timestamp() -> datetime | None:
        return rng.time(datetime(2025, 3, 9, 2, 30), [3600, 86400 * 9, 86400 * 105])

    locations = ["Old Town", "old town  ", "ÖSTER", " Old Town", "p" * 201]
    popular_items = keys["item_id"][:12]
    other_items = keys["item_id"][12:]
    restaurant_by_item = {
        item: rng.key_of(keys["restaurant_id"][:4]) for item in popular_items
    }
    restaurant_by_item |= {
        item: rng.choice(keys["restaurant_id"][2:-1]) for item in other_items
    }
    return {
        "restaurants": [
            (key, rng.name(), rng.choice(locations), rng.contact(21))
            for key in keys["restaurant_id"]
        ],
        "customers": [
            (
                key,
                rng.name(),
                rng.email(80),
                rng.contact(21),
                rng.contact(301),
                rng.secret(),
            )
            for key in keys["customer_id"]
        ],
        "menu_items": [
            (
                key,
                restaurant_by_item[key],
                rng.name(),
                rng.choice(CATEGORIES),
                rng.choice(PRICES),
            )
            for key in keys["item_id"]
        ],
        "food_orders": [
            (
                key,
                rng.key_of(keys["customer_id"]),
                random_timestamp(),
                rng.mostly(ORDER_STATUSES, BAD_ENUM_VALUES),
                rng.maybe(rng.choice(PRICES)),
            )
            for key in keys["order_id"]
        ],
        "order_lines": [
            (
                key,
                rng.key_of(keys["order_id"][:90]),
                rng.mostly(
                    [rng.key_of(popular_items)], other_items[:8] + popular_items * 6
                ),
                rng.choice(QUANTITIES),
                rng.maybe(rng.choice(PRICES)),
            )
            for key in keys["order_detail_id"]
        ],
        "payments": [
            (
                key,
                rng.key_of(keys["order_id"]),
                rng.mostly(METHODS, BAD_ENUM_VALUES),
                rng.mostly(PAYMENT_STATUSES, BAD_ENUM_VALUES),
                rng.choice(PRICES),
                random_timestamp(),
            )
            for key in range(-150, -2)
        ],
    }


def _generate_requests(
    rng: RandomValueGenerator, keys: dict[str, list[int]]
) -> dict[str, list[dict]]:
    def make_account_request() -> dict:
        action = rng.mostly(["login", "login", "register"], ["Login", "register "])
        return {
            "action": action,
            "name": rng.name(),
            "email": rng.email(rng.choice([2, 160]) if action == "login" else 160),
            "phone": rng.contact(21),
            "address": rng.contact(301),
            "password": rng.secret(),
        }

    def make_csv_list(values: list, count: int) -> str:
        formats = ["{}"] * 9 + [" {} ", "+{}", "00{}"]
        tokens = [rng.choice(formats).format(rng.choice(values)) for _ in range(count)]
        return ",".join(
            rng.choice(BAD_TOKENS) if rng.random() < 0.05 else t for t in tokens
        )

    def make_basket_request() -> dict:
        if rng.random() < 0.33:
            hot_customer_id = keys["customer_id"][0]
            return {
                "customer_id": hot_customer_id,
                "item_ids": "4,10,4",
                "quantities": "1,2,1",
            }
        count = rng.randrange(5)
        return {
            "customer_id": rng.key_of(keys["customer_id"]),
            "item_ids": make_csv_list([*keys["item_id"], 999_999], count),
            "quantities": make_csv_list(QUANTITIES, rng.mostly([count], [0, 1, 6])),
        }

    def make_payment_request() -> dict:
        return {
            "order_id": rng.key_of(keys["order_id"][::-1]),
            "payment_method": rng.mostly(METHODS, BAD_ENUM_VALUES),
            "payment_status": rng.mostly(PAYMENT_STATUSES, BAD_ENUM_VALUES),
        }

    def make_line_change() -> dict:
        columns = ("order_detail_id", "order_id", "item_id")
        key_values = {column: rng.key_of(keys[column][:60]) for column in columns}
        op = rng.mostly(
            ["insert", "update", "update", "update", "delete"], ["Insert", "upsert"]
        )
        return {**key_values, "op": op, "quantity": rng.choice(QUANTITIES)}

    def make_admin_request() -> dict:
        edits = [
            "set_order_status",
            "set_payment_status",
            "set_price",
            "save_item",
            "delete_order",
        ]
        deletes = ["delete_customer", "delete_item", "delete_restaurant"]
        return {
            **{
                key: rng.key_of(keys[key])
                for key in ("restaurant_id", "customer_id", "order_id")
            },
            "item_id": rng.key_of([*keys["item_id"], *range(100, 120)]),
            "action": rng.mostly(edits * 2 + deletes, ["SET_PRICE", "delete_order "]),
            "name": rng.name(),
            "category": rng.choice(CATEGORIES),
            "price": rng.choice(PRICES),
            "status": rng.mostly(ORDER_STATUSES + PAYMENT_STATUSES, BAD_ENUM_VALUES),
        }

    factories = {
        "account_requests": (make_account_request, 500),
        "basket_requests": (make_basket_request, 300),
        "payment_requests": (make_payment_request, 200),
        "line_changes": (make_line_change, 250),
        "admin_requests": (make_admin_request, 1200),
        "insert_requests": (lambda: _generate_insert_request(rng, keys), 500),
    }
    return {
        name: [factory() for _ in range(count)]
        for name, (factory, count) in factories.items()
    }


def _generate_insert_request(
    rng: RandomValueGenerator, keys: dict[str, list[int]]
) -> dict:
    table = rng.choice(list(STORED_TABLES.values()))
    string_values = {
        "email": rng.email(120),
        "category": rng.choice(CATEGORIES),
        "status": rng.mostly(ORDER_STATUSES, BAD_ENUM_VALUES),
        "payment_method": rng.mostly(METHODS, BAD_ENUM_VALUES),
        "payment_status": rng.mostly(PAYMENT_STATUSES, BAD_ENUM_VALUES),
    }
    row = {"Name": "stray", table.key: 1}
    for field in table.fields:
        if field.type in (ID, INT):
            number = (
                rng.key_of(keys[field.name])
                if field.type == ID
                else rng.choice(QUANTITIES)
            )
            value = rng.mostly([number, number, str(number)], BAD_NUMBERS)
        elif field.type in (MONEY, TIME):
            value = rng.choice(AMOUNTS if field.type == MONEY else TIMES)
        else:
            value = string_values.get(field.name, rng.mostly([rng.name()], [12, False]))
        if rng.random() > 0.07:
            row[field.name] = rng.maybe(value)
    return {
        "table_name": rng.mostly([table.name], ["couriers", table.name.upper()]),
        "payload": rng.mostly([json.dumps(row)], BAD_PAYLOADS),
    }


def _simulate_delivery(rng: RandomValueGenerator, requests: list[dict]) -> list[dict]:
    """Assign request IDs and timestamps, inject nulls and duplicates, and shuffle the rows."""
    rows = [
        {
            "request_id": index * index - 50,
            "requested_at": rng.time(datetime(2026, 1, 1), [60, 120, 300, 1800]),
            **{column: rng.maybe(value, 0.04) for column, value in request.items()},
        }
        for index, request in enumerate(requests)
    ]
    rows += rng.choices(rows, k=len(rows) // 5) + rows[:1] * 30
    rng.shuffle(rows)
    return rows
