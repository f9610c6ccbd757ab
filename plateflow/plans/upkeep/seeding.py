"""Append literal seed data to all six tables."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.inserts import insert_conformed
from plateflow.operators.joins import union_all
from plateflow.operators.requests import accepted
from plateflow.operators.views import VIEWS
from plateflow.schema import ID, MONEY, STORED_TABLES, Table
from plateflow.sources.literals import load_values
from plateflow.sources.warehouse import Warehouse, open_output
from plateflow.tables import Change, Tables

LiteralRows = Mapping[str, Sequence[Mapping]]


@dataclass(frozen=True)
class SeedReference:
    """A reference to `column` (the key by default) of the `nth` seed row (1-based) in `table`."""

    table: str
    nth: int
    column: str | None = None


@dataclass(frozen=True)
class UniqueTemplate:
    """A placeholder made unique by formatting `template` with a number above the table's keys."""

    template: str


# Menu prices for each seed restaurant, and the seed order lines as (order, item, quantity).
_PRICES = {1: [350, 300, 120, 40, 150], 2: [650, 550, 80, 60, 120], 3: [850, 1200]}
_LINES = [(1, 1, 2), (1, 4, 4), (1, 3, 1), (2, 6, 1), (2, 9, 2)]

# Names and accounts are fictional. No password hashes to "!", so the accounts cannot log in.
STARTER_ROWS: LiteralRows = {
    "restaurants": [
        {"name": f"Starter Kitchen {n}", "location": "Town Centre"} for n in _PRICES
    ],
    "customers": [
        {
            "name": f"Guest {n}",
            "email": UniqueTemplate("guest{}@starter.invalid"),
            "password_hash": "!",
        }
        for n in (1, 2)
    ],
    "menu_items": [
        {
            "restaurant_id": SeedReference("restaurants", n),
            "name": f"House Dish {dish}",
            "price": price,
        }
        for n, prices in _PRICES.items()
        for dish, price in enumerate(prices, 1)
    ],
    "food_orders": [
        {"customer_id": SeedReference("customers", 1), "status": "completed"},
        {"customer_id": SeedReference("customers", 2)},
    ],
    "order_lines": [
        {
            "order_id": SeedReference("food_orders", n),
            "item_id": SeedReference("menu_items", item),
            "quantity": quantity,
        }
        for n, item, quantity in _LINES
    ],
    "payments": [
        {
            "order_id": SeedReference("food_orders", n),
            "payment_method": method,
            "payment_status": status,
            "amount": SeedReference("food_orders", n, "total_amount"),
        }
        for n, method, status in [(1, "JazzCash", "completed"), (2, "Cash", "pending")]
    ],
}


def seed_starter_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the default seed data to the six tables, and list all their rows.

    Each result row has its table name, key, `seeded` flag, parent key and amount.
    """
    tables = seed(open_output(spark, data_dir, out_dir))
    return union_all(
        _build_table_listing(tables, table) for table in STORED_TABLES.values()
    )


def seed(warehouse: Warehouse, rows: LiteralRows = STARTER_ROWS) -> Tables:
    """Insert literal rows into the stored tables, parents first, in one commit.

    The rows are validated like any other insert, and rejected rows are logged with their reason
    in `<table>_seed_outcomes`. All totals are refreshed before payments are inserted. Both views
    are published first and reflect the commit. Seeding the same rows is idempotent.
    """
    if unknown_tables := rows.keys() - STORED_TABLES.keys():
        raise ValueError(f"no such tables: {sorted(unknown_tables)}")
    # Derive deterministic request IDs from the rows so that a rerun can be detected.
    first_id = zlib.crc32(repr(rows).encode()) << 24

    def build_change(tables: Tables) -> Change:
        outcome_dfs = [
            tables[_outcome_table_name(name)]
            for name in rows
            if _outcome_table_name(name) in tables
        ]
        if any(
            not df.filter(F.col("request_id") == first_id).isEmpty()
            for df in outcome_dfs
        ):
            return Change()
        steps = (
            partial(_insert_seed_rows, table, rows, first_id)
            for table in STORED_TABLES.values()
        )
        return Change(follow_ups=tuple(steps))

    for name, view in VIEWS.items():
        warehouse.publish_view(name, view)
    return warehouse.update(build_change)


def _outcome_table_name(table_name: str) -> str:
    return f"{table_name}_seed_outcomes"


def _insert_seed_rows(
    table: Table, rows: LiteralRows, first_id: int, tables: Tables
) -> Change:
    table_rows = rows.get(table.name, [])
    referenced_tables = {
        value.table
        for row in table_rows
        for value in row.values()
        if isinstance(value, SeedReference)
    }
    inserted_rows = {
        name: _get_inserted_rows(tables, name, first_id, len(rows[name]))
        for name in referenced_tables
    }
    numbered_rows = enumerate(table_rows, tables.last_key(table.name) + 1)

    def resolve_value(value: object, sequence_number: int) -> object:
        if isinstance(value, UniqueTemplate):
            return value.template.format(sequence_number)
        if not isinstance(value, SeedReference):
            return value
        row = inserted_rows[value.table].get(value.nth)
        return row and row[value.column or STORED_TABLES[value.table].key]

    resolved_rows = [
        {name: resolve_value(value, n) for name, value in row.items()}
        for n, row in numbered_rows
    ]
    insert_requests = load_values(
        tables[table.name].sparkSession, resolved_rows, table, first_id=first_id
    )
    return insert_conformed(
        tables, insert_requests, table, _outcome_table_name(table.name)
    )


def _get_inserted_rows(
    tables: Tables, table_name: str, first_id: int, row_count: int
) -> dict:
    """Collect the accepted seed rows as stored, keyed by 1-based position in the seed data."""
    key_col = STORED_TABLES[table_name].key
    seed_position = F.col("request_id") - first_id + 1
    accepted_outcomes = accepted(tables[_outcome_table_name(table_name)]).filter(
        seed_position.between(1, row_count)
    )
    inserted_rows = tables[table_name].join(
        accepted_outcomes.select(key_col, seed_position.alias("nth")), key_col
    )
    return {row.nth: row for row in inserted_rows.collect()}


def _build_table_listing(tables: Tables, table: Table) -> DataFrame:
    seeded_keys = accepted(tables[_outcome_table_name(table.name)]).select(
        table.key, "request_id"
    )
    foreign_key_cols = (F.col(field.name) for field in table.foreign_keys)
    amount_cols = (F.col(field.name) for field in table.fields if field.type == MONEY)
    joined = tables[table.name].join(seeded_keys, table.key, "left")
    return joined.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_key"),
        F.col("request_id").isNotNull().alias("seeded"),
        next(foreign_key_cols, F.lit(None).cast(ID)).alias("parent_key"),
        next(amount_cols, F.lit(None).cast(MONEY)).alias("amount"),
    )
