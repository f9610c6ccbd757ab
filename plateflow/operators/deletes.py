"""Delete rows while enforcing the declared foreign keys.

Deletes cascade from a restaurant to its menu items and from an order to its lines. Any other
dependent row blocks the delete, including one that references a row in the cascade, so a delete
never leaves orphans.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.operators.joins import (
    lookup_join,
    semi_join,
    filter_by_request_keys,
    union_all,
)
from plateflow.operators.pricing import mark_totals_unaffected, with_totals
from plateflow.operators.requests import deduplicate_requests, filter_by_action
from plateflow.schema import (
    CUSTOMERS,
    FOOD_ORDERS,
    MENU_ITEMS,
    RESTAURANTS,
    STORED_TABLES,
    Table,
    get_child_tables,
)
from plateflow.sources.scratch import stage
from plateflow.tables import REMOVED, Change, Merge, Tables

DELETE_REPLAY_OUTCOMES = "delete_replay_outcomes"

DELETE_ACTIONS = {
    FOOD_ORDERS: "delete_order",
    CUSTOMERS: "delete_customer",
    MENU_ITEMS: "delete_item",
    RESTAURANTS: "delete_restaurant",
}

_COUNT_COLUMNS = ("blocking_rows", "rows_along")

# Sentinel request ID for rows that no request deletes.
NEVER_DELETED = 2**63 - 1


def delete_outcomes_table_name(table: Table) -> str:
    """Return the name of the outcomes table for deletes from `table`."""
    return f"{table.name}_delete_outcomes"


def delete_rows(tables: Tables, requests: DataFrame, table: Table) -> Change:
    """Delete the requested rows from `table`, validating each key against the stored tables.

    Each request is logged with its key's `outcome` (not_found, blocked or deleted), the number of
    `blocking_rows` and the number of rows deleted by cascade (`rows_along`).
    """
    requests = requests.select("request_id", table.key)
    requested_rows = filter_by_request_keys(tables[table.name], requests, table.key)
    dependent_counts = stage(_count_dependents(tables, table, requested_rows))
    is_blocked = F.col("blocking_rows") > 0
    outcomes = lookup_join(
        deduplicate_requests(requests), dependent_counts, table.key, "left"
    ).select(
        "request_id",
        table.key,
        _delete_outcome(F.col("blocking_rows").isNull(), is_blocked).alias("outcome"),
        coalesce_zero("blocking_rows").alias("blocking_rows"),
        coalesce_zero(F.when(~is_blocked, F.col("rows_along"))).alias("rows_along"),
    )
    delete_change = remove(tables, {table: dependent_counts.filter(~is_blocked)})
    return (
        Change(appended={delete_outcomes_table_name(table): outcomes}) | delete_change
    )


def replay_deletes(tables: Tables, requests: DataFrame) -> Change:
    """Apply all four delete actions as if sequentially, so one delete can unblock a later one."""
    outcomes, keys_to_delete = resolve_deletes_in_order(tables, requests)
    return Change(appended={DELETE_REPLAY_OUTCOMES: outcomes}) | remove(
        tables, keys_to_delete
    )


def resolve_deletes_in_order(
    tables: Tables, requests: DataFrame
) -> tuple[DataFrame, dict[Table, DataFrame]]:
    """Return the outcome of each request and the keys to delete from each table.

    Deletes can only remove blocking rows, never add them. A row is therefore deleted by its first
    request after its last blocking row is deleted. That request is found by aggregation,
    processing child tables before their parents.
    """
    key = F.coalesce(
        *[
            F.when(F.col("action") == action, F.col(t.key))
            for t, action in DELETE_ACTIONS.items()
        ]
    )
    requests = stage(
        deduplicate_requests(
            requests.select("request_id", "action", key.alias("row_key"))
        )
    )
    effective_deletes = stage(_resolve_effective_deletes(tables, requests))

    request_id = F.col("request_id")
    deleted_by = F.col("gone_by")
    outcomes = lookup_join(
        requests, effective_deletes, ["action", "row_key"], "left"
    ).select(
        "request_id",
        "action",
        "row_key",
        _delete_outcome(
            deleted_by.isNull() | (deleted_by < request_id), request_id < deleted_by
        ).alias("outcome"),
        F.when(request_id == deleted_by, 1 + coalesce_zero("rows_along"))
        .otherwise(0)
        .alias("rows_removed"),
    )
    deleted_rows = effective_deletes.filter(deleted_by != NEVER_DELETED)
    keys_to_delete = {
        table: filter_by_action(deleted_rows, action).select(
            F.col("row_key").alias(table.key)
        )
        for table, action in DELETE_ACTIONS.items()
    }
    return outcomes, keys_to_delete


def _delete_outcome(is_missing: Column, is_blocked: Column) -> Column:
    return (
        F.when(is_missing, "not_found").when(is_blocked, "blocked").otherwise("deleted")
    )


def _count_dependents(tables: Tables, table: Table, df: DataFrame) -> DataFrame:
    """Count the blocking and cascading dependents of each `table` row in `df`."""
    partial_counts = [
        df.select(table.key, *[F.lit(0).alias(name) for name in _COUNT_COLUMNS])
    ]
    for child, foreign_key in get_child_tables(table):
        count_column = "rows_along" if foreign_key.cascade else "blocking_rows"
        counts = (
            tables[child.name].groupBy(table.key).agg(F.count("*").alias(count_column))
        )
        partial_counts.append(counts.join(df, table.key, "left_semi"))
        if foreign_key.cascade and get_child_tables(child):
            cascaded = semi_join(tables[child.name], df, table.key)
            indirect_counts = cascaded.join(
                _count_dependents(tables, child, cascaded), child.key
            )
            partial_counts.append(indirect_counts.select(table.key, "blocking_rows"))
    return (
        union_all(partial_counts)
        .groupBy(table.key)
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )


def _resolve_effective_deletes(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the deleting request ID and cascade count for each requested row that exists."""

    def resolve_deletes(table: Table, blocking_rows: DataFrame) -> DataFrame:
        unblocked_after = blocking_rows.groupBy(table.key).agg(
            F.max("gone_by").alias("free_after")
        )
        stored = (
            tables[table.name]
            .select(table.key)
            .join(unblocked_after, table.key, "left")
        )
        table_requests = filter_by_action(
            requests, DELETE_ACTIONS[table]
        ).withColumnRenamed("row_key", table.key)
        is_blocked = F.col("request_id") <= F.col("free_after")
        first_unblocked_id = F.min(
            F.when(is_blocked, NEVER_DELETED).otherwise(F.col("request_id"))
        )
        requests_by_key = lookup_join(table_requests, stored, table.key).groupBy(
            table.key
        )
        return requests_by_key.agg(first_unblocked_id.alias("gone_by"))

    def join_deletes(df: DataFrame, deletes: DataFrame, key: str) -> DataFrame:
        joined = lookup_join(df, deletes, key, "left")
        return joined.withColumn("gone_by", F.coalesce("gone_by", F.lit(NEVER_DELETED)))

    def with_cascade_count(
        parents: DataFrame, children: DataFrame, key: str
    ) -> DataFrame:
        return parents.join(
            children.groupBy(key).agg(F.count("*").alias("rows_along")), key, "left"
        )

    orders = stage(
        resolve_deletes(
            FOOD_ORDERS, tables["payments"].withColumn("gone_by", F.lit(NEVER_DELETED))
        )
    )
    customers = resolve_deletes(
        CUSTOMERS, join_deletes(tables["food_orders"], orders, "order_id")
    )
    lines = join_deletes(tables["order_lines"], orders, "order_id")
    if filter_by_action(
        requests, DELETE_ACTIONS[MENU_ITEMS], DELETE_ACTIONS[RESTAURANTS]
    ).isEmpty():
        # Skip the scan: order lines only block item and restaurant deletes.
        lines = lines.limit(0)
    last_line_deletes = stage(
        lines.groupBy("item_id").agg(F.max("gone_by").alias("gone_by"))
    )
    menu = tables["menu_items"].select("item_id", "restaurant_id")
    restaurants = stage(
        resolve_deletes(RESTAURANTS, menu.join(last_line_deletes, "item_id"))
    )

    # An item is deleted directly or by cascade from its restaurant, whichever comes first.
    direct_deletes = resolve_deletes(MENU_ITEMS, last_line_deletes).withColumnRenamed(
        "gone_by", "own_turn"
    )
    items = join_deletes(
        menu.join(direct_deletes, "item_id", "left"), restaurants, "restaurant_id"
    )
    cascaded_items = items.filter(
        F.col("gone_by") < F.coalesce("own_turn", F.lit(NEVER_DELETED))
    )
    requested_items = items.filter(F.col("own_turn").isNotNull())
    cascaded_lines = semi_join(tables["order_lines"], orders, "order_id")
    deletes_by_table = {
        FOOD_ORDERS: with_cascade_count(orders, cascaded_lines, "order_id"),
        CUSTOMERS: customers,
        MENU_ITEMS: requested_items.select(
            "item_id", F.least("own_turn", "gone_by").alias("gone_by")
        ),
        RESTAURANTS: with_cascade_count(restaurants, cascaded_items, "restaurant_id"),
    }
    return union_all(
        df.withColumnRenamed(t.key, "row_key").withColumn(
            "action", F.lit(DELETE_ACTIONS[t])
        )
        for t, df in deletes_by_table.items()
    )


def remove(tables: Tables, keys_to_delete: Mapping[Table, DataFrame]) -> Change:
    """Delete the given keys with cascades. Deleting any order line reprices all remaining orders."""
    deleted_keys: dict[str, DataFrame] = {}
    for table in STORED_TABLES.values():
        cascaded = [
            semi_join(tables[table.name], deleted_keys[field.parent.table], field.name)
            for field in table.foreign_keys
            if field.parent.cascade and field.parent.table in deleted_keys
        ]
        requested = [keys_to_delete[table]] if table in keys_to_delete else []
        if cascaded or requested:
            keys = union_all(df.select(table.key) for df in cascaded + requested)
            deleted_keys[table.name] = stage(keys.distinct()) if cascaded else keys

    change = Change(
        merged={
            name: _build_delete_merge(STORED_TABLES[name], keys)
            for name, keys in deleted_keys.items()
        },
        last_keys={name: tables.last_key(name) for name in deleted_keys},
    )
    if "order_lines" in deleted_keys and not deleted_keys["order_lines"].isEmpty():
        return with_totals(tables, change, touched_orders=None)
    return change | mark_totals_unaffected(tables)


def _build_delete_merge(table: Table, keys: DataFrame) -> Merge:
    null_columns = {field.name: F.lit(None).cast(field.type) for field in table.fields}
    return Merge(keys.withColumns({**null_columns, REMOVED: F.lit(True)}), [table.key])
