"""Line subtotals and order totals.

Any change to order lines reprices every line at the current menu price and recomputes every order
total, including historical and completed orders. A price change alone does not trigger repricing,
and a payment always keeps the amount it was recorded with.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.money import (
    to_money,
    line_amount,
    coalesce_zero,
    overflows_money_type,
)
from plateflow.operators.joins import (
    hint_hash_join_if_large,
    filter_by_request_keys,
    union_all,
)
from plateflow.sources.scratch import stage
from plateflow.tables import Change, Merge, Tables

# Subtotals and totals stay consistent with the menu until one of these tables changes.
TOTALS = "totals"
TOTALS_DEPENDENCIES = {TOTALS: ["menu_items", "food_orders", "order_lines"]}

_recompute_deferred = ContextVar("recompute_follows", default=False)


def with_prices(df: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Add the current `price` of each row's item, null if the item is not on the menu."""
    return df.join(menu_items.select("item_id", "price"), "item_id", "left")


def price_lines(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Set `subtotal` to quantity times current price, adding the flags `changed` and `overflow`.

    A subtotal that overflows becomes null. A line with an unknown item keeps its existing subtotal.
    """
    old_subtotal = F.col("subtotal")
    subtotal = F.when(F.col("price").isNull(), old_subtotal).otherwise(
        to_money(line_amount())
    )
    return with_prices(lines, menu_items).withColumns(
        {
            "subtotal": subtotal,
            "changed": ~subtotal.eqNullSafe(old_subtotal),
            "overflow": overflows_money_type(line_amount()),
        }
    )


def compute_order_totals(
    orders: DataFrame, priced_lines: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Set `total_amount` from the lines, adding `old_total` and any `extra_aggs` over the lines.

    An order without lines totals 0.00. The total is null if it or any of its lines overflows.
    """
    line_sums = priced_lines.groupBy("order_id").agg(
        F.sum("subtotal").alias("line_sum"),
        F.bool_or("overflow").alias("overflow"),
        *extra_aggs,
    )
    total = F.when(
        ~F.col("overflow").eqNullSafe(True), to_money(coalesce_zero("line_sum"))
    )
    total_columns = {"old_total": F.col("total_amount"), "total_amount": total}
    return (
        orders.join(line_sums, "order_id", "left")
        .withColumns(total_columns)
        .drop("line_sum", "overflow")
    )


def recompute_totals(tables: Tables) -> Change:
    """Reprice all lines, then recompute all order totals from the written lines.

    Lines are joined to the menu only once. Each order is annotated with its `old_total` and
    `lines_changed`.
    """

    def recompute_all_orders(written: Tables) -> Change:
        lines_changed = F.count_if("changed").alias("lines_changed")
        orders = compute_order_totals(
            tables["food_orders"], written.with_notes("order_lines"), lines_changed
        )
        order_notes = {"food_orders": ["old_total", "lines_changed"]}
        return Change(
            replaced={"food_orders": orders},
            refreshed=TOTALS_DEPENDENCIES,
            notes=order_notes,
        )

    repriced = price_lines(
        tables["order_lines"], hint_hash_join_if_large(tables["menu_items"])
    )
    line_notes = {"order_lines": ["changed", "overflow"]}
    return Change(replaced={"order_lines": repriced}, notes=line_notes).then(
        recompute_all_orders
    )


def mark_totals_unaffected(tables: Tables) -> Change:
    """Declare that a change to orders or the menu does not invalidate any totals."""
    return Change(refreshed=TOTALS_DEPENDENCIES if TOTALS in tables.fresh else {})


@contextmanager
def recompute_postponed() -> Iterator[None]:
    """Defer `recompute_totals` across a series of changes; the caller applies it once afterwards.

    Within the block, stale totals stay marked as stale and fresh totals are still maintained
    incrementally.
    """
    token = _recompute_deferred.set(True)
    try:
        yield
    finally:
        _recompute_deferred.reset(token)


def with_totals(
    tables: Tables, change: Change, touched_orders: DataFrame | None
) -> Change:
    """Add order total updates to a change that writes priced lines or deletes lines.

    If the totals are still fresh, only `touched_orders` can differ, so only those orders are
    written. This keeps streaming micro-batches small.
    """
    if TOTALS not in tables.fresh:
        if _recompute_deferred.get():
            return change
        return change.without("order_lines", "food_orders") | recompute_totals(
            tables.after(change)
        )
    if touched_orders is None:
        return change | mark_totals_unaffected(tables)

    def recompute_touched_orders(written: Tables) -> Change:
        order_ids = stage(touched_orders.select("order_id").distinct())
        lines = stage(
            filter_by_request_keys(written["order_lines"], order_ids, "order_id")
        )
        orders = filter_by_request_keys(written["food_orders"], order_ids, "order_id")
        orders = compute_order_totals(
            orders, _flag_overflow(lines, written["menu_items"])
        )
        changed_orders = orders.filter(
            ~F.col("total_amount").eqNullSafe(F.col("old_total"))
        )
        return Change(
            merged={"food_orders": Merge(changed_orders, ["order_id"])},
            refreshed=TOTALS_DEPENDENCIES,
        )

    return change.then(recompute_touched_orders)


def _flag_overflow(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Return the already priced lines plus a marker row for each line that overflowed.

    A known item only has a null subtotal after an overflow, so only the few lines with null
    subtotals are joined to the menu.
    """
    null_subtotals = lines.filter(F.col("subtotal").isNull())
    overflowed = null_subtotals.join(
        filter_by_request_keys(menu_items, null_subtotals, "item_id"), "item_id"
    )
    return union_all(
        [lines, overflowed.select("order_id", F.lit(True).alias("overflow"))]
    )
