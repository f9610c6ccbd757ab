"""Maintain the two materialized views from the stream of admin requests.

Each micro-batch updates the base tables and the view in one commit. The view is fully rebuilt only
if it is missing or another job has modified a source table; otherwise changed rows are upserted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators import views
from plateflow.operators.joins import filter_by_request_keys, union_all
from plateflow.plans import intake
from plateflow.sources.feeds import stream_feed
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import open_output
from plateflow.streaming.runner import run_stream
from plateflow.tables import Change, Merge, Tables

# View name -> (key column, source tables).
_VIEW_SOURCES = {
    "full_menu": ("item_id", ["menu_items", "restaurants"]),
    "order_summary": (
        "order_id",
        ["food_orders", "order_lines", "payments", "customers"],
    ),
}


def stream_full_menu(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the `full_menu` view as items are saved and prices change."""
    kinds = [intake.menu_changes("save_item", "set_price")]
    return _maintain_view(
        spark, data_dir, out_dir, "full_menu", kinds, files_per_batch, every
    )


def stream_order_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the `order_summary` tracking view as order and payment statuses change."""
    kinds = [intake.ORDER_STATUS_UPDATES, intake.SETTLEMENTS]
    return _maintain_view(
        spark, data_dir, out_dir, "order_summary", kinds, files_per_batch, every
    )


def _maintain_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    view: str,
    kinds: list[intake.RequestKind],
    files_per_batch: int | None,
    every: str | None,
) -> DataFrame:
    def build_change(tables: Tables, batch_df: DataFrame) -> Change:
        change = intake.combined_change(tables, kinds, {"admin_requests": batch_df})
        if view not in tables.fresh:
            return change.then(partial(_rebuild_view, view))
        return (
            change.then(partial(_refresh_view_incrementally, view, change))
            if change.merged
            else change
        )

    stream_df = stream_feed(spark, data_dir, "admin_requests", files_per_batch)
    return run_stream(
        open_output(spark, data_dir, out_dir), view, stream_df, build_change, every
    )[view]


def _rebuild_view(view: str, tables: Tables) -> Change:
    _, sources = _VIEW_SOURCES[view]
    return Change(replaced={view: views.VIEWS[view](tables)}, refreshed={view: sources})


def _refresh_view_incrementally(view: str, change: Change, tables: Tables) -> Change:
    """Recompute `view` only for the keys that `change` merged into its source tables."""
    key, sources = _VIEW_SOURCES[view]
    changed = union_all(merge.rows.select(key) for merge in change.merged.values())
    changed = stage(changed.distinct())
    updates_df = (
        _recompute_menu_rows if view == "full_menu" else _recompute_summary_rows
    )(tables, changed)
    return Change(merged={view: Merge(updates_df, [key])}, refreshed={view: sources})


def _recompute_menu_rows(tables: Tables, changed: DataFrame) -> DataFrame:
    items = stage(filter_by_request_keys(tables["menu_items"], changed, "item_id"))
    restaurants = filter_by_request_keys(tables["restaurants"], items, "restaurant_id")
    return views.full_menu(Tables.of(menu_items=items, restaurants=restaurants))


def _recompute_summary_rows(tables: Tables, changed: DataFrame) -> DataFrame:
    """Return the summary rows for the changed orders with their statuses updated.

    Only statuses change here, so the other columns are read from the existing view rather than
    recomputed from order lines and customers.
    """
    summary, orders, payments = (
        filter_by_request_keys(tables[name], changed, "order_id")
        for name in ("order_summary", "food_orders", "payments")
    )
    return (
        summary.drop("status", "payment_status")
        .join(orders.select("order_id", "status"), "order_id")
        .join(views.get_first_payments(payments, "payment_status"), "order_id", "left")
    )
