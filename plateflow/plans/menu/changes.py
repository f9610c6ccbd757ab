"""Back-office menu changes and their impact on orders and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import line_amount
from plateflow.operators.as_of import with_latest_event
from plateflow.operators.baskets import explode_basket_pairs
from plateflow.operators.joins import lookup_join, union_all
from plateflow.operators.requests import deduplicate_requests, filter_by_action
from plateflow.operators.running import OrderedGroups, following, previous, total
from plateflow.operators.views import get_first_payments
from plateflow.plans.intake import process_feed, menu_changes
from plateflow.schema import EXACT_SUM, MENU_ITEMS
from plateflow.sources.scratch import scratch_scope, stage
from plateflow.sources.warehouse import open_output, read_tables
from plateflow.tables import Change, Tables

PRICE_HISTORY = "menu_price_history"


def upsert_menu_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert saved items into the menu, keeping the latest valid version of each.

    Returns the resulting menu, each item marked `inserted`, `updated` or `unchanged` by the feed.
    """
    run = process_feed(spark, data_dir, out_dir, menu_changes("save_item"))
    item = F.struct(*(field.name for field in MENU_ITEMS.fields))
    original_items = run.found_by_first("item_id", "stored").withColumn(
        "saved", F.lit(True)
    )
    change_type = (
        F.when(F.col("saved").isNull() | (F.col("stored") == item), "unchanged")
        .when(F.col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    merged = run.after["menu_items"].join(original_items, "item_id", "left")
    return merged.select(*MENU_ITEMS.columns, change_type.alias("change"))


def reprice_after_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply menu price changes and return the orders whose totals will change when recomputed.

    Stored subtotals and totals are not modified. Both totals are exact sums over the lines with
    a known item. `payment_amount` is the amount already charged for the order.
    """
    run = process_feed(spark, data_dir, out_dir, menu_changes("set_price"))
    items = run.after["menu_items"].join(
        run.found_by_first("item_id", "stored"), "item_id", "left"
    )
    old_price = F.coalesce("stored.price", "price").alias("old_price")
    prices = items.select("item_id", "price", old_price)
    affected_orders = (
        lookup_join(run.after["order_lines"], prices, "item_id")
        .groupBy("order_id")
        .agg(
            F.sum(line_amount("old_price")).alias("total_before"),
            F.sum(line_amount()).alias("total_after"),
        )
        .withColumn("difference", F.col("total_after") - F.col("total_before"))
        .filter(F.col("difference") != 0)
        .join(run.after["food_orders"], "order_id", "left_semi")
    )
    sums = [
        F.col(name).cast(EXACT_SUM)
        for name in ("total_before", "total_after", "difference")
    ]
    with_payments = affected_orders.join(
        get_first_payments(run.after["payments"], "amount"), "order_id", "left"
    )
    return with_payments.select(
        "order_id", *sums, F.col("amount").alias("payment_amount")
    )


def menu_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write each item's price history as validity intervals (SCD Type 2).

    Version 1 is the stored price. Changes take effect at their event time, even if they arrive
    late, and a change that repeats the current price does not start a new interval.
    """
    warehouse = open_output(spark, data_dir, out_dir)
    with scratch_scope():
        history = _build_price_intervals(read_tables(spark, data_dir))
        return warehouse.commit(Change(replaced={PRICE_HISTORY: history}))[
            PRICE_HISTORY
        ]


def price_baskets_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's total at the prices as of its request time and at the stored prices.

    Pairs with an invalid token, an unknown item or a quantity below 1 are excluded from both sums.
    """
    tables = read_tables(spark, data_dir)
    baskets = deduplicate_requests(
        tables["basket_requests"].filter(F.col("requested_at").isNotNull())
    )
    pairs = explode_basket_pairs(baskets, blank_is_zero=False).filter(
        F.col("quantity") > 0
    )
    pairs = lookup_join(pairs, tables["menu_items"], "item_id").select(
        "request_id", "requested_at", "item_id", "quantity", "price"
    )
    priced = with_latest_event(pairs, _get_price_changes(tables), "item_id", "change")
    priced = priced.withColumn("price_then", F.coalesce("change.price", "price"))
    return priced.groupBy("request_id").agg(
        F.count("*").alias("line_count"),
        F.sum(line_amount("price_then")).cast(EXACT_SUM).alias("total_as_of"),
        F.sum(line_amount()).cast(EXACT_SUM).alias("total_stored"),
    )


def _get_price_changes(tables: Tables) -> DataFrame:
    """Return price changes deduplicated by item and timestamp, keeping the highest request id."""
    changes = filter_by_action(tables["admin_requests"], "set_price")
    return (
        changes.dropna(subset=["item_id", "requested_at", "price"])
        .groupBy("item_id", "requested_at")
        .agg(
            F.max("request_id").alias("request_id"),
            F.max_by("price", "request_id").alias("price"),
        )
    )


def _build_price_intervals(tables: Tables) -> DataFrame:
    stored_prices = tables["menu_items"].select("item_id", "price")
    changes = lookup_join(
        _get_price_changes(tables), stored_prices, "item_id", "left_semi"
    )
    # A stored price has a null timestamp, so it sorts before all changes to its item.
    timeline = stage(union_all([stored_prices, changes]))
    price_changed = ~F.col("price").eqNullSafe(F.col("price_before"))
    intervals = (
        OrderedGroups.of(timeline, ["item_id"], ["requested_at"])
        .scan(price_before=previous(F.col("price")))
        .scan(
            version=total(price_changed.cast("int")),
            valid_to=following(F.when(price_changed, F.col("requested_at"))),
        )
    )
    return intervals.rows.filter(price_changed).select(
        "item_id",
        F.col("version").cast("int"),
        "price",
        F.col("requested_at").alias("valid_from"),
        "valid_to",
    )
