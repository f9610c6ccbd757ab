"""Order tracking: summaries, status updates and transitions, open-order queues and receipts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.functions.text import text_in, text_key
from plateflow.functions.times import timestamp_literal, seconds_between
from plateflow.operators import views
from plateflow.operators.joins import lookup_join
from plateflow.operators.requests import accepted, deduplicate_requests
from plateflow.operators.running import position, previous, with_running_aggregates
from plateflow.plans.intake import ORDER_STATUS_UPDATES, process_feed
from plateflow.schema import DEFAULT_AS_OF, ORDER_STATUSES
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import Warehouse, open_output, read_tables
from plateflow.tables import Change

RECEIPTS = "order_receipts"

_OPEN_STATUSES = ("pending", "confirmed")


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order with its customer, stored total, payment and line count.

    Includes cancelled, unpaid and empty orders. `item_count` counts lines, not units. The result
    is published as the view `order_summary`, which reflects later commits to the same warehouse.
    """
    return Warehouse(spark, data_dir).publish_view("order_summary", views.order_summary)


def update_order_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge status updates into the orders. The valid request with the highest ID takes precedence.

    Returns every order's status before and after the run, and its number of valid updates.
    """
    run = process_feed(spark, data_dir, out_dir, ORDER_STATUS_UPDATES)
    update_counts = accepted(run.outcomes).groupBy("order_id").count()
    orders = run.after["food_orders"].join(update_counts, "order_id", "left")
    return orders.join(
        run.found_by_first("order_id", "old_status"), "order_id", "left"
    ).select(
        "order_id",
        F.coalesce("old_status", "status").alias("old_status"),
        F.col("status").alias("new_status"),
        coalesce_zero("count").alias("updates_applied"),
    )


def track_open_orders(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return each restaurant's queue of pending and confirmed orders, ranked oldest first.

    An order that spans restaurants is in each of their queues. Null order dates rank last.
    """
    tables = read_tables(spark, data_dir)
    open_orders = tables["food_orders"].filter(text_in("status", _OPEN_STATUSES))
    restaurant_orders = views.restaurant_orders(tables, open_orders).select(
        "restaurant_id",
        "order_id",
        text_key("status").alias("status"),
        "line_count",
        "order_date",
        F.col("order_date").isNull().alias("undated"),
    )
    sort_cols = ["undated", "order_date", "order_id"]
    ranked_orders = with_running_aggregates(
        stage(restaurant_orders),
        ["restaurant_id"],
        sort_cols,
        queue_position=position(),
    )
    waiting_minutes = F.floor(
        seconds_between(F.col("order_date"), timestamp_literal(as_of)) / 60
    )
    return ranked_orders.select(
        "restaurant_id",
        "order_id",
        "status",
        "line_count",
        waiting_minutes.cast("long").alias("waiting_minutes"),
        "queue_position",
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and average duration of each order status transition.

    Updates are ordered by `requested_at`. An order's first transition starts from its stored
    status and has no duration.
    """
    tables = read_tables(spark, data_dir)
    requests = tables["admin_requests"].filter(ORDER_STATUS_UPDATES.selects())
    valid_requests = requests.filter(
        F.col("requested_at").isNotNull() & text_in("status", ORDER_STATUSES)
    )
    updates = deduplicate_requests(valid_requests).select(
        "order_id", "requested_at", "request_id", text_key("status").alias("to_status")
    )
    stored_statuses = tables["food_orders"].select(
        "order_id", text_key("status").alias("stored_status")
    )
    transitions = with_running_aggregates(
        stage(lookup_join(updates, stored_statuses, "order_id")),
        ["order_id"],
        ["requested_at", "request_id"],
        before=previous(F.struct("to_status", "requested_at")),
    )
    from_status = F.coalesce("before.to_status", "stored_status").alias("from_status")
    duration_seconds = seconds_between(
        F.col("before.requested_at"), F.col("requested_at")
    )
    return transitions.groupBy(from_status, "to_status").agg(
        F.count("*").alias("move_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg(duration_seconds.cast("double")).alias("mean_seconds"),
    )


def order_receipts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each order as one nested record with a sorted array of its stored lines.

    `restaurant_count` identifies orders that span restaurants. A record holds a whole order, so
    this is the only job that requires an entire order to fit in a single row.
    """
    tables = read_tables(spark, data_dir)
    items = tables["menu_items"].withColumnRenamed("name", "item_name")
    line_struct = F.struct(
        "order_detail_id",
        "item_id",
        "item_name",
        "restaurant_id",
        "quantity",
        "subtotal",
    )
    lines_by_order = (
        lookup_join(tables["order_lines"], items, "item_id", "left")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(line_struct)).alias("lines"))
    )
    lines = F.coalesce("lines", F.array())
    restaurant_ids = F.array_compact(F.array_distinct(lines["restaurant_id"]))
    receipts = tables["food_orders"].join(lines_by_order, "order_id", "left")
    receipts = receipts.select(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        F.size(restaurant_ids).cast("long").alias("restaurant_count"),
        lines.alias("lines"),
    )
    warehouse = open_output(spark, data_dir, out_dir)
    return warehouse.commit(Change(replaced={RECEIPTS: receipts}))[RECEIPTS]
