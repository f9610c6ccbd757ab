"""Apply a mixed batch of back-office requests as if they were processed sequentially.

Order matters across request types: a deleted item can be saved again, a price or status update
after a delete matches no row, and saving an item that has order lines to a restaurant blocks
deletion of that restaurant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.rules import first_failure_reason
from plateflow.operators import deletes, menu, statuses
from plateflow.operators.deletes import DELETE_ACTIONS, NEVER_DELETED
from plateflow.operators.joins import lookup_join, filter_by_request_keys, union_all
from plateflow.operators.requests import (
    accepted,
    is_accepted,
    deduplicate_requests,
    apply_rejection_rules,
    filter_by_action,
)
from plateflow.operators.running import (
    following,
    previous,
    with_running_aggregates,
    total,
)
from plateflow.schema import MENU_ITEMS, RESTAURANTS
from plateflow.sources.scratch import stage
from plateflow.tables import REMOVED, Change, Merge, Tables

BACK_OFFICE_OUTCOMES = "back_office_outcomes"
ACTIONS = ("save_item", "set_price", "set_order_status", "set_payment_status")
ACTIONS += tuple(DELETE_ACTIONS.values())


def apply_in_order(tables: Tables, requests: DataFrame) -> Change:
    """Apply item saves, price and status updates, and deletes in request order.

    Logs an `outcome` for each request.
    """
    requests = stage(deduplicate_requests(requests))
    delete_outcomes_df, rows_to_delete = deletes.resolve_deletes_in_order(
        tables, filter_by_action(requests, "delete_order", "delete_customer")
    )
    deleted_orders_df = filter_by_action(delete_outcomes_df, "delete_order").filter(
        F.col("outcome") == "deleted"
    )
    deleted_orders_df = stage(
        deleted_orders_df.select("row_key", "request_id").toDF("order_id", "gone_by")
    )
    order_change = statuses.update_order_statuses(
        tables, filter_by_action(requests, "set_order_status"), deleted_orders_df
    )
    payment_change = statuses.settle_payments(
        tables, filter_by_action(requests, "set_payment_status")
    )
    item_events_df, restaurant_deletes_df = _build_menu_timeline(
        tables, requests, deleted_orders_df
    )

    status_logs = {**order_change.appended, **payment_change.appended}
    validated_df = union_all(
        [
            *status_logs.values(),
            item_events_df.filter(F.col("request_id").isNotNull()),
            restaurant_deletes_df,
        ]
    )
    success_outcome = F.when(
        F.col("action").startswith("delete_"), "deleted"
    ).otherwise("accepted")
    outcomes_df = validated_df.select(
        "request_id", F.coalesce("reason", success_outcome).alias("outcome")
    )
    outcomes_df = outcomes_df.unionByName(
        delete_outcomes_df.select("request_id", "outcome")
    )
    menu_change = Change(
        appended={BACK_OFFICE_OUTCOMES: outcomes_df},
        merged={
            "menu_items": Merge(_get_final_item_state(item_events_df), ["item_id"])
        },
        last_keys={"menu_items": _last_item_id(tables, item_events_df)},
    )
    rows_to_delete[RESTAURANTS] = accepted(restaurant_deletes_df)
    change = (
        (order_change | payment_change)
        .without(*status_logs)
        .then(lambda _: menu_change)
    )
    return change.then(
        lambda updated_tables: deletes.remove(updated_tables, rows_to_delete)
    )


def _build_menu_timeline(
    tables: Tables, requests: DataFrame, deleted_orders_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the validated events for the affected items and the validated restaurant deletes.

    A restaurant delete depends on the items saved to the restaurant, and a save depends on whether
    its restaurant was deleted. Both depend only on earlier requests, so alternating between them
    converges to a unique fixed point.
    """
    restaurant_deletes_df = filter_by_action(requests, "delete_restaurant")
    edits_df = menu.validate_requests(
        tables, filter_by_action(requests, "save_item", "set_price")
    )
    item_requests_df = union_all(
        [edits_df, filter_by_action(requests, "delete_item").drop("restaurant_id")]
    )
    requested_items_df = filter_by_request_keys(
        tables["menu_items"], item_requests_df, "item_id"
    )
    cascade_items_df = filter_by_request_keys(
        tables["menu_items"], restaurant_deletes_df, "restaurant_id"
    )
    # Treat existing items as save events that precede the first request.
    initial_saves_df = (
        requested_items_df.union(cascade_items_df)
        .distinct()
        .withColumn("action", F.lit("save_item"))
    )
    events_df = stage(
        union_all([item_requests_df.select(*edits_df.columns), initial_saves_df])
    )
    lines_df = _with_parent_delete_request(
        filter_by_request_keys(tables["order_lines"], events_df, "item_id"),
        deleted_orders_df,
    )
    referenced_until_df = lines_df.groupBy("item_id").agg(
        F.max("gone_by").alias("free_after")
    )
    events_df = stage(lookup_join(events_df, referenced_until_df, "item_id", "left"))

    restaurant_ids_df = tables["restaurants"].select("restaurant_id")
    delete_attempts_df = stage(
        restaurant_deletes_df.join(restaurant_ids_df, "restaurant_id").select(
            "restaurant_id", "request_id"
        )
    )
    resolved_deletes_df = delete_attempts_df.select(
        "restaurant_id", F.lit(NEVER_DELETED).alias("gone_by")
    ).distinct()
    while True:
        item_events_df = _with_parent_delete_request(events_df, resolved_deletes_df)
        is_save_after_delete = _is_action("save_item") & (
            F.col("gone_by") < F.col("request_id")
        )
        item_events_df = apply_rejection_rules(
            item_events_df, ("unknown_restaurant", is_save_after_delete)
        )
        previous_deletes_df = resolved_deletes_df
        resolved_deletes_df = stage(
            _resolve_restaurant_deletes(delete_attempts_df, accepted(item_events_df))
        )
        if resolved_deletes_df.subtract(previous_deletes_df).isEmpty():
            break

    request_id = F.col("request_id")
    delete_request_id = F.col("gone_by")
    reason = first_failure_reason(
        ("not_found", delete_request_id.isNull() | (delete_request_id < request_id)),
        ("blocked", request_id < delete_request_id),
    )
    restaurant_deletes_df = lookup_join(
        restaurant_deletes_df, resolved_deletes_df, "restaurant_id", "left"
    ).withColumn("reason", reason)
    return stage(_validate_item_existence(item_events_df)), restaurant_deletes_df


def _resolve_restaurant_deletes(
    delete_attempts_df: DataFrame, accepted_events_df: DataFrame
) -> DataFrame:
    """Find each restaurant's first delete request made while no order line references its items."""
    request_id = F.col("request_id")
    referenced_saves_df = accepted_events_df.filter(
        _is_action("save_item") & F.col("free_after").isNotNull()
    )
    intervals_df = with_running_aggregates(
        referenced_saves_df, ["item_id"], ["request_id"], moves_on=following(request_id)
    )
    interval_end = F.least("moves_on", "free_after")
    endpoints = F.create_map(F.lit(1), request_id, F.lit(-1), interval_end)
    deltas_df = intervals_df.filter(
        request_id.isNull() | (request_id < interval_end)
    ).select("restaurant_id", F.explode(endpoints).alias("step", "request_id"))
    timeline_df = stage(union_all([deltas_df, delete_attempts_df]))
    blocking_counts_df = with_running_aggregates(
        timeline_df, ["restaurant_id"], ["request_id"], held=total(F.col("step"))
    )
    first_unblocked_id = F.min(
        F.when(F.col("held") == 0, request_id).otherwise(NEVER_DELETED)
    ).alias("gone_by")
    return (
        blocking_counts_df.filter(F.col("step").isNull())
        .groupBy("restaurant_id")
        .agg(first_unblocked_id)
    )


def _validate_item_existence(item_events_df: DataFrame) -> DataFrame:
    """Reject price updates and deletes of missing items, and deletes of items still in use.

    Accepted saves and unblocked deletes set `lasts_until`, the request id at which the item
    stops existing.
    """
    request_id = F.col("request_id")
    is_referenced = F.coalesce(request_id < F.col("free_after"), F.lit(False))
    valid_until = F.when(_is_action("save_item") & is_accepted(), F.col("gone_by"))
    item_events_df = item_events_df.withColumn(
        "lasts_until",
        valid_until.when(_is_action("delete_item") & ~is_referenced, request_id),
    )
    item_events_df = with_running_aggregates(
        item_events_df,
        ["item_id"],
        ["request_id"],
        found_until=previous(F.col("lasts_until")),
    )
    is_missing = ~F.coalesce(request_id < F.col("found_until"), F.lit(False))
    return apply_rejection_rules(
        item_events_df,
        ("unknown_item", _is_action("set_price") & is_missing),
        ("not_found", _is_action("delete_item") & is_missing),
        ("blocked", _is_action("delete_item") & is_referenced),
    )


def _get_final_item_state(item_events_df: DataFrame) -> DataFrame:
    def get_latest(value: Column | str, condition: Column) -> Column:
        return F.max_by(value, F.when(condition, F.struct("request_id")))

    latest_save = get_latest(
        F.struct("restaurant_id", "name", "category"), _is_action("save_item")
    ).alias("saved")
    latest_price = get_latest("price", ~_is_action("delete_item")).alias("price")
    is_deleted = (
        get_latest("lasts_until", ~_is_action("set_price")) < NEVER_DELETED
    ).alias(REMOVED)
    return (
        accepted(item_events_df)
        .groupBy("item_id")
        .agg(latest_save, latest_price, is_deleted)
        .select("*", "saved.*")
    )


def _last_item_id(tables: Tables, item_events_df: DataFrame) -> int:
    """Return the highest item id, including items saved and then deleted, to prevent id reuse."""
    max_item_id = F.greatest(F.max("item_id"), F.lit(tables.last_key(MENU_ITEMS.name)))
    return accepted(item_events_df).agg(max_item_id).first()[0]


def _with_parent_delete_request(
    df: DataFrame, parent_deletes_df: DataFrame
) -> DataFrame:
    """Add `gone_by`, the id of the request that deletes each row's parent, or `NEVER_DELETED`.

    The join key is the first column of `parent_deletes_df`.
    """
    joined_df = lookup_join(df, parent_deletes_df, parent_deletes_df.columns[0], "left")
    return joined_df.withColumn("gone_by", F.coalesce("gone_by", F.lit(NEVER_DELETED)))


def _is_action(action: str) -> Column:
    return F.col("action") == action
