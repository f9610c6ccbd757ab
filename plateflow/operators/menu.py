"""Menu item upserts and price updates. Neither reprices existing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.rules import any_of, first_failure_reason, has_overlong_text
from plateflow.operators.joins import (
    lookup_join,
    flag_missing_keys,
    filter_by_request_keys,
    prefilter_by_request_keys,
)
from plateflow.operators.requests import (
    is_accepted,
    deduplicate_requests,
    apply_rejection_rules,
)
from plateflow.schema import MENU_ITEMS
from plateflow.sources.scratch import stage
from plateflow.tables import Change, Merge, Tables

MENU_OUTCOMES = "menu_outcomes"

_VALUE_COLUMNS = [field.name for field in MENU_ITEMS.fields]


def change_menu(tables: Tables, requests: DataFrame) -> Change:
    """Apply `save_item` and `set_price` requests as if sequentially.

    `save_item` upserts the full item by ID. `set_price` requires the item to exist at that point in
    the request order. Batches may arrive out of order. Each outcome records the item's pre-batch
    values in `stored`.
    """
    validated = stage(validate_requests(tables, requests))
    items = stage(_resolve_item_values(tables, validated.filter(is_accepted())))
    item_state = items.select("item_id", "stored", "first_saved_by")
    item_exists = F.col("stored").isNotNull() | (
        F.col("first_saved_by") <= F.col("request_id")
    )
    outcomes = apply_rejection_rules(
        lookup_join(validated, item_state, "item_id", "left"),
        ("unknown_item", ~item_exists.eqNullSafe(True)),
    )
    return Change(
        appended={MENU_OUTCOMES: outcomes.select(*validated.columns, "stored")},
        merged={
            "menu_items": Merge(items.filter(F.col("name").isNotNull()), ["item_id"])
        },
    )


def validate_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    """Deduplicate menu requests and set `reason` for failures independent of request order."""
    is_save = F.col("action") == "save_item"
    deduplicated = deduplicate_requests(
        requests.select(*MENU_ITEMS.columns, "request_id", "action")
    )
    restaurants = prefilter_by_request_keys(
        tables["restaurants"], requests, "restaurant_id"
    )
    deduplicated = flag_missing_keys(
        deduplicated, restaurants, "restaurant_id", "unknown_restaurant"
    )
    has_missing_value = any_of(F.col(name).isNull() for name in ("item_id", "price"))
    reason = first_failure_reason(
        ("missing_value", has_missing_value | (is_save & F.col("name").isNull())),
        ("too_long", is_save & has_overlong_text(MENU_ITEMS)),
        ("unknown_restaurant", is_save & F.col("unknown_restaurant")),
    )
    return deduplicated.withColumn("reason", reason).drop("unknown_restaurant")


def _resolve_item_values(tables: Tables, valid_requests: DataFrame) -> DataFrame:
    """Compute the final values of each item referenced by `valid_requests`.

    A request takes effect only if it has the highest request ID for its item and action across all
    batches. Earlier price updates rejected as `unknown_item` remain candidates, since the preceding
    `save_item` may arrive late.
    """
    candidates = valid_requests.withColumn("pending", F.lit(True))
    if MENU_OUTCOMES in tables:
        is_pending = F.col("reason").eqNullSafe("unknown_item")
        history = (
            tables[MENU_OUTCOMES].filter(is_accepted() | is_pending).drop("stored")
        )
        history = filter_by_request_keys(history, valid_requests, "item_id")
        candidates = candidates.unionByName(history.withColumn("pending", is_pending))

    save_request_id = F.when(F.col("action") == "save_item", F.col("request_id"))
    latest = candidates.groupBy("item_id").agg(
        F.max_by(
            F.when(F.col("pending"), F.struct(*_VALUE_COLUMNS)), save_request_id
        ).alias("saved"),
        F.max_by(F.when(F.col("pending"), F.col("price")), "request_id").alias(
            "new_price"
        ),
        F.min(F.when(F.col("pending"), save_request_id)).alias("first_saved_by"),
    )
    stored = filter_by_request_keys(tables["menu_items"], valid_requests, "item_id")
    stored = stored.select("item_id", F.struct(*_VALUE_COLUMNS).alias("stored"))
    item = F.coalesce("saved", "stored").withField(
        "price", F.coalesce("new_price", "stored.price")
    )
    return (
        latest.join(stored, "item_id", "left")
        .withColumn("item", item)
        .select("item_id", "item.*", "stored", "first_saved_by")
    )
