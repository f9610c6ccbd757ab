"""Merge inserts, updates and deletes into the order lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.money import to_money, line_amount, overflows_money_type
from plateflow.functions.rules import first_failure_reason
from plateflow.operators.joins import (
    lookup_join,
    flag_missing_keys,
    filter_by_request_keys,
    prefilter_by_request_keys,
    anti_join,
    union_all,
)
from plateflow.operators.pricing import with_prices, with_totals
from plateflow.operators.requests import (
    accepted,
    is_accepted,
    assign_surrogate_keys,
    deduplicate_requests,
    apply_rejection_rules,
    stage_with_last_keys,
)
from plateflow.schema import ORDER_LINES
from plateflow.sources.scratch import stage
from plateflow.tables import REMOVED, Change, Merge, Tables

LINE_CHANGE_OUTCOMES = "line_change_outcomes"

_KEY = ORDER_LINES.key
# The line key comes first so that the log is sorted by the key that later batches look up.
_OUTCOME_COLUMNS = [*ORDER_LINES.columns, "request_id", "op", "reason"]


def apply_line_changes(tables: Tables, requests: DataFrame) -> Change:
    """Apply a batch of line changes as if sequentially, and refresh the order totals.

    An update contains the full new row and may move the line to another order. Updates and deletes
    can only target lines that were not inserted by this feed, because a producer cannot know the
    surrogate key an insert will get. Batches may arrive out of order: a delete is final, and an
    update never overwrites one with a higher request ID from an earlier batch.
    """
    history = (
        accepted(tables[LINE_CHANGE_OUTCOMES])
        if LINE_CHANGE_OUTCOMES in tables
        else None
    )
    is_accepted_insert = is_accepted() & (F.col("op") == "insert")
    validated = _validate_line_changes(tables, requests, history)
    validated, last_key = stage_with_last_keys(validated, tables, "order_lines")
    keyed = assign_surrogate_keys(validated, "new_key", last_key, is_accepted_insert)
    keyed = stage(keyed.withColumn(_KEY, F.coalesce("new_key", _KEY)))

    edits = accepted(validated).filter(F.col("op") != "insert")
    change = Change(
        appended={
            "order_lines": keyed.filter(is_accepted_insert),
            LINE_CHANGE_OUTCOMES: keyed.select(*_OUTCOME_COLUMNS),
        },
        merged={"order_lines": Merge(_get_latest_edits(edits, history), [_KEY])},
        last_keys={"order_lines": last_key},
    )
    previous_order_ids = edits.select(F.col("stored_order_id").alias("order_id"))
    return with_totals(
        tables, change, accepted(validated).select("order_id").union(previous_order_ids)
    )


def _validate_line_changes(
    tables: Tables, requests: DataFrame, history: DataFrame | None
) -> DataFrame:
    op = F.col("op")
    orders = filter_by_request_keys(tables["food_orders"], requests, "order_id")
    lines = filter_by_request_keys(tables["order_lines"], requests, _KEY)
    editable_lines = lines.select(_KEY, F.col("order_id").alias("stored_order_id"))
    if history is not None:
        prior_inserts = prefilter_by_request_keys(
            history.filter(op == "insert"), requests, _KEY
        )
        editable_lines = anti_join(editable_lines, prior_inserts, _KEY)
    deletes = requests.filter(op == "delete").groupBy(_KEY)
    first_deletes = deletes.agg(F.min("request_id").alias("deleted_by"))

    changes = lookup_join(deduplicate_requests(requests), editable_lines, _KEY, "left")
    changes = lookup_join(changes, first_deletes, _KEY, "left")
    changes = flag_missing_keys(changes, orders, "order_id", "unknown_order")
    changes = with_prices(
        changes, filter_by_request_keys(tables["menu_items"], requests, "item_id")
    )
    failure_reason = first_failure_reason(
        ("unknown_op", ~F.coalesce(op.isin("insert", "update"), F.lit(False))),
        ("unknown_order", F.col("unknown_order")),
        ("unknown_item", F.col("price").isNull()),
        ("bad_quantity", F.coalesce(F.col("quantity") < 1, F.lit(True))),
        ("overflow", overflows_money_type(line_amount())),
    )
    validated = changes.withColumns(
        {
            "reason": F.when(~op.eqNullSafe("delete"), failure_reason),
            "subtotal": to_money(line_amount()),
        }
    )
    is_line_missing = F.col("stored_order_id").isNull() | (
        F.col("deleted_by") < F.col("request_id")
    )
    validated = apply_rejection_rules(
        validated, ("no_such_line", (op != "insert") & is_line_missing)
    )
    return validated.select(*_OUTCOME_COLUMNS, "stored_order_id")


def _get_latest_edits(edits: DataFrame, history: DataFrame | None) -> DataFrame:
    """Return the latest edit per line if it is from this batch. Deletes take precedence."""
    candidates = edits.select(*_OUTCOME_COLUMNS, F.lit(True).alias("is_new"))
    if history is not None:
        prior_updates = filter_by_request_keys(
            history.filter(F.col("op") == "update"), edits, _KEY
        )
        candidates = union_all([candidates, prior_updates])
    is_delete = F.col("op") == "delete"
    edit = F.struct(*ORDER_LINES.columns, is_delete.alias(REMOVED), "is_new")
    latest_edit = F.max_by(edit, F.struct(is_delete, "request_id")).alias("edit")
    return candidates.groupBy(_KEY).agg(latest_edit).select("edit.*").filter("is_new")
