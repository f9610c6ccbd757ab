"""Status updates for orders and payments. Any transition between allowed statuses is valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.rules import first_failure_reason
from plateflow.functions.text import text_in
from plateflow.operators.joins import lookup_join, filter_by_request_keys, union_all
from plateflow.operators.pricing import mark_totals_unaffected
from plateflow.operators.requests import accepted, deduplicate_requests
from plateflow.schema import FOOD_ORDERS, PAYMENTS, Table
from plateflow.sources.scratch import stage
from plateflow.tables import Change, Merge, Tables

ORDER_STATUS_OUTCOMES = "order_status_outcomes"
SETTLEMENT_OUTCOMES = "settlement_outcomes"


def update_order_statuses(
    tables: Tables, requests: DataFrame, deletions: DataFrame | None = None
) -> Change:
    """Set each order's status verbatim from its valid request with the highest `request_id`.

    `deletions` maps each deleted order to the id of the deleting request (`gone_by`). Later
    requests for that order are rejected with `no_such_order`.
    """
    orders = filter_by_request_keys(tables["food_orders"], requests, "order_id")
    targets = orders.select("order_id", F.struct(*FOOD_ORDERS.columns).alias("row"))
    updates = _join_target_rows(requests, targets)
    if deletions is not None:
        is_deleted = F.col("gone_by") < F.col("request_id")
        updates = lookup_join(updates, deletions, "order_id", "left")
        updates = updates.withColumn(
            "row", F.when(~is_deleted.eqNullSafe(True), F.col("row"))
        )
    validated = _validate_status_updates(
        updates.drop("gone_by"), FOOD_ORDERS, "status", "no_such_order"
    )
    return _apply(
        tables, validated, FOOD_ORDERS, ORDER_STATUS_OUTCOMES
    ) | mark_totals_unaffected(tables)


def settle_payments(tables: Tables, requests: DataFrame) -> Change:
    """Set the status of each order's first payment from the valid request with the highest id."""
    first_payment = F.min_by(F.struct(*PAYMENTS.columns), "payment_id").alias("row")
    targets = (
        filter_by_request_keys(tables["payments"], requests, "order_id")
        .groupBy("order_id")
        .agg(first_payment)
    )
    validated = _validate_status_updates(
        _join_target_rows(requests, targets),
        PAYMENTS,
        "payment_status",
        "no_such_payment",
    )
    return _apply(tables, validated, PAYMENTS, SETTLEMENT_OUTCOMES)


def _join_target_rows(requests: DataFrame, targets: DataFrame) -> DataFrame:
    updates = deduplicate_requests(requests.select("request_id", "order_id", "status"))
    return lookup_join(updates, targets, "order_id", "left")


def _validate_status_updates(
    updates: DataFrame, table: Table, status_column: str, not_found_reason: str
) -> DataFrame:
    """Return each request with its rejection `reason` and its target `row` with the new status."""
    reason = first_failure_reason(
        (not_found_reason, F.col("row").isNull()),
        ("missing_value", F.col("status").isNull()),
        ("bad_domain", ~text_in("status", table.field(status_column).allowed)),
    )
    outcome_columns = {
        "reason": reason,
        "row_key": F.col("row")[table.key],
        "old_status": F.col("row")[status_column],
        "row": F.col("row").withField(status_column, F.col("status")),
    }
    return stage(updates.withColumns(outcome_columns))


def _apply(tables: Tables, validated: DataFrame, table: Table, log: str) -> Change:
    """Merge the accepted update with the highest `request_id` for each row and log all outcomes.

    Requests logged by earlier batches are included with a null `row`, so a late-arriving request
    cannot overwrite one with a higher id.
    """
    candidates = accepted(validated)
    if log in tables:
        candidates = union_all(
            [
                candidates,
                filter_by_request_keys(accepted(tables[log]), candidates, "row_key"),
            ]
        )
    latest_updates = candidates.groupBy("row_key").agg(
        F.max_by("row", "request_id").alias("row")
    )
    merge = Merge(
        latest_updates.filter(F.col("row").isNotNull()).select("row.*"), [table.key]
    )
    outcomes = validated.select(
        "row_key", "request_id", "order_id", "status", "old_status", "reason"
    )
    return Change(appended={log: outcomes}, merged={table.name: merge})
