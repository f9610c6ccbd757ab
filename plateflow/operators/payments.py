"""Record at most one payment per order, using the order total at the time of payment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.rules import first_failure_reason, has_disallowed_value
from plateflow.functions.times import timestamp_literal
from plateflow.operators.joins import lookup_join, filter_by_request_keys
from plateflow.operators.requests import (
    accepted,
    nullify_rejected_columns,
    is_accepted,
    assign_surrogate_keys,
    flag_unique_conflicts,
    deduplicate_requests,
    apply_rejection_rules,
    stage_with_last_keys,
)
from plateflow.schema import PAYMENTS
from plateflow.sources.scratch import stage
from plateflow.tables import Change, Tables

PAYMENT_OUTCOMES = "payment_outcomes"

_RECORDED_COLUMNS = ["payment_method", "payment_status", "amount", "payment_date"]


def record_payments(
    tables: Tables,
    requests: DataFrame,
    as_of: datetime | None,
    log: str = PAYMENT_OUTCOMES,
    order_span: Column | None = None,
) -> Change:
    """Record the first valid payment request for each order with no existing payment.

    A failed payment counts as an existing one. If given, `order_span` is the `key_range_predicate`
    of the requested order ids and restricts the order and payment lookups to that range.
    """
    orders = tables["food_orders"]
    payments = tables["payments"]
    if order_span is not None:
        orders = orders.filter(order_span)
        payments = payments.filter(order_span)
    order_totals = filter_by_request_keys(orders, requests, "order_id").select(
        "order_id",
        F.col("total_amount").alias("amount"),
        F.lit(True).alias("order_found"),
    )
    default_status = F.lit(PAYMENTS.field("payment_status").default)
    candidates = lookup_join(
        deduplicate_requests(requests), order_totals, "order_id", "left"
    ).withColumns(
        {
            "payment_status": F.coalesce("payment_status", default_status),
            "payment_date": timestamp_literal(as_of),
            "reason": first_failure_reason(
                ("no_such_order", F.col("order_found").isNull()),
                ("missing_value", F.col("amount").isNull()),
                ("bad_domain", has_disallowed_value(PAYMENTS)),
            ),
        }
    )
    existing_payments = filter_by_request_keys(payments, requests, "order_id")
    flagged = flag_unique_conflicts(
        candidates, existing_payments, F.col("order_id"), is_accepted()
    )
    validated = nullify_rejected_columns(
        apply_rejection_rules(flagged, ("duplicate_payment", F.col("taken"))),
        _RECORDED_COLUMNS,
    )
    validated, last_key = stage_with_last_keys(validated, tables, "payments")
    with_ids = assign_surrogate_keys(validated, "payment_id", last_key, is_accepted())
    outcomes = stage(
        with_ids.select(
            "request_id", "order_id", "reason", "payment_id", *_RECORDED_COLUMNS
        )
    )
    appended = {"payments": accepted(outcomes), log: outcomes}
    return Change(appended=appended, last_keys={"payments": last_key})
