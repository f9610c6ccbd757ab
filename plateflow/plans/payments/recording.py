"""Jobs that write payments, enforcing at most one payment per order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.text import text_in
from plateflow.operators.inserts import insert_rows
from plateflow.operators.requests import accepted
from plateflow.plans.intake import SETTLEMENTS, process_feed, new_payments
from plateflow.schema import DEFAULT_AS_OF, PAYMENTS
from plateflow.sources.warehouse import open_output
from plateflow.tables import Change, Tables

INVOICE_OUTCOMES = "invoice_outcomes"

BILLABLE_STATUSES = ("confirmed", "completed")


def record_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Record at most one payment per order, for its stored total, and report every outcome.

    The rejection reasons, in order of precedence, are `no_such_order`, `missing_value` (the order
    has no total), `bad_domain` (a method or status that is not allowed) and `duplicate_payment`.
    """
    return process_feed(spark, data_dir, out_dir, new_payments(as_of)).outcomes


def settle_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge settlement results into existing payments.

    The valid request with the highest ID takes precedence. Returns every payment's status before
    and after the run, and the ID of the applied request.
    """
    run = process_feed(spark, data_dir, out_dir, SETTLEMENTS)
    latest_requests = (
        accepted(run.outcomes)
        .groupBy("row_key")
        .agg(F.max("request_id").alias("deciding"))
    )
    settlements = latest_requests.join(
        run.found_by_first("row_key", "old_status"), "row_key", "left"
    )
    payments = run.after["payments"].join(
        settlements, F.col("payment_id") == F.col("row_key"), "left"
    )
    return payments.select(
        "payment_id",
        "order_id",
        "amount",
        F.coalesce("old_status", "payment_status").alias("old_status"),
        F.col("payment_status").alias("new_status"),
        F.col("deciding").alias("applied_request_id"),
    )


def invoice_unbilled_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert a pending payment for each confirmed or completed order with a total and no payment.

    The rows are generated by a query and go through the same validation as any other insert.
    """

    def insert_invoices(tables: Tables) -> Change:
        is_billable = (
            text_in("status", BILLABLE_STATUSES) & F.col("total_amount").isNotNull()
        )
        billed_order_ids = tables["payments"].select("order_id").distinct()
        unbilled_orders = (
            tables["food_orders"]
            .filter(is_billable)
            .join(billed_order_ids, "order_id", "left_anti")
        )
        invoices = unbilled_orders.select(
            F.col("order_id").alias("request_id"),
            "order_id",
            F.col("total_amount").alias("amount"),
        )
        return insert_rows(tables, invoices, PAYMENTS, as_of, INVOICE_OUTCOMES)

    updated_tables = open_output(spark, data_dir, out_dir).update(insert_invoices)
    return updated_tables[INVOICE_OUTCOMES].select(*PAYMENTS.columns)
