"""Payment accounting: reconciliation, receivables aging, method mix and restaurant payouts."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions.money import money_sum, coalesce_zero
from plateflow.functions.rules import first_failure_reason
from plateflow.functions.text import text_in, text_equals
from plateflow.functions.times import age_in_days, truncate_to_month
from plateflow.operators.joins import lookup_join
from plateflow.operators.views import lines_with_restaurant
from plateflow.plans.payments.recording import BILLABLE_STATUSES
from plateflow.schema import DEFAULT_AS_OF, MONEY, MONEY_SUM, PAYMENT_METHODS
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables

_CENT = Decimal("0.01")


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders whose completed payments do not match their stored total or their status.

    The findings, in order of precedence, are `unknown_order`, `paid_but_cancelled`,
    `completed_unpaid`, `no_total`, `overpaid` and `underpaid`.
    """
    tables = read_tables(spark, data_dir)
    is_paid = F.col("paid_amount").isNotNull()
    difference = F.col("paid_amount") - F.col("total_amount")
    finding = first_failure_reason(
        ("unknown_order", F.col("status").isNull()),
        ("paid_but_cancelled", is_paid & text_equals("status", "cancelled")),
        ("completed_unpaid", ~is_paid & text_equals("status", "completed")),
        ("no_total", is_paid & F.col("total_amount").isNull()),
        ("overpaid", difference > 0),
        ("underpaid", difference < 0),
    )
    orders = tables["food_orders"].join(
        _sum_completed_payments(tables["payments"]), "order_id", "full"
    )
    return orders.filter(finding.isNotNull()).select(
        "order_id",
        finding.alias("finding"),
        "total_amount",
        "paid_amount",
        difference.cast(MONEY_SUM).alias("difference"),
    )


def unpaid_order_aging(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Report each customer's balance due on confirmed and completed orders, by aging bucket.

    Overpaying one order does not offset another.
    """
    tables = read_tables(spark, data_dir)
    outstanding_orders = (
        tables["food_orders"]
        .filter(text_in("status", BILLABLE_STATUSES))
        .join(_sum_completed_payments(tables["payments"]), "order_id", "left")
        .withColumn("balance", F.col("total_amount") - coalesce_zero("paid_amount"))
        .filter(F.col("balance") > 0)
    )
    age_days = age_in_days("order_date", as_of)
    aging_buckets = {
        "due_30": age_days <= 30,
        "due_90": age_days.between(31, 90),
        "due_older": age_days > 90,
        "due_undated": age_days.isNull(),
    }
    return outstanding_orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        money_sum("balance").alias("balance_due"),
        *[
            money_sum(F.when(condition, F.col("balance"))).alias(name)
            for name, condition in aging_buckets.items()
        ],
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment method's monthly usage, collected amount and failure rate."""
    method_conditions = [
        (method, text_equals("payment_method", method)) for method in PAYMENT_METHODS
    ]
    method = first_failure_reason(
        ("none", F.col("payment_method").isNull()),
        *method_conditions,
        ("other", F.lit(True)),
    )
    monthly_stats = (
        read_tables(spark, data_dir)["payments"]
        .groupBy(
            truncate_to_month("payment_date").alias("payment_month"),
            method.alias("method"),
        )
        .agg(
            F.count("*").alias("payment_count"),
            money_sum(F.when(_is_completed(), F.col("amount"))).alias("collected"),
            F.count_if(_is_completed()).alias("completed"),
            F.count_if(text_equals("payment_status", "failed")).alias("failed"),
        )
    )
    monthly_payment_count = F.sum("payment_count").over(
        Window.partitionBy("payment_month")
    )
    return monthly_stats.select(
        "payment_month",
        "method",
        "payment_count",
        (F.col("payment_count") / monthly_payment_count).alias("share"),
        "collected",
        F.try_divide("failed", F.col("failed") + F.col("completed")).alias(
            "failure_rate"
        ),
    )


def restaurant_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each completed payment across its order's restaurants, exactly to the cent.

    Shares are weighted by the restaurants' stored subtotals and truncated to whole cents. The
    lead restaurant, the one with the largest weight, receives the remainder. A payment with no
    positive weight is returned in full with a null `restaurant_id`.
    """
    tables = read_tables(spark, data_dir)
    weights = stage(
        lines_with_restaurant(tables)
        .groupBy("order_id", "restaurant_id")
        .agg(F.sum("subtotal").alias("weight"))
        .filter(F.col("weight") > 0)
    )
    lead_restaurants = weights.groupBy("order_id").agg(
        F.sum("weight").cast(MONEY_SUM).alias("order_weight"),
        F.min_by("restaurant_id", F.struct(-F.col("weight"), "restaurant_id")).alias(
            "lead"
        ),
        (F.count("*") > 1).alias("is_shared"),
    )
    completed_payments = (
        tables["payments"]
        .filter(_is_completed())
        .select("payment_id", "order_id", "amount")
    )
    payments = stage(
        lookup_join(completed_payments, lead_restaurants, "order_id", "left")
    )
    unsplit_payments = payments.filter(~F.col("is_shared").eqNullSafe(True))

    # Credit the full amount to the lead restaurant, then transfer every other share out of it.
    is_lead = F.col("restaurant_id") == F.col("lead")
    share = F.col("share")
    share_cents = F.expr("(amount * 100 * weight) div order_weight")
    transfer = F.array(
        _payout_struct("restaurant_id", share), _payout_struct("lead", -share)
    )
    ledger_entries = F.when(
        is_lead, F.array(_payout_struct("lead", F.col("amount")))
    ).otherwise(transfer)
    split_payouts = (
        lookup_join(payments.filter("is_shared"), weights, "order_id")
        .withColumn("share", F.when(~is_lead, share_cents * F.lit(_CENT)))
        .select("payment_id", "order_id", F.inline(ledger_entries))
        .groupBy("payment_id", "restaurant_id", "order_id")
        .agg(F.sum("payout").cast(MONEY).alias("payout"))
    )
    return split_payouts.union(
        unsplit_payments.select("payment_id", "lead", "order_id", "amount")
    )


def _payout_struct(restaurant_col: str, payout: Column) -> Column:
    return F.struct(
        F.col(restaurant_col).alias("restaurant_id"), payout.cast(MONEY).alias("payout")
    )


def _is_completed() -> Column:
    return text_equals("payment_status", "completed")


def _sum_completed_payments(payments: DataFrame) -> DataFrame:
    """Sum completed payments per order. The sum is null if none of its payments is completed."""
    paid_amount = F.sum(F.when(_is_completed(), F.col("amount")))
    return payments.groupBy("order_id").agg(paid_amount.alias("paid_amount"))
