"""New customer conversion funnel from registration to order and payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.text import text_equals
from plateflow.functions.times import truncate_to_day, seconds_between
from plateflow.operators.accounts import validate_registrations
from plateflow.operators.joins import lookup_join
from plateflow.operators.requests import (
    accepted,
    deduplicate_requests,
    filter_by_action,
)
from plateflow.operators.running import position, with_running_aggregates
from plateflow.sources.scratch import stage, staged
from plateflow.sources.warehouse import read_tables
from plateflow.tables import Tables


@staged
def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily signups, how many then submitted a basket, and how many then paid for one.

    `median_seconds` is the exact median time from signup to first basket. The conversion window is
    unbounded, but events with no timestamp or that precede the previous funnel step are excluded.
    """
    signups = stage(_build_signup_conversions(read_tables(spark, data_dir)))
    daily_counts = signups.groupBy("signup_day").agg(
        F.count("*").alias("signups"),
        F.count("wait").alias("with_basket"),
        F.count_if("paid").alias("with_payment"),
    )
    converted = signups.filter(F.col("wait").isNotNull())
    ranked = with_running_aggregates(
        converted, ["signup_day"], ["wait", "request_id"], place=position()
    )
    is_median_row = F.abs(2 * F.col("place") - F.col("with_basket") - 1) <= 1
    median_rows = (
        lookup_join(ranked, daily_counts, "signup_day")
        .filter(is_median_row)
        .groupBy("signup_day")
    )
    medians = median_rows.agg(F.avg("wait").cast("double").alias("median_seconds"))
    return daily_counts.join(medians, "signup_day", "left")


def _build_signup_conversions(tables: Tables) -> DataFrame:
    """Return accepted, timestamped signups with time to first basket (`wait`) and a `paid` flag."""
    requested_at = F.col("requested_at")
    requests = filter_by_action(tables["account_requests"], "register")
    registrations = validate_registrations(tables, requests)
    signups = stage(
        accepted(registrations)
        .select("request_id", requested_at.alias("signed_up"))
        .dropna()
    )
    payments = (
        tables["basket_payments"]
        .filter(text_equals("payment_status", "completed"))
        .groupBy(F.col("basket_request_id").alias("basket_id"))
        .agg(F.max(requested_at).alias("last_paid"))
    )
    baskets = deduplicate_requests(
        tables["newcomer_baskets"].select(
            "request_id", "account_request_id", requested_at
        )
    )
    baskets = baskets.toDF("basket_id", "request_id", "requested_at")
    conversions = (
        lookup_join(baskets.join(payments, "basket_id", "left"), signups, "request_id")
        .filter(requested_at >= F.col("signed_up"))
        .groupBy("request_id")
        .agg(
            F.min(seconds_between(F.col("signed_up"), requested_at)).alias("wait"),
            F.bool_or(F.col("last_paid") >= requested_at).alias("paid"),
        )
    )
    signups_with_day = signups.withColumn("signup_day", truncate_to_day("signed_up"))
    return signups_with_day.join(conversions, "request_id", "left")
