"""Detect brute-force login attempts and duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions.text import text_key
from plateflow.functions.times import seconds_between, time_bucket
from plateflow.operators.accounts import resolve_logins
from plateflow.operators.graphs import connected_components
from plateflow.operators.joins import lookup_join
from plateflow.operators.requests import filter_by_action
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables

_CONTACT_COLUMNS = ("email", "phone", "address")


def failed_login_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap_seconds: int = 300,
    min_failures: int = 5,
) -> DataFrame:
    """Find bursts of failed logins per email, and whether a login succeeded during or just after.

    A burst continues while failures are at most `max_gap_seconds` apart; a success does not end it.
    `got_in` flags a success between the first failure and `max_gap_seconds` after the last.
    """
    tables = read_tables(spark, data_dir)
    logins = filter_by_action(tables["account_requests"], "login")
    attempts = resolve_logins(
        logins.dropna(subset=["email", "requested_at"]), tables["customers"]
    )
    attempts = stage(
        attempts.withColumn("slot", time_bucket("requested_at", max_gap_seconds))
    )
    is_failure = F.col("customer_id").isNull()
    bursts = _sessionize_failures(attempts.filter(is_failure), max_gap_seconds)
    bursts = bursts.filter(F.col("failure_count") >= min_failures)

    # At most two bursts per email overlap a time bucket, so each success joins to at most two rows.
    buckets = F.explode(F.sequence("first_slot", F.col("last_slot") + 1))
    joined = lookup_join(
        attempts.filter(~is_failure),
        bursts.withColumn("slot", buckets),
        ["email_key", "slot"],
    )
    delay = seconds_between(F.col("last_failure"), F.col("requested_at"))
    success_counts = (
        joined.filter(
            (F.col("requested_at") >= F.col("first_failure"))
            & (delay <= max_gap_seconds)
        )
        .groupBy("email_key", "first_failure")
        .agg(F.count("*").alias("successes"))
    )
    return bursts.join(success_counts, ["email_key", "first_failure"], "left").select(
        "email_key",
        "first_failure",
        "last_failure",
        "failure_count",
        F.col("successes").isNotNull().alias("got_in"),
    )


def _sessionize_failures(failures: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Sessionize failed logins into bursts per email.

    Failures in the same time bucket always belong to one burst, so they are pre-aggregated. The
    window then processes one row per bucket, however many attempts target an email.
    """
    buckets = failures.groupBy("email_key", "slot").agg(
        F.min("requested_at").alias("first_failure"),
        F.max("requested_at").alias("last_failure"),
        F.count("*").alias("failure_count"),
    )
    email_window = Window.partitionBy("email_key").orderBy("slot")
    gap = seconds_between(
        F.lag("last_failure").over(email_window), F.col("first_failure")
    )
    sessions = buckets.withColumn("breaks", gap > max_gap_seconds)
    sessions = sessions.withColumn("run", F.count_if("breaks").over(email_window))
    return sessions.groupBy("email_key", "run").agg(
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
        F.sum("failure_count").alias("failure_count"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared email, phone or address.

    A group's id is its lowest customer id. Blank values are ignored. Each account links only to the
    lowest id with the same value, so a placeholder phone number adds just one edge per account.
    """
    customers = read_tables(spark, data_dir)["customers"]
    contact_values = F.posexplode(F.array(*map(text_key, _CONTACT_COLUMNS))).alias(
        "column", "value"
    )
    contacts = customers.select(F.col("customer_id").alias("node"), contact_values)
    contacts = contacts.filter(F.col("value") != "")
    shared_contacts = (
        contacts.groupBy("column", "value")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    components = connected_components(
        lookup_join(contacts, shared_contacts, ["column", "value"])
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked = lookup_join(components, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(linked, "customer_id", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
