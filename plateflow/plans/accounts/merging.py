"""Deduplicate customers by email while preserving all their orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.functions.text import text_key
from plateflow.operators.joins import lookup_join, semi_join, union_all
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import open_output
from plateflow.tables import REMOVED, Change, Merge, Tables

MERGED_CUSTOMERS = "merged_customers"


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge accounts that share an email into the oldest one, and reassign their orders to it.

    A missing phone or address is filled from the next oldest account that has one. The table
    `merged_customers` maps each removed id to its surviving id. Returns the remaining customers
    without password hashes, with counts of merged accounts, reassigned orders and total orders.
    """
    tables = open_output(spark, data_dir, out_dir).update(_merge_accounts)
    merge_stats = tables[MERGED_CUSTOMERS].groupBy(
        F.col("kept_id").alias("customer_id")
    )
    merge_stats = merge_stats.agg(
        F.count("*").alias("accounts_merged"),
        F.sum("orders_moved").alias("orders_moved"),
    )
    order_counts = (
        tables["food_orders"]
        .groupBy("customer_id")
        .agg(F.count("*").alias("order_count"))
    )
    count_columns = ("accounts_merged", "orders_moved", "order_count")
    return (
        tables["customers"]
        .drop("password_hash")
        .join(merge_stats, "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .withColumns({name: coalesce_zero(name) for name in count_columns})
    )


def _merge_accounts(tables: Tables) -> Change:
    def first_non_null(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("customer_id")))

    customers = tables["customers"]
    with_email_key = customers.withColumn("email_key", text_key("email"))
    duplicate_emails = (
        with_email_key.groupBy("email_key").count().filter(F.col("count") > 1)
    )
    members = stage(semi_join(with_email_key, duplicate_emails, "email_key"))
    if MERGED_CUSTOMERS in tables and members.isEmpty():
        return Change()

    survivors = members.groupBy("email_key").agg(
        *(first_non_null(c).alias(c) for c in customers.columns)
    )
    survivor_ids = survivors.select("email_key", F.col("customer_id").alias("kept_id"))
    duplicates = lookup_join(members, survivor_ids, "email_key").filter(
        F.col("customer_id") != F.col("kept_id")
    )
    duplicates = stage(duplicates.select("customer_id", "kept_id"))
    orders_to_reassign = stage(
        lookup_join(tables["food_orders"], duplicates, "customer_id")
    )
    order_counts = orders_to_reassign.groupBy("customer_id").agg(
        F.count("*").alias("orders_moved")
    )
    account_changes = union_all([survivors, duplicates]).withColumn(
        REMOVED, F.col("kept_id").isNotNull()
    )
    return Change(
        appended={
            MERGED_CUSTOMERS: duplicates.join(
                order_counts, "customer_id", "left"
            ).fillna(0)
        },
        merged={
            "customers": Merge(account_changes, ["customer_id"]),
            "food_orders": Merge(
                orders_to_reassign.withColumn("customer_id", F.col("kept_id")),
                ["order_id"],
            ),
        },
        last_keys={"customers": tables.last_key("customers")},
    ).then(partial(_validate_merge, members))


def _validate_merge(members: DataFrame, written: Tables) -> Change:
    """Fail the commit if duplicate emails remain or any order of `members` is orphaned."""
    customers = written["customers"]
    if (
        not customers.groupBy(text_key("email"))
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise RuntimeError("emails are not unique after merging")
    removed_customers = members.join(customers, "customer_id", "left_anti")
    if not semi_join(
        written["food_orders"], removed_customers, "customer_id"
    ).isEmpty():
        raise RuntimeError("an order lost its customer in merging")
    return Change()
