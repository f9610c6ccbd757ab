"""Batch processing of customer registrations and logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators import accounts, views
from plateflow.operators.joins import union_all
from plateflow.operators.requests import accepted, filter_by_action
from plateflow.plans.intake import REGISTRATIONS, process_feed
from plateflow.sources.warehouse import read_tables


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's id, name and email, excluding private columns."""
    return views.customer_directory(read_tables(spark, data_dir))


def register_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an account for each registration with an unused email, and return all outcomes.

    Overlong values are truncated. A request fails with `duplicate_email` if an existing customer or
    an earlier accepted request has its email, or else with `missing_value` if it lacks a name,
    email or password. New customers get consecutive ids in request order.
    """
    return process_feed(spark, data_dir, out_dir, REGISTRATIONS).outcomes


def match_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer profile, without the password hash, for each successful login."""
    tables = read_tables(spark, data_dir)
    logins = filter_by_action(tables["account_requests"], "login")
    return accounts.match_logins(logins, tables["customers"])


def register_then_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each login against the accounts as of that request, including new registrations.

    The outcome is `success`, `wrong_password` or `unknown_email`. No tables are published.
    """
    tables = read_tables(spark, data_dir)
    requests = tables["account_requests"]
    new_customers = accepted(
        accounts.resolve_registrations(tables, filter_by_action(requests, "register"))
    )
    all_customers = union_all([tables["customers"], new_customers])
    return accounts.replay_logins(filter_by_action(requests, "login"), all_customers)
