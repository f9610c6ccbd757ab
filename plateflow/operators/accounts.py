"""Customer registration and login processing.

Email comparison ignores case and trailing spaces. The password hash is opaque: it is stored and
compared exactly as given, and is never included in outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.rules import any_of, first_failure_reason
from plateflow.functions.text import cut, text_key
from plateflow.operators.joins import lookup_join, filter_by_request_keys
from plateflow.operators.requests import (
    accepted,
    is_accepted,
    assign_surrogate_keys,
    flag_unique_conflicts,
    deduplicate_requests,
    stage_with_last_keys,
)
from plateflow.schema import CUSTOMERS, ID
from plateflow.tables import Change, Tables

REGISTRATION_OUTCOMES = "registration_outcomes"
LOGIN_OUTCOMES = "login_outcomes"

_CREDENTIAL_COLUMNS = ["email_key", "password_hash"]


def normalize_account_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, truncate values to the customer column widths and add `email_key`."""
    deduplicated_df = deduplicate_requests(requests).withColumnRenamed(
        "password", "password_hash"
    )
    truncated_df = deduplicated_df.withColumns(
        {f.name: cut(f.name, f.width) for f in CUSTOMERS.fields}
    )
    return truncated_df.withColumn("email_key", text_key("email"))


def filter_requested_customers(tables: Tables, requests: DataFrame) -> DataFrame:
    """Filter customers to the requested emails, so a small batch shuffles only matching rows."""
    request_email_key = text_key(cut("email", CUSTOMERS.field("email").width))
    customers_df = tables["customers"].withColumn("email_key", text_key("email"))
    return filter_by_request_keys(
        customers_df, requests.withColumn("email_key", request_email_key), "email_key"
    )


def validate_registrations(tables: Tables, requests: DataFrame) -> DataFrame:
    """Deduplicate registrations and add a rejection `reason`, which is null if valid."""
    is_incomplete = any_of(
        F.col(f.name).isNull() for f in CUSTOMERS.fields if f.required
    )
    existing_df = filter_requested_customers(tables, requests)
    flagged_df = flag_unique_conflicts(
        normalize_account_requests(requests),
        existing_df,
        F.col("email_key"),
        ~is_incomplete,
    )
    reason = first_failure_reason(
        ("duplicate_email", F.col("taken")), ("missing_value", is_incomplete)
    )
    return flagged_df.withColumn("reason", reason)


def resolve_registrations(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add a `reason` to rejected registrations and a `customer_id` to accepted ones."""
    return _with_customer_ids(tables, requests)[0]


def _with_customer_ids(tables: Tables, requests: DataFrame) -> tuple[DataFrame, int]:
    customer_cols = [field.name for field in CUSTOMERS.fields]
    validated_df = validate_registrations(tables, requests).select(
        "request_id", "reason", *customer_cols
    )
    validated_df, last_key = stage_with_last_keys(validated_df, tables, "customers")
    return (
        assign_surrogate_keys(validated_df, "customer_id", last_key, is_accepted()),
        last_key,
    )


def register_customers(tables: Tables, requests: DataFrame) -> Change:
    """Insert a customer for each complete registration whose email is not already in use."""
    validated_df, last_key = _with_customer_ids(tables, requests)
    outcomes_df = validated_df.select(
        "request_id",
        F.col("customer_id").alias("new_customer_id"),
        "reason",
        "name",
        "email",
    )
    appended = {"customers": accepted(validated_df), REGISTRATION_OUTCOMES: outcomes_df}
    return Change(appended=appended, last_keys={"customers": last_key})


def match_logins(logins_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Return the profile of every customer matching a login's email and password hash."""
    attempts_df = normalize_account_requests(logins_df).select(
        "request_id", *_CREDENTIAL_COLUMNS
    )
    matches_df = lookup_join(
        attempts_df,
        customers_df.withColumn("email_key", text_key("email")),
        _CREDENTIAL_COLUMNS,
    )
    return matches_df.select(
        "request_id", "customer_id", "name", "email", "phone", "address"
    )


def resolve_logins(logins_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Deduplicate logins and add the lowest matching `customer_id`, or null for a failed login."""
    accounts_df = customers_df.groupBy(
        text_key("email").alias("email_key"), "password_hash"
    ).agg(F.min("customer_id").alias("customer_id"))
    resolved_df = lookup_join(
        normalize_account_requests(logins_df), accounts_df, _CREDENTIAL_COLUMNS, "left"
    )
    return resolved_df.select("request_id", "requested_at", "email_key", "customer_id")


def log_in(tables: Tables, requests: DataFrame) -> Change:
    """Record the outcome of each login, ignoring accounts registered after it."""
    accounts_df = tables["customers"].withColumn("request_id", F.lit(None).cast(ID))
    if REGISTRATION_OUTCOMES in tables:
        registrations_df = accepted(tables[REGISTRATION_OUTCOMES]).select(
            F.col("new_customer_id").alias("customer_id"), "request_id"
        )
        accounts_df = tables["customers"].join(registrations_df, "customer_id", "left")
    return Change(appended={LOGIN_OUTCOMES: replay_logins(requests, accounts_df)})


def replay_logins(logins_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Validate each login against the accounts that exist as of its `request_id`.

    `accounts_df` holds customers with their registration `request_id`, null for pre-existing ones.
    A newly registered email is unique, so one id per email determines its visibility to a login.
    """
    emails_df = accounts_df.groupBy(text_key("email").alias("email_key")).agg(
        F.min("request_id").alias("opened_by"), F.lit(True).alias("held")
    )
    attempts_df = lookup_join(
        resolve_logins(logins_df, accounts_df), emails_df, "email_key", "left"
    )
    is_unknown_email = F.col("held").isNull() | (
        F.col("opened_by") > F.col("request_id")
    )
    failure_reason = first_failure_reason(
        ("unknown_email", is_unknown_email),
        ("wrong_password", F.col("customer_id").isNull()),
    )
    return attempts_df.select(
        "request_id",
        F.coalesce(failure_reason, F.lit("success")).alias("outcome"),
        F.when(failure_reason.isNull(), F.col("customer_id")).alias("customer_id"),
    )
