"""Replay all six feeds against the stored tables in one restartable job."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.rules import any_of
from plateflow.functions.times import timestamp_literal
from plateflow.operators.joins import union_all
from plateflow.operators.pricing import TOTALS, recompute_postponed, recompute_totals
from plateflow.plans import intake
from plateflow.plans.intake import RequestKind
from plateflow.schema import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    FEEDS,
    FOOD_ORDERS,
    MENU_ITEMS,
    ORDER_LINES,
    PAYMENTS,
    RESTAURANTS,
)
from plateflow.sources.warehouse import Warehouse, open_output, read_tables
from plateflow.tables import Tables

# Steps keyed by name. Steps in a phase write to different tables and do not depend on each other.
Phase = Mapping[str, RequestKind]


def replay_all_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime | None = DEFAULT_AS_OF,
    period_ends: tuple[datetime, ...] = (),
) -> DataFrame:
    """Apply every feed in phases, with each phase reading the results of the previous ones.

    There is no arrival order across feeds, so they are applied in dependency order: accounts,
    back office, orders and lines, recomputed totals, and payments. Back-office requests of all
    kinds are applied in arrival order; raw inserts are applied table by table, parents first.
    The sequence first runs once per cutoff in `period_ends`, stopping before each feed's first
    request sent at or after that cutoff.

    Each phase is one commit, and a rerun into the same `out_dir` resumes after the last commit.
    Subtotals and totals may be stale until the recomputed totals are committed.
    Returns one row per request, with the step that handled it and its outcome.
    """
    source_tables = read_tables(spark, data_dir)
    warehouse = open_output(spark, data_dir, out_dir)
    feeds = {name: source_tables[name] for name in FEEDS}
    for cutoff in sorted(period_ends):
        _replay_feeds(
            warehouse,
            {name: _filter_arrived_by(feed, cutoff) for name, feed in feeds.items()},
            cutoff,
        )
    _replay_feeds(warehouse, feeds, as_of)
    return _union_outcomes(warehouse.tables, feeds, as_of)


def _filter_arrived_by(feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the requests that arrived before the first one sent at or after `cutoff`.

    Filtering on `request_id` prevents late-arriving requests from being applied out of order.
    """
    first_excluded_id = (
        feed.filter(F.col("requested_at") >= timestamp_literal(cutoff))
        .agg(F.min("request_id"))
        .first()[0]
    )
    return (
        feed
        if first_excluded_id is None
        else feed.filter(F.col("request_id") < first_excluded_id)
    )


def _phases_before_totals(as_of: datetime | None) -> list[Phase]:
    insert = partial(intake.inserts_into, as_of=as_of)
    return [
        {
            "insert_restaurants": insert(RESTAURANTS),
            "register_customers": intake.REGISTRATIONS,
        },
        {"log_in": intake.LOGINS, "insert_customers": insert(CUSTOMERS)},
        {"back_office": intake.BACK_OFFICE},
        {"insert_menu_items": insert(MENU_ITEMS), "insert_orders": insert(FOOD_ORDERS)},
        {"place_orders": intake.basket_orders(as_of)},
        {"insert_order_lines": insert(ORDER_LINES)},
        {"apply_line_changes": intake.LINE_CHANGES},
    ]


def _phases_after_totals(as_of: datetime | None) -> list[Phase]:
    return [
        {"record_payments": intake.new_payments(as_of)},
        {"insert_payments": intake.inserts_into(PAYMENTS, as_of)},
    ]


def _replay_feeds(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], as_of: datetime | None
) -> None:
    def has_requests(kind: RequestKind) -> bool:
        return not feeds[kind.feed].filter(kind.selects()).isEmpty()

    def run_phases(phases: list[Phase]) -> None:
        for phase in phases:
            if kinds := list(filter(has_requests, phase.values())):
                warehouse.update(
                    partial(intake.combined_change, kinds=kinds, feeds=feeds)
                )

    # Defer the recompute: no step before the payment phases reads a stored subtotal or total.
    with recompute_postponed():
        run_phases(_phases_before_totals(as_of))
    if TOTALS not in warehouse.tables.fresh:
        warehouse.update(recompute_totals)
    run_phases(_phases_after_totals(as_of))


def _union_outcomes(
    tables: Tables, feeds: Mapping[str, DataFrame], as_of: datetime | None
) -> DataFrame:
    """Union all step outcomes into a common schema. Requests matching no step are `ignored`."""
    phases = _phases_before_totals(as_of) + _phases_after_totals(as_of)
    steps = {name: kind for phase in phases for name, kind in phase.items()}
    outcome_dfs = []
    null_step = F.lit(None).cast("string")
    for name, kind in steps.items():
        if kind.outcomes in tables:
            step_outcomes = tables[kind.outcomes].withColumnRenamed("reason", "outcome")
            outcome = F.coalesce("outcome", F.lit("accepted"))
            outcome_dfs.append(
                step_outcomes.select(
                    F.lit(kind.feed), "request_id", F.lit(name), outcome
                )
            )
    for name, feed in feeds.items():
        matches_any_step = any_of(
            kind.selects() for kind in steps.values() if kind.feed == name
        )
        ignored_ids = (
            feed.filter(~matches_any_step.eqNullSafe(True))
            .select("request_id")
            .distinct()
        )
        outcome_dfs.append(
            ignored_ids.select(F.lit(name), "request_id", null_step, F.lit("ignored"))
        )
    return union_all(
        df.toDF("feed", "request_id", "step", "outcome") for df in outcome_dfs
    )
