"""Exactly-once processing of warehouse requests for batch and streaming jobs.

A batch's outcomes are committed together with its table changes. Requests that already have an
outcome are skipped, so processing is idempotent across duplicate deliveries, reruns and restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import (
    accounts,
    back_office,
    baskets,
    deletes,
    inserts,
    line_changes,
    menu,
    payments,
    statuses,
)
from plateflow.operators.requests import accepted, deduplicate_requests
from plateflow.schema import Table
from plateflow.sources.scratch import run_concurrently, stage
from plateflow.sources.warehouse import open_output, read_tables
from plateflow.tables import Change, Tables


@dataclass(frozen=True)
class RequestKind:
    """The source feed, row filter, operator and outcomes table for one kind of request."""

    feed: str
    operator: Callable[[Tables, DataFrame], Change]
    outcomes: str
    selected: tuple[str, ...] = ()
    selector: str = "action"

    def selects(self) -> Column:
        return (
            F.col(self.selector).isin(*self.selected) if self.selected else F.lit(True)
        )


@dataclass(frozen=True)
class FeedResult:
    """A run's requests, the updated tables, and the full outcome history for its request kind."""

    requests: DataFrame
    after: Tables
    outcomes: DataFrame

    def found_by_first(self, key: str, column: str) -> DataFrame:
        """Return the `column` value logged by this run's first accepted request for each `key`.

        Outcomes record the value before the update, so a rerun reports the same original values.
        """
        run_outcomes = accepted(self.outcomes).join(
            self.requests, "request_id", "left_semi"
        )
        return run_outcomes.groupBy(key).agg(
            F.min_by(column, "request_id").alias(column)
        )


REGISTRATIONS = RequestKind(
    "account_requests",
    accounts.register_customers,
    accounts.REGISTRATION_OUTCOMES,
    ("register",),
)
LOGINS = RequestKind(
    "account_requests", accounts.log_in, accounts.LOGIN_OUTCOMES, ("login",)
)
LINE_CHANGES = RequestKind(
    "line_changes", line_changes.apply_line_changes, line_changes.LINE_CHANGE_OUTCOMES
)
ORDER_STATUS_UPDATES = RequestKind(
    "admin_requests",
    statuses.update_order_statuses,
    statuses.ORDER_STATUS_OUTCOMES,
    ("set_order_status",),
)
SETTLEMENTS = RequestKind(
    "admin_requests",
    statuses.settle_payments,
    statuses.SETTLEMENT_OUTCOMES,
    ("set_payment_status",),
)
ORDERED_DELETES = RequestKind(
    "admin_requests",
    deletes.replay_deletes,
    deletes.DELETE_REPLAY_OUTCOMES,
    tuple(deletes.DELETE_ACTIONS.values()),
)
BACK_OFFICE = RequestKind(
    "admin_requests",
    back_office.apply_in_order,
    back_office.BACK_OFFICE_OUTCOMES,
    back_office.ACTIONS,
)


def menu_changes(*actions: str) -> RequestKind:
    """Return the request kind for the given menu `actions`: save_item, set_price or both."""
    return RequestKind("admin_requests", menu.change_menu, menu.MENU_OUTCOMES, actions)


def basket_orders(as_of: datetime | None) -> RequestKind:
    """Return the request kind that places baskets as orders dated `as_of`."""
    operator = partial(baskets.place_orders, as_of=as_of)
    return RequestKind("basket_requests", operator, baskets.BASKET_OUTCOMES)


def new_payments(as_of: datetime | None) -> RequestKind:
    """Return the request kind that records payments at `as_of`."""
    operator = partial(payments.record_payments, as_of=as_of)
    return RequestKind("payment_requests", operator, payments.PAYMENT_OUTCOMES)


def inserts_into(table: Table, as_of: datetime | None) -> RequestKind:
    """Return the request kind for raw inserts into `table`. Omitted dates default to `as_of`."""
    operator = partial(inserts.insert_payloads, table=table, as_of=as_of)
    outcomes_table = inserts.insert_outcomes_table_name(table)
    return RequestKind(
        "insert_requests",
        operator,
        outcomes_table,
        (table.name,),
        selector="table_name",
    )


def deletes_from(table: Table) -> RequestKind:
    """Return the request kind for deletes from `table`, validated against the pre-batch state."""
    operator = partial(deletes.delete_rows, table=table)
    actions = (deletes.DELETE_ACTIONS[table],)
    return RequestKind(
        "admin_requests", operator, deletes.delete_outcomes_table_name(table), actions
    )


def filter_unprocessed(
    tables: Tables, outcomes_table: str, requests: DataFrame
) -> DataFrame:
    """Return the requests that are not yet recorded in `outcomes_table`.

    Only outcomes within the batch's ID range are read, so Parquet skips most of the history.
    """
    if outcomes_table not in tables:
        return requests
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
    processed = tables[outcomes_table].filter(
        F.col("request_id").between(min_id, max_id)
    )
    return stage(
        deduplicate_requests(requests).join(processed, "request_id", "left_anti")
    )


def change_for(tables: Tables, kind: RequestKind, feed: DataFrame) -> Change:
    """Compute the change to `tables` from unprocessed requests of `kind` in `feed`, if any."""
    requests = filter_unprocessed(tables, kind.outcomes, feed.filter(kind.selects()))
    if kind.outcomes in tables and requests.isEmpty():
        return Change()
    return kind.operator(tables, requests)


def combined_change(
    tables: Tables, kinds: Iterable[RequestKind], feeds: Mapping[str, DataFrame]
) -> Change:
    """Merge the changes for kinds that write disjoint tables. All read the same snapshot."""
    spark = next(iter(feeds.values())).sparkSession
    tasks = [partial(change_for, tables, kind, feeds[kind.feed]) for kind in kinds]
    return reduce(Change.__or__, run_concurrently(spark, tasks))


def process_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: RequestKind
) -> FeedResult:
    """Apply the feed in `data_dir` to the tables in `out_dir`, initialized from `data_dir`."""
    feed = read_tables(spark, data_dir)[kind.feed]
    warehouse = open_output(spark, data_dir, out_dir)
    updated_tables = warehouse.update(lambda tables: change_for(tables, kind, feed))
    requests = deduplicate_requests(feed.filter(kind.selects()).select("request_id"))
    return FeedResult(requests, updated_tables, updated_tables[kind.outcomes])
