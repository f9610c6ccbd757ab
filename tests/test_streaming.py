"""Tests that streams match their reference SQL regardless of batching, duplicates or restarts."""

from __future__ import annotations

import os
import random
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plateflow import Warehouse, read_tables
from plateflow.functions.times import utc_now
from plateflow.schema import FEEDS, FOLLOW_UP_FEEDS, STORED_TABLES
from plateflow.streaming import checkout, demand, logins, requests, views
from tests.shop import SHOP_TABLES
from tests.support import build_arrow_table, collect_sorted_rows

# These streams assign keys or resolve duplicate emails and payments in request arrival order.
ORDER_DEPENDENT_STREAMS = [
    requests.stream_register_customers,
    requests.stream_place_orders,
    requests.stream_record_payments,
]
ORDER_INDEPENDENT_STREAMS = [
    requests.stream_order_totals,
    views.stream_full_menu,
    views.stream_order_summary,
    demand.stream_item_demand,
    logins.stream_login_failures,
    logins.stream_login_conversion,
]


class FileStreamHarness:
    """Input dataset with stored tables and feed directories that receive one file at a time."""

    def __init__(self, data_dir: Path, tables: dict[str, list]):
        self.path, self._files = str(data_dir), 0
        for name in FEEDS | FOLLOW_UP_FEEDS:
            (data_dir / f"{name}.parquet").mkdir(parents=True)
        for name in STORED_TABLES:
            pq.write_table(
                build_arrow_table(name, tables[name]), data_dir / f"{name}.parquet"
            )

    def deliver(self, feeds: dict[str, list]) -> None:
        self._files += 1
        for name, rows in feeds.items():
            staging_path = Path(self.path, f"{name}.draft")
            pq.write_table(build_arrow_table(name, rows), staging_path)
            os.utime(staging_path, (self._files, self._files))
            staging_path.rename(
                Path(self.path, f"{name}.parquet", f"{self._files}.parquet")
            )


def split_into_three_batches(
    tables: dict[str, list], ordered: bool
) -> list[dict[str, list]]:
    """Split each feed into three batches, duplicating some earlier rows in later batches."""
    rng, batches = random.Random(0), [{}, {}, {}]
    for name in FEEDS:
        rows = (
            sorted(tables[name], key=lambda row: row["request_id"])
            if ordered
            else tables[name]
        )
        for index, batch in enumerate(batches):
            start = len(rows) * index // 3
            end = len(rows) * (index + 1) // 3
            batch[name] = rows[start:end] + rng.sample(rows[:start], start // 4)
    return batches


@contextmanager
def crash_after_commit(monkeypatch) -> Iterator[None]:
    """Fail a stream after the warehouse commit but before Spark checkpoints the batch."""
    original_commit = Warehouse.commit

    def commit_then_crash(warehouse, change):
        original_commit(warehouse, change)
        raise InterruptedError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Warehouse, "commit", commit_then_crash)
        yield


def test_incremental_batches_write_only_changed_rows(spark, tmp_path, out_dir):
    harness = FileStreamHarness(tmp_path / "input", SHOP_TABLES)
    initial_df = requests.stream_order_totals(spark, harness.path, out_dir)
    assert collect_sorted_rows(initial_df) == [(1, 3, 980), (2, 2, 770)]
    harness.deliver({"line_changes": [(1, None, "delete", 5)]})
    after_delete_df = requests.stream_order_totals(spark, harness.path, out_dir)
    assert collect_sorted_rows(after_delete_df) == [(1, 3, 980), (2, 1, 650)]
    for name in ("food_orders", "order_lines"):
        written_files = Path(out_dir, name).glob("v2-*/*.parquet")
        assert sum(pq.read_metadata(file).num_rows for file in written_files) == 1


def test_item_demand_includes_arbitrarily_late_baskets(spark, tmp_path, out_dir):
    harness = FileStreamHarness(tmp_path / "input", SHOP_TABLES)
    recent_ts = datetime(2026, 3, 9, 2)
    late_ts = datetime(2020, 3, 8, 2)
    harness.deliver({"basket_requests": [(1, recent_ts, 1, "4,4", "1,2")]})
    demand.stream_item_demand(spark, harness.path, out_dir)
    harness.deliver({"basket_requests": [(2, late_ts, 1, "4", "5")]})
    demand_df = demand.stream_item_demand(spark, harness.path, out_dir)
    assert collect_sorted_rows(demand_df) == [
        (4, late_ts, 1, 1, 5),
        (4, recent_ts, 1, 1, 3),
    ]


def get_input_rows_by_stage(spark) -> dict[int, int]:
    """Return input row counts by stage ID for recent stages in the driver's status store."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    recent_stages = map(stages.apply, range(min(stages.size(), 400)))
    return {stage.stageId(): stage.inputRecords() for stage in recent_stages}


def test_single_row_incremental_batch_avoids_full_table_scans(spark, tmp_path, out_dir):
    order_count = 200_000
    orders = [(1_000 * n, 1, None, "pending") for n in range(order_count)]
    lines = [(100 * n, 1_000 * (n // 2), 4, 1) for n in range(2 * order_count)]
    harness = FileStreamHarness(
        tmp_path / "input", SHOP_TABLES | {"food_orders": orders, "order_lines": lines}
    )
    status_update = {
        "action": "set_order_status",
        "order_id": 5_000_000,
        "status": "confirmed",
    }
    line_update = dict(
        op="update", order_detail_id=700, order_id=9_000_000, item_id=3, quantity=1
    )
    basket = {"customer_id": 1, "item_ids": "4", "quantities": "2"}
    for job, feed, request in [
        (requests.stream_order_totals, "line_changes", line_update),
        (requests.stream_place_orders, "basket_requests", basket),
        (views.stream_order_summary, "admin_requests", status_update),
    ]:
        for request_id in (1, 2):
            harness.deliver({feed: [{"request_id": request_id, **request}]})
            last_stage_id = max(get_input_rows_by_stage(spark), default=-1)
            job(spark, harness.path, out_dir)
        rows_read = sum(
            count
            for stage_id, count in get_input_rows_by_stage(spark).items()
            if stage_id > last_stage_id
        )
        assert 0 < rows_read < 0.1 * (len(orders) + len(lines)), (
            job.__name__,
            rows_read,
        )


def test_replayed_batch_preserves_original_processing_timestamps(
    spark, tmp_path, out_dir, monkeypatch
):
    harness = FileStreamHarness(tmp_path / "input", SHOP_TABLES)
    started_at = utc_now()
    harness.deliver({"basket_requests": [(1, None, 1, "4", "1")]})
    with crash_after_commit(monkeypatch):
        requests.stream_place_orders(spark, harness.path, out_dir)
    restarted_at = utc_now()
    harness.deliver({"basket_requests": [(2, None, 1, "4", "1")]})
    requests.stream_place_orders(spark, harness.path, out_dir)
    *_, (first_ts,), (second_ts,) = collect_sorted_rows(
        read_tables(spark, out_dir)["food_orders"], "order_date"
    )
    assert started_at < first_ts < restarted_at < second_ts < utc_now()


def test_checkout_pays_each_order_once_regardless_of_arrival_order(
    spark, tmp_path, out_dir, monkeypatch
):
    orphan_rows = {
        "order_lines": [(6, 3, 4, 1, 40)],
        "payments": [(3, 4, None, "failed", 1)],
    }
    harness = FileStreamHarness(
        tmp_path / "input",
        SHOP_TABLES
        | {name: SHOP_TABLES[name] + orphan_rows[name] for name in orphan_rows},
    )
    payments = [
        (1, 12, "cheque"),
        (2, 12, "card "),
        (3, 12, "Cash"),
        (4, 13),
        (5, 99),
        (6, None),
    ]
    payments = [(request_id, None, *rest) for request_id, *rest in payments]
    baskets = [
        (11, None, 1, "4", "2"),
        (12, None, 2, "3,4", "1,1"),
        (13, None, 9),
        (14, None, 1),
    ]
    harness.deliver({"basket_requests": baskets[:1], "basket_payments": payments})
    started_at = utc_now()
    with crash_after_commit(monkeypatch):
        checkout.stream_checkout(spark, harness.path, out_dir)
    assert collect_sorted_rows(spark.table("order_summary"), "order_id") == [
        (1,),
        (2,),
        (5,),
    ]

    restarted_at = utc_now()
    later_payments = [
        payments[1],
        (7, None, 11, None, "Completed"),
        (8, None, 12, "Cash"),
    ]
    harness.deliver({"basket_requests": baskets, "basket_payments": later_payments})
    result_df = checkout.stream_checkout(spark, harness.path, out_dir)
    assert collect_sorted_rows(result_df.drop("order_date", "payment_date")) == [
        (11, 5, "Ada", 80, 1, 7, None, "Completed"),
        (12, 6, "Bo", 160, 2, 2, "card ", "pending"),
        (14, 7, "Ada", 0, 0, None, None, None),
    ]
    (placed_at, paid_at), *_ = collect_sorted_rows(
        result_df, "order_date", "payment_date"
    )
    assert started_at < placed_at < restarted_at < paid_at < utc_now()
    assert spark.table("order_summary").count() == 5
    tables = read_tables(spark, out_dir)
    assert collect_sorted_rows(tables[checkout.WAITING_PAYMENTS], "request_id") == [
        (5,)
    ]
    logs = (
        tables[checkout.RECEIVED_PAYMENTS],
        tables[checkout.BASKET_PAYMENT_OUTCOMES],
    )
    assert [
        collect_sorted_rows(log_df.dropna(subset="reason"), "request_id", "reason")
        for log_df in logs
    ] == [
        [(1, "bad_domain"), (6, "missing_value")],
        [(3, "duplicate_payment"), (4, "no_such_order"), (8, "duplicate_payment")],
    ]


def test_running_stream_processes_new_files(spark, tmp_path, out_dir):
    harness = FileStreamHarness(tmp_path / "input", SHOP_TABLES | {"payments": []})

    def wait_for_version(version: int) -> None:
        deadline = monotonic() + 120
        while Warehouse(spark, out_dir).version < version:
            assert monotonic() < deadline and not future.done()
            sleep(0.2)

    with ThreadPoolExecutor() as pool:
        stream = requests.stream_record_payments
        future = pool.submit(
            stream, spark, harness.path, out_dir, every="200 milliseconds"
        )
        try:
            for order_id in (1, 2):
                harness.deliver({"payment_requests": [(order_id, None, order_id)]})
                wait_for_version(order_id)
                assert read_tables(spark, out_dir)["payments"].count() == order_id
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert collect_sorted_rows(future.result(), "order_id", "amount") == [
            (1, 980),
            (2, 770),
        ]
