"""Tests for warehouse publishing: atomic commits, incremental writes, idempotency and cleanup."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from plateflow import Change, Merge, Warehouse, read_tables
from plateflow.plans.accounts.signup import register_customers
from plateflow.plans.orders.placing import place_orders
from plateflow.plans.orders.totals import apply_line_changes
from plateflow.plans.orders.tracking import order_summary
from plateflow.plans.payments.recording import record_payments
from plateflow.plans.upkeep.deletes import delete_orders
from plateflow.plans.upkeep.inserts import insert_restaurants
from plateflow.sources import warehouse as publishing
from plateflow.sources.scratch import (
    scratch_scope,
    get_shared_dir,
    run_concurrently,
    stage,
    staged,
)
from tests.shop import SHOP_TABLES
from tests.support import collect_sorted_rows, write_dataset


@pytest.fixture
def shop_dir(tmp_path) -> str:
    return write_dataset(tmp_path / "in put", SHOP_TABLES)


def create_note_df(spark, key: int, text: str, removed: bool = False):
    columns = [
        F.lit(key).alias("key"),
        F.lit(text).alias("text"),
        F.lit(removed).alias("removed"),
    ]
    return spark.range(0, 1, numPartitions=1).select(*columns)


def test_failed_commit_publishes_no_tables(spark, shop_dir, out_dir):
    warehouse = Warehouse(spark, out_dir, shop_dir)
    tables = warehouse.commit(
        Change(replaced={"payments": warehouse.tables["payments"]})
    )
    failing_df = tables["order_lines"].filter(
        F.assert_true(F.col("quantity") < 4).isNull()
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.commit(
            Change({"payments": tables["payments"].limit(0), "order_lines": failing_df})
        )
    for name in ("payments", "order_lines"):
        assert (
            collect_sorted_rows(read_tables(spark, out_dir)[name]) == SHOP_TABLES[name]
        )


def test_concurrent_writer_cannot_overwrite_committed_version(spark, out_dir):
    first_writer = Warehouse(spark, out_dir)
    second_writer = Warehouse(spark, out_dir)
    first_writer.commit(Change({"notes": create_note_df(spark, 1, "first")}))
    with pytest.raises(FileExistsError):
        second_writer.commit(Change({"notes": create_note_df(spark, 1, "second")}))
    assert collect_sorted_rows(read_tables(spark, out_dir)["notes"], "text") == [
        ("first",)
    ]


@pytest.mark.parametrize("share, kept", [(100, [1, 6, 7, 8]), (0.25, [7, 8])])
def test_increments_are_applied_in_order_and_compacted(
    spark, out_dir, monkeypatch, share, kept
):
    monkeypatch.setattr(publishing, "MAX_INCREMENTS", 2)
    monkeypatch.setattr(publishing, "FOLDING_SHARE", share)
    changes = [(1, "a"), (2, "b"), (1, "c"), (2, "", True)]
    changes += [(3, "d"), (1, "", True), (2, "e"), (3, "f")]
    warehouse = Warehouse(spark, out_dir)
    for change in changes:
        note_df = create_note_df(spark, *change)
        warehouse.commit(
            Change(appended={"log": note_df}, merged={"notes": Merge(note_df, ["key"])})
        )
    tables = read_tables(spark, out_dir)
    assert collect_sorted_rows(tables["notes"]) == [(2, "e"), (3, "f")]
    assert collect_sorted_rows(tables["log"], "key", "text") == sorted(
        change[:2] for change in changes
    )
    assert (
        sorted(int(path.name[1]) for path in Path(out_dir, "notes").iterdir()) == kept
    )


def test_cleanup_preserves_versions_from_previous_runs(spark, out_dir):
    Warehouse(spark, out_dir).commit(
        Change({"notes": create_note_df(spark, 0, "earlier run")})
    )
    warehouse = Warehouse(spark, out_dir)
    for key in range(1, 4):
        warehouse.commit(Change({"notes": create_note_df(spark, key, "this run")}))
    versions = sorted(path.name[:2] for path in Path(out_dir, "notes").iterdir())
    assert versions == ["v1", "v3", "v4"]


def test_combining_changes_to_same_table_raises(spark):
    append_change = Change(appended={"notes": create_note_df(spark, 1, "a")})
    with pytest.raises(ValueError, match="notes"):
        append_change | append_change


@pytest.mark.parametrize(
    "job",
    [
        place_orders,
        register_customers,
        record_payments,
        apply_line_changes,
        insert_restaurants,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, out_dir, job):
    first_run_rows = collect_sorted_rows(job(spark, awkward_dir, out_dir))
    assert collect_sorted_rows(job(spark, awkward_dir, out_dir)) == first_run_rows
    assert Warehouse(spark, out_dir).version == 1


def test_chained_jobs_share_state_and_do_not_reuse_deleted_keys(
    spark, tmp_path, out_dir
):
    basket = (1, None, 1, "4", "1")
    delete_request = {"request_id": 1, "action": "delete_order", "order_id": 3}
    first_batch = SHOP_TABLES | {
        "basket_requests": [basket],
        "admin_requests": [delete_request],
    }
    first_batch = write_dataset(tmp_path / "monday", first_batch)
    place_orders(spark, first_batch, out_dir)
    assert collect_sorted_rows(
        delete_orders(spark, out_dir, str(tmp_path / "next"))
    ) == [(3, "deleted", 1)]

    second_batch = write_dataset(
        tmp_path / "tuesday", {"basket_requests": [basket, (2, *basket[1:])]}
    )
    outcomes_df = place_orders(spark, second_batch, str(tmp_path / "next"))
    assert collect_sorted_rows(outcomes_df, "request_id", "order_id") == [
        (1, 3),
        (2, 4),
    ]
    lines_df = read_tables(spark, str(tmp_path / "next"))["order_lines"]
    assert collect_sorted_rows(lines_df) == [
        *SHOP_TABLES["order_lines"],
        (7, 4, 4, 1, 40),
    ]


def test_published_view_reflects_commits_from_other_jobs(spark, tmp_path, out_dir):
    data_dir = write_dataset(
        tmp_path / "in", SHOP_TABLES | {"basket_requests": [(1, None, 1, "4", "1")]}
    )
    record_payments(spark, data_dir, out_dir)
    assert order_summary(spark, out_dir).count() == 2
    place_orders(spark, data_dir, out_dir)
    assert collect_sorted_rows(spark.table("order_summary"), "total_amount") == [
        (40,),
        (770,),
        (980,),
    ]


def test_staged_function_cleans_up_intermediate_tables(spark):
    @staged
    def stage_and_transform():
        return stage(create_note_df(spark, 1, "a")).drop("removed")

    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_dirs = set(shared_dir.glob("stage-*"))
    assert collect_sorted_rows(stage_and_transform()) == [(1, "a")]
    assert len(set(shared_dir.glob("stage-*")) - existing_dirs) == 1


def test_staged_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (staged_df,) = run_concurrently(
            spark, [lambda: stage(create_note_df(spark, 1, "a"))]
        )
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert (
            staged_file.is_relative_to(urlparse(get_shared_dir(spark)).path)
            and staged_file.exists()
        )
    assert not staged_file.parent.exists()


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
