"""Tests for counting keys in partitions of bounded size."""

from __future__ import annotations

import re

from plateflow.operators import constraints
from plateflow.plans.integrity.stored import check_primary_key
from tests.support import assert_matches_spec, collect_sorted_rows, write_dataset
from tests.test_query_plans import get_query_plan


def test_repartition_scales_with_key_count_and_excludes_hot_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(constraints, "KEYS_PER_TASK", 100, raising=False)
    keys = [*range(1, 6_000), 7, *[42] * 900, *[None] * 150]
    tables = {"order_lines": [(key,) for key in keys], "payments": [(42,), (7,)]}
    data_dir = write_dataset(tmp_path, tables)
    report = check_primary_key(spark, data_dir)
    plan = get_query_plan(report)

    partition_counts = re.findall(r"key#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)
    assert partition_counts == [str(max(71, spark.sparkContext.defaultParallelism))]
    assert re.search(r"NOT \(order_detail_id#\d+L = 42\)", plan)
    assert ("order_lines", 7_050, 150, 2, 901, 5_999) in collect_sorted_rows(report)
    assert_matches_spec(report, check_primary_key, data_dir)
