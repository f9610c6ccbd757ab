from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from plateflow.catalog import discover_jobs
from plateflow.cli import build_parser, main
from tests.shop import SHOP_TABLES
from tests.support import collect_sorted_rows, write_dataset


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in discover_jobs())


def test_options_are_parsed_to_parameter_types():
    argv = [
        "browse_menu",
        "data",
        "--categories",
        "soups",
        "wraps",
        "--max-price",
        "9.99",
    ]
    options = build_parser().parse_args(argv)
    assert options.categories == ["soups", "wraps"]
    assert (options.max_price, options.page_size) == (Decimal("9.99"), 20)
    assert (
        build_parser().parse_args(["place_orders", "data", "--as-of", "now"]).as_of
        is None
    )


def test_placed_order_appears_in_order_summary(spark, tmp_path, out_dir, capsys):
    feeds = {"basket_requests": [(1, None, 2, "4,3", "2,1")]}
    data_dir = write_dataset(tmp_path / "input", SHOP_TABLES | feeds)
    main(
        ["place_orders", data_dir, "--out-dir", out_dir, "--as-of", "2026-02-01T09:30"]
    )
    assert "Order placed successfully" in capsys.readouterr().out
    main(["order_summary", out_dir, "--result", str(tmp_path / "report")])
    report = spark.read.parquet(str(tmp_path / "report")).filter("order_id = 3")
    assert collect_sorted_rows(report, "order_date", "total_amount") == [
        (datetime(2026, 2, 1, 9, 30), 200)
    ]
