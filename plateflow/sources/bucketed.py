"""Catalog copies of the three large tables, bucketed by `order_id`."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from plateflow.tables import Tables

_BUCKETED_TABLES = ("food_orders", "order_lines", "payments")


def save_bucketed(tables: Tables, prefix: str, base_dir: str, buckets: int) -> Tables:
    """Save orders, lines and payments as new catalog tables `<prefix>_<name>`, bucketed by order.

    The shuffle on `order_id` happens once, at write time. The order summary and any SQL that joins
    or groups the returned tables by `order_id` then avoid it.
    """
    readers = {}
    for name in _BUCKETED_TABLES:
        df = tables[name]
        # Unlike a repartition, a rebalance splits partitions skewed by a very large order.
        writer = df.hint("rebalance", buckets, "order_id").write.bucketBy(
            buckets, "order_id"
        )
        writer.sortBy("order_id").saveAsTable(
            f"{prefix}_{name}", path=f"{base_dir}/{name}"
        )
        readers[name] = partial(df.sparkSession.table, f"{prefix}_{name}")
    return replace(tables, readers={**tables.readers, **readers})
