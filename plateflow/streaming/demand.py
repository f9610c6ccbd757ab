"""Hourly demand per item, as a stateful aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.parsing import parse_integer_token
from plateflow.functions.times import ntz_to_timestamp, timestamp_to_ntz
from plateflow.operators.baskets import zip_basket_tokens
from plateflow.operators.joins import filter_by_request_keys
from plateflow.schema import ID, INT
from plateflow.sources.feeds import stream_feed
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import open_output
from plateflow.streaming.runner import run_stream
from plateflow.tables import Change, Merge, Tables

ITEM_DEMAND = "item_demand"


def stream_item_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the basket count and requested units per menu item and hour.

    Invalid item/quantity pairs are skipped without affecting the rest of the basket. Spark's state
    store holds the request ids and counts. Each batch upserts the totals of the affected hours, so
    replays are idempotent. There is no watermark, so state is never evicted; use the RocksDB state
    store, as `build_session` does.
    """

    def build_change(tables: Tables, totals: DataFrame) -> Change:
        totals = stage(totals)
        items = filter_by_request_keys(tables["menu_items"], totals, "item_id").select(
            "item_id", "restaurant_id"
        )
        demand = totals.join(items, "item_id").select(
            "item_id", "hour_start", "restaurant_id", "basket_count", "units"
        )
        return Change(merged={ITEM_DEMAND: Merge(demand, ["item_id", "hour_start"])})

    baskets = stream_feed(spark, data_dir, "basket_requests", files_per_batch)
    baskets = baskets.dropna(subset="requested_at").withColumn(
        "sent", ntz_to_timestamp("requested_at")
    )
    hourly_totals = (
        baskets.dropDuplicates(["request_id"])
        .select("sent", _valid_item_pairs().alias("pairs"))
        .select(
            "sent", F.inline(F.concat("pairs", _distinct_item_markers(F.col("pairs"))))
        )
        .groupBy("item_id", F.window("sent", "1 hour"))
        .agg(
            F.count_if(F.col("units") == 0).alias("basket_count"),
            F.sum("units").alias("units"),
        )
        .withColumn("hour_start", timestamp_to_ntz("window.start"))
        .drop("window")
    )
    warehouse = open_output(spark, data_dir, out_dir)
    return run_stream(warehouse, ITEM_DEMAND, hourly_totals, build_change, every)[
        ITEM_DEMAND
    ]


def _valid_item_pairs() -> Column:
    def parse_pair(tokens: Column) -> Column:
        return F.struct(
            parse_integer_token(tokens["item_token"], ID, blank_is_zero=False).alias(
                "item_id"
            ),
            parse_integer_token(tokens["quantity_token"], INT).alias("units"),
        )

    pairs = F.transform(zip_basket_tokens(), parse_pair)
    return F.filter(
        pairs, lambda pair: pair["item_id"].isNotNull() & (pair["units"] > 0)
    )


def _distinct_item_markers(pairs: Column) -> Column:
    """Return a zero-unit marker per distinct item. Counting markers replaces a distinct count."""
    items = F.array_distinct(pairs["item_id"])
    return F.transform(
        items, lambda item: F.struct(item.alias("item_id"), F.lit(0).alias("units"))
    )
