"""Convert baskets into orders with priced order lines.

A basket holds two parallel comma-separated lists: item ids and quantities.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.money import (
    to_money,
    line_amount,
    coalesce_zero,
    overflows_money_type,
)
from plateflow.functions.parsing import split_list, parse_integer_token
from plateflow.functions.rules import first_failure_reason
from plateflow.functions.times import timestamp_literal
from plateflow.operators.joins import (
    flag_missing_keys,
    filter_by_request_keys,
    prefilter_by_request_keys,
)
from plateflow.operators.pricing import TOTALS, with_prices, with_totals
from plateflow.operators.requests import (
    accepted,
    nullify_rejected_columns,
    is_accepted,
    stage_with_last_keys,
)
from plateflow.operators.running import with_running_aggregates, total
from plateflow.schema import ID, INT, MONEY
from plateflow.sources.scratch import stage
from plateflow.tables import Change, Tables

BASKET_OUTCOMES = "basket_outcomes"

# Customer-facing confirmation message for an accepted basket.
PLACED_MESSAGE = "Order placed successfully"


def zip_basket_tokens() -> Column:
    """Zip a basket's item and quantity lists, padding the shorter one with nulls."""
    return F.arrays_zip(
        split_list("item_ids").alias("item_token"),
        split_list("quantities").alias("quantity_token"),
    )


def explode_basket_tokens(
    baskets_df: DataFrame, blank_is_zero: bool = True
) -> DataFrame:
    """Explode baskets to one row per list position, with raw tokens, parsed values and `paired`."""
    passthrough_cols = baskets_df.drop("item_ids", "quantities").columns
    tokens_df = baskets_df.select(
        *passthrough_cols, F.posexplode(zip_basket_tokens()).alias("offset", "tokens")
    )
    tokens_df = tokens_df.select(
        *passthrough_cols, (F.col("offset") + 1).alias("position"), "tokens.*"
    )
    return tokens_df.withColumns(
        {
            "item_id": parse_integer_token("item_token", ID, blank_is_zero),
            "quantity": parse_integer_token("quantity_token", INT, blank_is_zero),
            "paired": F.col("item_token").isNotNull()
            & F.col("quantity_token").isNotNull(),
        }
    )


def explode_basket_pairs(
    baskets_df: DataFrame, blank_is_zero: bool = True
) -> DataFrame:
    """Explode baskets into item-quantity pairs, ignoring extra entries in the longer list."""
    return (
        explode_basket_tokens(baskets_df, blank_is_zero).filter("paired").drop("paired")
    )


def validate_baskets(tables: Tables, requests: DataFrame) -> DataFrame:
    """Add each basket's rejection `reason`, `line_count` and `total_amount`.

    A single invalid pair rejects the whole basket.
    """
    raw_baskets_df = requests.select(
        "request_id", "customer_id", "item_ids", "quantities"
    )
    # Unlike `deduplicate_requests`, this partitions by request_id, so the aggregation and join
    # below can reuse the partitioning.
    baskets_df = raw_baskets_df.dropDuplicates(["request_id"])
    pairs_df = with_prices(
        explode_basket_pairs(baskets_df), _prefilter_menu_items(tables, requests)
    )
    summaries_df = pairs_df.groupBy("request_id").agg(
        F.bool_or(F.col("item_id").isNull() | F.col("quantity").isNull()).alias(
            "bad_token"
        ),
        F.bool_or(F.col("quantity") < 1).alias("bad_quantity"),
        F.bool_or(F.col("price").isNull()).alias("unknown_item"),
        F.bool_or(overflows_money_type(line_amount())).alias("line_overflow"),
        F.count("*").alias("line_count"),
        F.sum(to_money(line_amount())).alias("amount"),
    )
    joined_df = baskets_df.join(summaries_df, "request_id", "left")
    reason = first_failure_reason(
        ("unknown_customer", F.col("unknown_customer")),
        ("bad_token", F.col("bad_token")),
        ("bad_quantity", F.col("bad_quantity")),
        ("unknown_item", F.col("unknown_item")),
        ("overflow", F.col("line_overflow") | overflows_money_type(F.col("amount"))),
    )
    customers_df = filter_by_request_keys(tables["customers"], requests, "customer_id")
    validated_df = flag_missing_keys(
        joined_df, customers_df, "customer_id", "unknown_customer"
    ).select(
        *baskets_df.columns,
        reason.alias("reason"),
        coalesce_zero("line_count").alias("line_count"),
        to_money(coalesce_zero("amount")).alias("total_amount"),
    )
    return nullify_rejected_columns(validated_df, ["line_count", "total_amount"])


def place_orders(tables: Tables, requests: DataFrame, as_of: datetime | None) -> Change:
    """Create a pending order with priced lines for each valid basket. No payment is created.

    If every basket is rejected, no order lines change, so repricing is skipped.
    """
    validated_df, last_order_id, last_line_id = stage_with_last_keys(
        validate_baskets(tables, requests), tables, "food_orders", "order_lines"
    )
    keyed_df = stage(_with_surrogate_keys(validated_df, last_order_id, last_line_id))
    message = F.when(is_accepted(), PLACED_MESSAGE).alias("message")
    outcomes_df = keyed_df.select(
        "request_id", "order_id", "reason", message, "line_count", "total_amount"
    )
    outcome_change = Change(appended={BASKET_OUTCOMES: outcomes_df})
    accepted_df = accepted(keyed_df)
    last_keys = accepted_df.agg(
        F.max("order_id").alias("food_orders"),
        F.max(F.col("line_key_before") + F.col("line_count")).alias("order_lines"),
    ).first()
    if last_keys.food_orders is None:
        return outcome_change

    orders_df = accepted_df.withColumns(
        {"order_date": timestamp_literal(as_of), "status": F.lit("pending")}
    )
    line_key = F.col("line_key_before") + F.col("position")
    lines_df = explode_basket_pairs(accepted_df).withColumn("order_detail_id", line_key)
    if TOTALS in tables.fresh:
        lines_df = with_prices(lines_df, _prefilter_menu_items(tables, accepted_df))
        lines_df = lines_df.withColumn("subtotal", to_money(line_amount()))
        # A new order's total only needs recomputing if existing orphan lines reference its key.
        orphan_lines_df = tables["order_lines"].filter(
            F.col("order_id") > last_order_id
        )
        recompute_df = None if orphan_lines_df.isEmpty() else orphan_lines_df
    else:
        lines_df = lines_df.withColumn("subtotal", F.lit(None).cast(MONEY))
        recompute_df = orders_df
    insert_change = Change(appended={"food_orders": orders_df, "order_lines": lines_df})
    return with_totals(
        tables,
        outcome_change | insert_change | Change(last_keys=last_keys.asDict()),
        recompute_df,
    )


def _with_surrogate_keys(
    validated_df: DataFrame, last_order_id: int, last_line_id: int
) -> DataFrame:
    numbered_df = with_running_aggregates(
        validated_df,
        [],
        ["request_id"],
        order_id=total(is_accepted().cast("long")),
        line_key_before=total(F.col("line_count")),
    )
    return numbered_df.withColumns(
        {
            "order_id": F.when(is_accepted(), F.col("order_id") + last_order_id),
            "line_key_before": F.col("line_key_before")
            - F.col("line_count")
            + last_line_id,
        }
    )


def _prefilter_menu_items(tables: Tables, baskets_df: DataFrame) -> DataFrame:
    return prefilter_by_request_keys(
        tables["menu_items"], explode_basket_pairs(baskets_df), "item_id"
    )
