"""Anomaly detection for orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.barriers import optimizer_barrier
from plateflow.functions.money import coalesce_zero
from plateflow.functions.times import seconds_between
from plateflow.operators.joins import lookup_join
from plateflow.plans.learning.features import with_basket_features
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables
from plateflow.tables import Tables

_PEER_GROUP_KEYS = ("customer_id", "restaurant_id")
_OUTPUT_COLUMNS = ("order_id", *_PEER_GROUP_KEYS, "order_date", "total_amount")
_MEASURES = ("quantity", "total", "time_of_day", "payment_amount", "payment_time")

# Weight, in orders, of the global prior used to smooth customer and restaurant statistics.
_PRIOR_ORDERS = 10

# Variance floor, so small differences in a near-constant measure are not flagged as outliers.
_MIN_VARIANCE = 0.01


def flag_unusual_orders(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5
) -> DataFrame:
    """Flag orders that are outliers for both their customer and their restaurant.

    Five measures are scored: the largest quantity, the total, the time of day, the amount charged
    relative to the total, and the payment delay. Each gets the smaller of its absolute customer and
    restaurant z-scores, so a caterer's usual bulk order, or an expensive meal at an expensive
    restaurant, is not flagged. `anomaly_score` is the highest score, and `reasons` lists the
    measures that reach `threshold`.
    """
    orders = stage(_compute_order_measures(read_tables(spark, data_dir)))
    global_moments = orders.agg(
        *[
            F.struct(F.avg(name), F.avg(F.pow(name, 2))).alias(name)
            for name in _MEASURES
        ]
    ).first()
    with_z_scores = orders
    for key in _PEER_GROUP_KEYS:
        group_stats = orders.groupBy(key).agg(
            F.struct(*map(_moments, _MEASURES)).alias("norm")
        )
        z_scores = {
            f"{key}_{name}": _leave_one_out_z_score(name, global_moments[name])
            for name in _MEASURES
        }
        with_z_scores = (
            lookup_join(with_z_scores, group_stats, key, "left")
            .withColumns(z_scores)
            .drop("norm")
        )

    scores = {
        name: F.least(*[f"{key}_{name}" for key in _PEER_GROUP_KEYS])
        for name in _MEASURES
    }
    scored = with_z_scores.withColumns(scores).withColumn(
        "scores", optimizer_barrier(F.struct(*_MEASURES))
    )
    scored = scored.select(*_OUTPUT_COLUMNS, "scores.*")
    reasons = [F.when(F.col(name) >= threshold, name) for name in _MEASURES]
    return scored.filter(F.greatest(*_MEASURES) >= threshold).select(
        *_OUTPUT_COLUMNS,
        F.greatest(*_MEASURES).alias("anomaly_score"),
        F.concat_ws(",", *reasons).alias("reasons"),
    )


def _compute_order_measures(tables: Tables) -> DataFrame:
    """Compute log-scaled measures for each order; a measure is null if its inputs are missing."""
    charges = tables["payments"].groupBy("order_id")
    charges = charges.agg(
        F.sum("amount").alias("charged"), F.min("payment_date").alias("paid_at")
    )
    orders = with_basket_features(tables, tables["food_orders"]).join(
        charges, "order_id", "left"
    )
    delay_hours = seconds_between(F.col("order_date"), F.col("paid_at")) / 3600
    return orders.select(
        *_OUTPUT_COLUMNS,
        F.asinh("max_quantity").alias("quantity"),
        F.asinh("total_amount").alias("total"),
        _hour_rarity(tables["food_orders"]).alias("time_of_day"),
        (F.asinh("charged") - F.asinh("total_amount")).alias("payment_amount"),
        F.asinh(delay_hours).alias("payment_time"),
    )


def _hour_rarity(orders: DataFrame) -> Column:
    """Return the negative log frequency of the order's hour, which avoids midnight wraparound."""
    hour = F.hour("order_date")
    counts = dict(orders.groupBy(hour).count().collect())
    return -F.log(F.get(F.lit([float(counts.get(h, 0)) for h in range(24)]), hour))


def _moments(measure: str) -> Column:
    return F.struct(
        F.count(measure).alias("count"),
        F.sum(measure).alias("sum"),
        F.sum(F.pow(measure, 2)).alias("squares"),
    ).alias(measure)


def _leave_one_out_z_score(measure: str, global_moments: Row) -> Column:
    """Return the absolute z-score against the peer group's other orders.

    The current order is excluded so that an outlier cannot skew its own baseline.
    """
    value = F.col(measure)
    group_stats = F.col("norm")[measure]
    prior_sum, prior_squares = (
        _PRIOR_ORDERS * (moment or 0.0) for moment in global_moments
    )
    count = coalesce_zero(group_stats["count"] - 1) + _PRIOR_ORDERS
    mean = (coalesce_zero(group_stats["sum"] - value) + prior_sum) / count
    mean_square = (
        coalesce_zero(group_stats["squares"] - value * value) + prior_squares
    ) / count
    return F.abs(value - mean) / F.sqrt(
        F.greatest(mean_square - mean * mean, F.lit(_MIN_VARIANCE))
    )
