"""Daily order forecasts for restaurants."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.functions.times import truncate_to_day
from plateflow.operators.views import dated_orders, restaurant_orders
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables

# Market-wide volume supports a short half-life. Sparser per-restaurant data needs a longer one.
_MARKET_HALF_LIFE_DAYS = 21
_SHARE_HALF_LIFE_DAYS = 60
_DAYS_PER_WEEK = 7


def forecast_restaurant_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 12, 18),
    days: int = 14,
) -> DataFrame:
    """Forecast each restaurant's daily orders starting at `first_day`, alongside actual counts.

    The forecast is the restaurant's recent market share times the recent market-wide order volume
    for that weekday. Most restaurants have too few orders to estimate their own weekly
    seasonality, so the market's is used. Only days before `first_day` are used for training.
    """
    tables = read_tables(spark, data_dir)
    daily_counts = stage(
        restaurant_orders(tables, dated_orders(tables))
        .groupBy("restaurant_id", truncate_to_day("order_date").alias("day"))
        .agg(F.count("*").alias("orders"))
    )
    age_days = F.datediff(F.lit(first_day), "day")
    history = daily_counts.withColumn("age", age_days).filter(F.col("age") > 0)
    weighted_orders = F.sum(
        F.col("orders") * F.pow(0.5, F.col("age") / _SHARE_HALF_LIFE_DAYS)
    )
    market_share = F.col("recent_orders") / (
        history.agg(weighted_orders).first()[0] or 1.0
    )

    horizon = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days - 1)))
    forecasts = (
        history.groupBy("restaurant_id")
        .agg(weighted_orders.alias("recent_orders"))
        .withColumn("day", F.explode(horizon))
    )
    actuals = daily_counts.filter(F.col("day") >= first_day)
    return forecasts.join(actuals, ["restaurant_id", "day"], "left").select(
        "restaurant_id",
        F.col("day").alias("forecast_day"),
        (
            market_share * F.get(_market_ewma_by_weekday(history), F.weekday("day"))
        ).alias("predicted_orders"),
        coalesce_zero("orders").alias("actual_orders"),
    )


def _market_ewma_by_weekday(history: DataFrame) -> Column:
    """Return the exponentially weighted mean of market-wide orders per weekday, Monday to Sunday.

    A weekday's weights sum to 1 over all earlier weeks, so days without orders count as 0.
    """
    weekly_decay = 0.5 ** (_DAYS_PER_WEEK / _MARKET_HALF_LIFE_DAYS)
    weeks_ago = F.floor((F.col("age") - 1) / _DAYS_PER_WEEK)
    weight = (1 - weekly_decay) * F.pow(weekly_decay, weeks_ago)
    weekday_stats = history.groupBy(F.weekday("day")).agg(
        F.sum(F.col("orders") * weight), F.max("age")
    )
    means = [0.0] * _DAYS_PER_WEEK
    max_age_days = _DAYS_PER_WEEK
    for weekday, mean, age_days in weekday_stats.collect():
        means[weekday], max_age_days = mean, max(max_age_days, age_days)
    observed_weight = 1 - weekly_decay ** (max_age_days / _DAYS_PER_WEEK)
    return F.lit([mean / observed_weight for mean in means])
