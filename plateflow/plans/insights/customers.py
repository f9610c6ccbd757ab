"""Customer order history, RFM scores and cohort retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateflow.functions.money import money_sum
from plateflow.functions.text import text_equals
from plateflow.functions.times import age_in_days, truncate_to_day, truncate_to_month
from plateflow.operators.running import (
    position,
    previous,
    with_running_aggregates,
    total,
)
from plateflow.operators.views import dated_orders
from plateflow.schema import DEFAULT_AS_OF, MONEY_SUM
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables

_TOP_SCORE = 5


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's dated orders, with days since the previous one and cumulative spend.

    Only completed orders count towards spend.
    """
    history = with_running_aggregates(
        dated_orders(read_tables(spark, data_dir)),
        ["customer_id"],
        ["order_date", "order_id"],
        order_number=position(),
        before=previous(F.struct("order_id", "order_date")),
        spend=total(F.when(text_equals("status", "completed"), F.col("total_amount"))),
    )
    return history.select(
        "order_id",
        "customer_id",
        "order_number",
        F.col("before.order_id").alias("previous_order_id"),
        F.datediff(
            truncate_to_day("order_date"), truncate_to_day("before.order_date")
        ).alias("days_since_previous"),
        F.col("spend").cast(MONEY_SUM).alias("spend_to_date"),
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Score known customers from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the value's quintile among all scored customers. Ties get the same score.
    Only dated, completed orders are included.
    """
    tables = read_tables(spark, data_dir)
    customers = stage(
        dated_orders(tables)
        .filter(text_equals("status", "completed"))
        .groupBy("customer_id")
        .agg(
            F.min(age_in_days("order_date", as_of)).alias("recency_days"),
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("spend"),
        )
        .join(tables["customers"], "customer_id", "left_semi")
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    return customers.withColumns(_build_quintile_scores(customers, metrics))


def _build_quintile_scores(
    df: DataFrame, metrics: dict[str, Column]
) -> dict[str, Column]:
    """Build an exact quintile score expression for each metric, where higher values are better.

    A cumulative count over the metric's histogram gives the minimum value for each score. Only
    these few thresholds are collected, which avoids sorting the input rows.
    """
    values = df.select(
        *[metric.cast(MONEY_SUM).alias(name) for name, metric in metrics.items()]
    )
    histogram = (
        values.unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    ranked = with_running_aggregates(
        stage(histogram), ["merit"], ["value"], up_to=total(F.col("count"))
    )
    count_below = F.col("up_to") - F.col("count")
    score = 1 + F.call_function(
        "div", count_below * _TOP_SCORE, F.lit(max(df.count(), 1))
    )
    thresholds = ranked.groupBy("merit", score).agg(F.min("value"))
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, quintile, min_value in sorted(thresholds.collect()):
        scores[name] = F.when(metrics[name] >= F.lit(min_value), quintile).otherwise(
            scores[name]
        )
    return scores


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month.

    Cancelled orders are excluded. Each customer's month set and each cohort's window partition
    are bounded by the number of calendar months, regardless of order volume.
    """
    customer_months = (
        dated_orders(read_tables(spark, data_dir))
        .filter(~text_equals("status", "cancelled"))
        .groupBy("customer_id")
        .agg(F.collect_set(truncate_to_month("order_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_customers") / cohort_size,
        }
    )
