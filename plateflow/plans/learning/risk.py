"""Payment failure and order cancellation prediction.

Both jobs train a logistic regression on rows before a cutoff and score the rows on or after it.
The label of a scored row is returned for evaluation and is never used by the model.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.functions.text import text_in, text_equals
from plateflow.functions.times import timestamp_literal
from plateflow.operators.joins import lookup_join
from plateflow.operators.views import dated_orders
from plateflow.plans.learning.features import (
    DEFAULT_CUTOFF,
    log_scale,
    time_of_day,
    with_basket_features,
)
from plateflow.schema import PAYMENT_METHODS
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables

_GRID_STEP = 0.1
_REGULARIZATION = 1e-4
_MIN_PROBABILITY = 1e-6

# Weight, in orders, of the global rate used to smooth customer and restaurant target encodings.
_PRIOR_ORDERS = 25


def predict_payment_failure(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the failure probability of settled payments on or after `cutoff`.

    The features are the payment method, amount and time of day.
    """
    is_settled = (
        text_in("payment_status", ["completed", "failed"])
        & F.col("payment_date").isNotNull()
    )
    payments = read_tables(spark, data_dir)["payments"].filter(is_settled)
    payments = payments.withColumns(
        {
            "outcome": text_equals("payment_status", "failed"),
            "is_past": F.col("payment_date") < timestamp_literal(cutoff),
        }
    )
    features = [
        *[text_equals("payment_method", method) for method in PAYMENT_METHODS],
        log_scale("amount"),
        *time_of_day("payment_date"),
    ]
    scored = _fit_and_predict(payments, "payment_id", features)
    return scored.toDF("payment_id", "failed", "failure_probability")


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of closed orders on or after `cutoff`.

    The features are the time of day, total, line count, and pre-cutoff cancellation rates of the
    customer and the main restaurant.
    """
    tables = read_tables(spark, data_dir)
    closed_orders = dated_orders(tables).filter(
        text_in("status", ["completed", "cancelled"])
    )
    orders = stage(
        with_basket_features(tables, closed_orders).withColumns(
            {
                "outcome": text_equals("status", "cancelled"),
                "is_past": F.col("order_date") < timestamp_literal(cutoff),
            }
        )
    )
    cancelled_count, total_count = (
        orders.filter("is_past").agg(F.count_if("outcome"), F.count("*")).first()
    )
    global_rate = _smoothed_rate(cancelled_count, total_count)
    for key in ("customer_id", "restaurant_id"):
        orders = _with_target_encoding(orders, key, global_rate)
    features = [
        F.col("customer_id_record"),
        F.col("restaurant_id_record"),
        log_scale("total_amount"),
        log_scale("line_count"),
        *time_of_day("order_date"),
    ]
    return _fit_and_predict(orders, "order_id", features).toDF(
        "order_id", "cancelled", "cancel_probability"
    )


def _smoothed_rate(positive_count: int, total_count: int) -> float:
    return (positive_count + 1) / (total_count + 2)


def _with_target_encoding(df: DataFrame, key: str, global_rate: float) -> DataFrame:
    """Add `<key>_record`: the smoothed log odds of the outcome in training rows with the same key.

    Each training row is excluded from its own encoding (leave-one-out) to prevent target leakage.
    """
    training_groups = df.filter("is_past").groupBy(key)
    group_counts = training_groups.agg(
        F.count_if("outcome").alias("hits"), F.count("*").alias("seen")
    )
    positive_count = coalesce_zero(
        F.col("hits") - (F.col("is_past") & F.col("outcome")).cast("int")
    )
    total_count = coalesce_zero(F.col("seen") - F.col("is_past").cast("int"))
    rate = (positive_count + _PRIOR_ORDERS * global_rate) / (
        total_count + _PRIOR_ORDERS
    )
    joined = lookup_join(df, group_counts, key, "left")
    return joined.withColumn(f"{key}_record", F.log(rate / (1 - rate))).drop(
        "hits", "seen"
    )


def _fit_and_predict(df: DataFrame, key: str, features: list[Column]) -> DataFrame:
    """Train on `is_past` rows and return the key, outcome and predicted probability of the rest.

    Features are binned and weighted by row count, so each training iteration reads a table of
    bounded size rather than the full history. If the training data lacks either class, no model
    is fitted and all rows get the smoothed global rate.
    """
    numeric_features = [coalesce_zero(feature.cast("double")) for feature in features]
    feature_bins = F.array(
        *[F.rint(feature / _GRID_STEP) * _GRID_STEP for feature in numeric_features]
    ).alias("cell")
    bin_counts = stage(df.filter("is_past").groupBy(feature_bins, "outcome").count())
    class_counts = dict(bin_counts.groupBy("outcome").sum("count").collect())
    test_df = df.filter(~F.col("is_past"))
    if len(class_counts) < 2:
        global_rate = _smoothed_rate(
            class_counts.get(True, 0), sum(class_counts.values())
        )
        return test_df.select(key, "outcome", F.lit(global_rate))

    train_df = bin_counts.withColumns(
        {
            "features": array_to_vector(F.col("cell")),
            "label": F.col("outcome").cast("double"),
        }
    )
    model = LogisticRegression(regParam=_REGULARIZATION, weightCol="count").fit(
        train_df
    )
    probability = vector_to_array(F.col("probability"))[1]
    clipped_probability = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    predictions = model.transform(
        test_df.withColumn("features", array_to_vector(F.array(*numeric_features)))
    )
    return predictions.select(key, "outcome", clipped_probability)
