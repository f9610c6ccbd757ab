"""Customer segmentation with k-means."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.text import text_equals
from plateflow.functions.times import age_in_days, timestamp_literal
from plateflow.schema import DEFAULT_AS_OF
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables

_RFM_FEATURES = ["recency_days", "order_count", "mean_total"]
_MAX_ITERATIONS = 40
_MAX_STARTS = 10

# K-means converges when no centroid moves further than this many standard deviations.
_TOLERANCE = 5e-3


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM).

    Only completed orders with a positive total are included. The three features are log-scaled
    and standardized so that none dominates the others.
    """
    is_eligible = (
        (F.col("order_date") < timestamp_literal(as_of))
        & (F.col("total_amount") > 0)
        & text_equals("status", "completed")
    )
    total_cents = F.sum(F.col("total_amount") * 100).cast("double")
    customers = stage(
        read_tables(spark, data_dir)["food_orders"]
        .filter(is_eligible)
        .groupBy("customer_id")
        .agg(
            F.min(age_in_days("order_date", as_of)).alias("recency_days"),
            F.count("*").alias("order_count"),
            (total_cents / (F.count("*") * 100)).alias("mean_total"),
        )
    )
    # Deduplicate feature vectors into weighted points so that the initial centroids are distinct.
    points = stage(
        customers.groupBy(*_RFM_FEATURES).agg(F.count("*").alias("customers"))
    )
    num_clusters = min(segments, points.count())
    if num_clusters < 2:
        return customers.withColumn("segment", F.lit(0))
    features = _standardize_features(customers)
    model = _fit_kmeans(points.withColumn("features", features), num_clusters)
    return model.transform(customers.withColumn("features", features)).drop("features")


def _standardize_features(customers: DataFrame) -> Column:
    log_features = [F.log1p(name) for name in _RFM_FEATURES]
    moments = customers.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=num_clusters,
        weightCol="customers",
        predictionCol="segment",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    for seed in range(_MAX_STARTS):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model
