"""Delivery reliability metrics for the request feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.times import seconds_between
from plateflow.operators.joins import union_all
from plateflow.operators.running import running_max, with_running_aggregates
from plateflow.schema import FEEDS
from plateflow.sources.scratch import stage
from plateflow.sources.warehouse import read_tables


def request_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, undated and late request counts and the maximum lateness for each feed.

    Lateness is how far a request's event time lags the latest event time seen so far. The maximum
    lateness is the smallest watermark delay a stream would need to avoid dropping data.
    """
    tables = read_tables(spark, data_dir)
    deliveries = union_all(
        tables[name].select(F.lit(name).alias("feed"), "request_id", "requested_at")
        for name in FEEDS
    )
    requests = stage(deliveries.groupBy(*deliveries.columns).count())
    with_max_time = with_running_aggregates(
        requests, ["feed"], ["request_id"], newest=running_max(F.col("requested_at"))
    )
    lateness = seconds_between(F.col("requested_at"), F.col("newest"))
    return with_max_time.groupBy("feed").agg(
        F.count("*").alias("requests"),
        F.sum(F.col("count") - 1).alias("repeated_deliveries"),
        F.count_if(F.col("requested_at").isNull()).alias("undated"),
        F.count_if(lateness > 0).alias("late"),
        F.ceil(F.max(lateness)).cast("long").alias("max_lateness_seconds"),
    )
