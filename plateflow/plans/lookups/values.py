"""Value profiling for enum columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.money import coalesce_zero
from plateflow.functions.text import text_key
from plateflow.operators.joins import union_all
from plateflow.schema import STORED_TABLES
from plateflow.sources.warehouse import read_tables

_ENUM_COLUMNS = [
    (table, field)
    for table in STORED_TABLES.values()
    for field in table.fields
    if field.allowed
]


def value_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each spelling of a status or payment method, and add its normalized comparison key."""
    tables = read_tables(spark, data_dir)
    values = union_all(
        tables[table.name]
        .select(F.lit(field.name), field.name)
        .toDF("column_name", "spelling")
        for table, field in _ENUM_COLUMNS
    )
    counts = values.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn("value_key", text_key("spelling"))


def allowed_value_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each allowed status and payment method, returning 0 for unused values."""
    pairs = [
        F.struct(
            F.lit(field.name).alias("column_name"), F.lit(value).alias("allowed_value")
        )
        for _, field in _ENUM_COLUMNS
        for value in field.allowed
    ]
    allowed_values = spark.tvf.inline(F.array(*pairs))
    return (
        allowed_values.withColumn("value_key", text_key("allowed_value"))
        .join(value_spellings(spark, data_dir), ["column_name", "value_key"], "left")
        .groupBy("column_name", "allowed_value")
        .agg(coalesce_zero(F.sum("row_count")).alias("row_count"))
    )
