"""Helpers for reading corpus tables and filtering documents by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.joins import broadcast_if_small
from plateflow.sources.scratch import stage


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def coalesce_empty(column: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit("")).alias(column)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` (null as empty) to avoid column name collisions."""
    return docs.select(F.col("doc_id").cast("long"), coalesce_empty("text"))


def row_key(*extra_cols: Column) -> Column:
    """Hash doc_id, text and `extra_cols` to distinguish rows with null or duplicate ids."""
    return F.xxhash64(
        F.col("doc_id").cast("long"), coalesce_empty("text"), *extra_cols
    ).alias("row_key")


def split_by_id_uniqueness(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows with a unique doc_id and rows with a null or duplicate doc_id."""
    id_counts = docs.groupBy("doc_id").count()
    ambiguous_ids = stage(
        id_counts.filter(F.col("doc_id").isNull() | (F.col("count") > 1))
    )
    if ambiguous_ids.isEmpty():
        return docs, docs.limit(0)
    return anti_join_documents(docs, ambiguous_ids), semi_join_documents(
        docs, ambiguous_ids
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return `select_texts(docs)` with one row per id, for reports that compare documents.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the
    lexicographically greatest text is kept, and only those rows' texts are aggregated.
    """
    unique_docs, duplicate_docs = split_by_id_uniqueness(
        select_texts(docs).filter(F.col("doc_id").isNotNull())
    )
    return unique_docs.unionByName(
        duplicate_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    )


def semi_join_documents(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose doc_id is in `included_ids`, using a null-safe join."""
    return _filter_by_keys(docs, included_ids, "left_semi", doc_id=F.col("doc_id"))


def anti_join_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose doc_id is not in `excluded_ids`, using a null-safe join."""
    return _filter_by_keys(docs, excluded_ids, "left_anti", doc_id=F.col("doc_id"))


def anti_join_rows(
    docs: DataFrame, excluded_keys: DataFrame, key_expr: Column
) -> DataFrame:
    """Drop rows whose doc_id and `key_expr` match a doc_id and `row_key` in `excluded_keys`."""
    return _filter_by_keys(
        docs, excluded_keys, "left_anti", doc_id=F.col("doc_id"), row_key=key_expr
    )


def _filter_by_keys(
    docs: DataFrame, lookup: DataFrame, how: str, **keys: Column
) -> DataFrame:
    lookup = stage(
        lookup.select(*keys).distinct().toDF(*(f"listed_{name}" for name in keys))
    )
    join_conditions = [
        key.eqNullSafe(lookup[f"listed_{name}"]) for name, key in keys.items()
    ]
    return docs.join(broadcast_if_small(lookup), join_conditions, how)
