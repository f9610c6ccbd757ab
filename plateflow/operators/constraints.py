"""Detect constraint violations in stored tables and quarantine the invalid rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.rules import (
    first_failure_reason,
    has_disallowed_value,
    has_overlong_text,
    normalize_unique_value,
)
from plateflow.operators.joins import lookup_join, flag_missing_keys, union_all
from plateflow.operators.requests import accepted, is_accepted, apply_rejection_rules
from plateflow.schema import STORED_TABLES, Table
from plateflow.sources.scratch import run_concurrently, stage
from plateflow.tables import Change, Tables

QUARANTINE = "quarantine"

# Target rows per task in `count_keys`. A key with about half this many rows is treated as hot.
KEYS_PER_TASK = 500_000
_SAMPLES_PER_TASK = 16


def find_violations(
    df: DataFrame, output_columns: list[Column | str], checks: list[Column]
) -> DataFrame:
    """Return one row per input row and failed check, in a single scan.

    Each check is a struct that describes the failure, or null where the row passes.
    """
    failed = df.filter(F.coalesce(*checks).isNotNull())
    return failed.select(*output_columns, F.inline(F.array_compact(F.array(*checks))))


def find_duplicate_values(
    df: DataFrame, key: str, value: str, count: str, first: str
) -> DataFrame:
    """Return rows with a duplicated `value`, adding its `count` and its lowest key as `first`."""
    groups = df.groupBy(value).agg(F.count("*").alias(count), F.min(key).alias(first))
    return lookup_join(df.select(key, value), groups.filter(F.col(count) > 1), value)


def count_keys(df: DataFrame, key: str, count: str) -> DataFrame:
    """Return each distinct row with its `count`, optimized for a nearly unique `key`.

    Map-side aggregation would not reduce the data and would hold all keys of a file split in
    memory, so rows are first repartitioned based on the row count. Only nulls and the few hot keys
    found by sampling are aggregated before the shuffle. Counts are exact on both paths.
    """
    sample_counts = (
        df.sample(_SAMPLES_PER_TASK / KEYS_PER_TASK, seed=0).groupBy(key).count()
    )
    hot_keys_df = (
        sample_counts.filter(F.col("count") >= _SAMPLES_PER_TASK / 2)
        .select(key)
        .dropna()
    )
    row_count, hot_keys = run_concurrently(
        df.sparkSession, [df.count, hot_keys_df.collect]
    )
    is_hot_key = F.col(key).isNull() | F.col(key).isin([value for (value,) in hot_keys])
    num_partitions = max(
        row_count // KEYS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    parts = df.filter(is_hot_key), df.filter(~is_hot_key).repartition(
        num_partitions, *df.columns
    )
    return union_all(
        part.groupBy(*df.columns).agg(F.count("*").alias(count)) for part in parts
    )


def quarantine_invalid_rows(tables: Tables) -> Change:
    """Overwrite the six stored tables with their valid rows and quarantine the rest.

    Parent tables are validated first, so children of a quarantined row are quarantined too. Only
    the keys of invalid rows are staged; the tables themselves are written once. A quarantined row
    keeps its key, which is never reused.
    """
    valid_tables: dict[str, DataFrame] = {}
    quarantined, last_keys = [], {}
    for table in STORED_TABLES.values():
        df = tables[table.name]
        jobs = [
            partial(stage, _find_invalid_rows(df, table, valid_tables)),
            partial(tables.last_key, table.name),
        ]
        violations, last_keys[table.name] = run_concurrently(df.sparkSession, jobs)
        valid_tables[table.name] = df.join(violations, table.key, "left_anti")
        quarantined.append(
            df.join(violations, table.key).select(
                F.lit(table.name).alias("table_name"),
                F.col(table.key).alias("row_key"),
                "reason",
                _row_to_json(table).alias("row"),
            )
        )
    return Change(
        replaced={**valid_tables, QUARANTINE: union_all(quarantined)},
        last_keys=last_keys,
    )


def _find_invalid_rows(
    df: DataFrame, table: Table, valid_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the key and rejection `reason` of each row that violates a constraint of `table`."""
    row_level_reason = first_failure_reason(
        ("too_long", has_overlong_text(table)),
        ("bad_value", has_disallowed_value(table)),
    )
    validated = df.withColumn("reason", row_level_reason)
    for field in table.foreign_keys:
        validated = flag_missing_keys(
            validated, valid_tables[field.parent.table], field.name, "orphan"
        )
        validated = apply_rejection_rules(validated, ("orphan", F.col("orphan"))).drop(
            "orphan"
        )
    for field in table.unique_fields:
        validated = validated.withColumn("value", normalize_unique_value(field))
        first_keys = (
            accepted(validated).groupBy("value").agg(F.min(table.key).alias("holder"))
        )
        validated = lookup_join(validated, first_keys, "value", "left")
        validated = apply_rejection_rules(
            validated, ("duplicate", F.col("holder") < F.col(table.key))
        ).drop("holder")
    return validated.filter(~is_accepted()).select(table.key, "reason")


def _row_to_json(table: Table) -> Column:
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    return F.to_json(F.struct(*table.columns), options)
