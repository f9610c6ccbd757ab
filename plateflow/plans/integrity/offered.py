"""Validation of JSON insert payloads, for feedback to their producers.

An insert reports only a row's first error; these checks list every invalid field. Payloads that
are not JSON objects have no fields, so they are skipped here and rejected on insert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.parsing import is_number, parse_money
from plateflow.functions.payloads import is_field_missing, get_json_field
from plateflow.functions.rules import first_failure_reason
from plateflow.operators.inserts import with_parsed_payload
from plateflow.schema import MONEY, STORED_TABLES, Field
from plateflow.sources.warehouse import read_tables


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required fields that are missing with no default (`omitted`) or `explicit_null`."""

    def check_field(field: Field) -> Column:
        is_omitted = is_field_missing("document", field.name)
        return first_failure_reason(
            ("omitted", is_omitted & F.lit(field.default is None)),
            (
                "explicit_null",
                ~is_omitted & get_json_field("document", field.name).isNull(),
            ),
        )

    violations = _find_field_violations(
        spark, data_dir, lambda field: field.required, check_field
    )
    return violations.select("request_id", "column_name", "table_name", "problem")


def check_money_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are `not_a_number`, or `out_of_range` for `MONEY` when rounded to cents."""

    def check_field(field: Field) -> Column:
        raw_value = get_json_field("document", field.name)
        is_out_of_range = raw_value.isNotNull() & parse_money(raw_value).isNull()
        return first_failure_reason(
            ("not_a_number", ~is_number(raw_value)), ("out_of_range", is_out_of_range)
        )

    violations = _find_field_violations(
        spark, data_dir, lambda field: field.type == MONEY, check_field
    )
    return violations.select("request_id", "table_name", "column_name", "problem")


def _find_field_violations(
    spark: SparkSession,
    data_dir: str,
    applies_to: Callable[[Field], bool],
    check_field: Callable[[Field], Column],
) -> DataFrame:
    """Return one row per request and target table field that fails `check_field`."""

    def build_field_result(field: Field) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"), check_field(field).alias("problem")
        )

    table_checks = [
        F.when(F.col("table_name") == name, F.array(*map(build_field_result, fields)))
        for name, table in STORED_TABLES.items()
        if (fields := list(filter(applies_to, table.fields)))
    ]
    requests = with_parsed_payload(read_tables(spark, data_dir)["insert_requests"])
    payload_checks = F.when(F.col("document").isNotNull(), F.coalesce(*table_checks))
    results = requests.select("request_id", "table_name", F.inline(payload_checks))
    return results.filter(F.col("problem").isNotNull())
