"""Direct inserts into any stored table, enforcing all of its declared constraints.

Unlike a registration, a direct insert never truncates text: a row with an overlong value is rejected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.money import to_money, line_amount, overflows_money_type
from plateflow.functions.parsing import (
    is_number,
    parse_integer,
    parse_money,
    parse_timestamp,
)
from plateflow.functions.payloads import (
    is_field_missing,
    parse_json_object,
    get_json_field,
)
from plateflow.functions.rules import (
    any_of,
    first_failure_reason,
    has_overlong_text,
    is_disallowed,
    normalize_unique_value,
)
from plateflow.functions.times import timestamp_literal
from plateflow.operators.joins import flag_missing_keys
from plateflow.operators.pricing import with_prices, with_totals
from plateflow.operators.requests import (
    accepted,
    nullify_rejected_columns,
    is_accepted,
    assign_surrogate_keys,
    flag_unique_conflicts,
    deduplicate_requests,
    apply_rejection_rules,
    stage_with_last_keys,
)
from plateflow.schema import MONEY, ORDER_LINES, TEXT, TIME, Field, Table
from plateflow.tables import Change, Tables


def insert_outcomes_table_name(table: Table) -> str:
    """Return the name of the outcomes table for raw inserts into `table`."""
    return f"{table.name}_insert_outcomes"


def with_parsed_payload(requests: DataFrame) -> DataFrame:
    """Deduplicate raw inserts and parse each payload into `document` (null if not a JSON object)."""
    return deduplicate_requests(requests).withColumn(
        "document", parse_json_object(F.col("payload"))
    )


def conform_payloads(
    requests: DataFrame, table: Table, as_of: datetime | None
) -> DataFrame:
    """Parse JSON payloads into the table's schema, setting `reason` on row-level violations.

    Defaults apply only to omitted fields; an explicit null stays null.
    """
    fields = table.insertable_fields
    extracted = with_parsed_payload(requests).withColumns(
        {f.name: get_json_field("document", f.name) for f in fields}
    )
    omitted = {f.name: is_field_missing("document", f.name) for f in fields}
    return _conform(extracted, table, as_of, omitted, F.col("document").isNull()).drop(
        "document"
    )


def conform_rows(df: DataFrame, table: Table, as_of: datetime | None) -> DataFrame:
    """Like `conform_payloads`, for a DataFrame with a subset of the table's columns, of any type."""
    missing_columns = [
        f.name for f in table.insertable_fields if f.name not in df.columns
    ]
    padded = df.withColumns({name: F.lit(None).cast(TEXT) for name in missing_columns})
    omitted = {
        f.name: F.lit(f.name in missing_columns) for f in table.insertable_fields
    }
    return _conform(padded, table, as_of, omitted, malformed=F.lit(False))


def insert_payloads(
    tables: Tables, requests: DataFrame, table: Table, as_of: datetime | None
) -> Change:
    """Insert raw JSON rows. A rejected request keeps its payload, so that it can be repaired."""
    conformed = conform_payloads(requests.select("request_id", "payload"), table, as_of)
    return insert_conformed(tables, conformed, table, insert_outcomes_table_name(table))


def insert_rows(
    tables: Tables,
    df: DataFrame,
    table: Table,
    as_of: datetime | None,
    outcomes_table: str,
) -> Change:
    """Insert rows in order of their unique `request_id`, logging results to `outcomes_table`."""
    provided_columns = [f.name for f in table.insertable_fields if f.name in df.columns]
    conformed = conform_rows(df.select("request_id", *provided_columns), table, as_of)
    return insert_conformed(tables, conformed, table, outcomes_table)


def insert_conformed(
    tables: Tables, conformed: DataFrame, table: Table, outcomes_table: str
) -> Change:
    """Validate cross-row constraints and append the accepted rows with new surrogate keys.

    Payloads are logged only for rejected rows. An accepted customer's password hash is never logged.
    """
    validated, last_key = stage_with_last_keys(
        _validate_cross_row_constraints(tables, conformed, table), tables, table.name
    )
    keyed = assign_surrogate_keys(validated, table.key, last_key, is_accepted())
    log_columns = [
        "request_id",
        "reason",
        *(name for name in table.columns if name != "password_hash"),
    ]
    if "payload" in conformed.columns:
        log_columns.append(F.when(~is_accepted(), F.col("payload")).alias("payload"))
    change = Change(
        appended={
            table.name: accepted(keyed),
            outcomes_table: keyed.select(*log_columns),
        },
        last_keys={table.name: last_key},
    )
    return (
        with_totals(tables, change, accepted(keyed)) if table is ORDER_LINES else change
    )


def _conform(
    df: DataFrame,
    table: Table,
    as_of: datetime | None,
    omitted: dict[str, Column],
    malformed: Column,
) -> DataFrame:
    values = {}
    missing_checks = []
    overflow_checks = []
    for field in table.insertable_fields:
        raw_value = F.col(field.name)
        value, parse_failed = raw_value, F.lit(False)
        if df.schema[field.name].dataType != field.type:
            value, parse_failed = _parse_field(raw_value.cast(TEXT), field)
        malformed |= parse_failed
        if field.type == MONEY:
            overflow_checks.append(raw_value.isNotNull() & value.isNull())
        if field.stamped or field.default:
            default = (
                timestamp_literal(as_of) if field.stamped else F.lit(field.default)
            )
            value = F.when(omitted[field.name], default).otherwise(value)
        if field.required:
            missing_checks.append(raw_value.isNull() & value.isNull())
        values[field.name] = value

    flags = {
        "malformed": malformed,
        "missing": any_of(missing_checks),
        "overflow": any_of(overflow_checks),
    }
    reason = first_failure_reason(
        ("malformed", F.col("malformed")),
        ("missing_value", F.col("missing")),
        ("too_long", has_overlong_text(table)),
        ("overflow", F.col("overflow")),
        ("bad_domain", any_of(is_disallowed(f) for f in table.fields if f.allowed)),
        ("bad_quantity", any_of(is_disallowed(f) for f in table.fields if f.positive)),
    )
    return df.withColumns(values | flags).withColumn("reason", reason).drop(*flags)


def _parse_field(text: Column, field: Field) -> tuple[Column, Column]:
    """Parse `text` as the field's type, returning the value and a flag for malformed input."""
    if field.type == TEXT:
        return text, F.lit(False)
    if field.type == MONEY:
        return parse_money(text), ~is_number(text)
    value = (
        parse_timestamp(text) if field.type == TIME else parse_integer(text, field.type)
    )
    return value, text.isNotNull() & value.isNull()


def _validate_cross_row_constraints(
    tables: Tables, df: DataFrame, table: Table
) -> DataFrame:
    """Check constraints that depend on other rows: foreign keys, subtotal overflow and uniqueness."""
    for field in table.foreign_keys:
        df = flag_missing_keys(df, tables[field.parent.table], field.name, "orphan")
        df = apply_rejection_rules(
            df, (field.parent.missing_reason, F.col("orphan"))
        ).drop("orphan")
    if table is ORDER_LINES:
        df = with_prices(df, tables["menu_items"])
        df = apply_rejection_rules(
            df, ("overflow", overflows_money_type(line_amount()))
        )
        df = df.withColumn("subtotal", to_money(line_amount()))
    for field in table.unique_fields:
        df = flag_unique_conflicts(
            df, tables[table.name], normalize_unique_value(field), is_accepted()
        )
        df = apply_rejection_rules(df, (field.duplicate_reason, F.col("taken"))).drop(
            "taken"
        )
    return nullify_rejected_columns(df, [field.name for field in table.fields])
