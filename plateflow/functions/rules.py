"""Row-level checks for a table's declared constraints. Null values never violate them."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateflow.functions.text import text_in, text_key, text_length
from plateflow.schema import TEXT, Field, Table


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_failure_reason(*rules: tuple[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if there is none."""
    reasons = [F.when(condition, name) for name, condition in rules]
    return F.coalesce(*reasons, F.lit(None).cast(TEXT))


def exceeds_width(field: Field) -> Column:
    return text_length(field.name) > field.width


def has_overlong_text(table: Table) -> Column:
    """Check whether any text exceeds its column width, skipping columns with allowed values."""
    return any_of(exceeds_width(f) for f in table.fields if f.width and not f.allowed)


def is_disallowed(field: Field) -> Column:
    """Check whether the value violates the field's allowed-values or positive-value constraint."""
    return (
        F.col(field.name) < 1 if field.positive else ~text_in(field.name, field.allowed)
    )


def has_disallowed_value(table: Table) -> Column:
    return any_of(is_disallowed(f) for f in table.fields if f.allowed or f.positive)


def normalize_unique_value(field: Field) -> Column:
    """Normalize the field's value for uniqueness checks."""
    return text_key(field.name) if field.type == TEXT else F.col(field.name)
