"""String helpers that follow the service's collation, which ignores case and trailing spaces."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(text: Column | str) -> Column:
    """Normalize `text` for comparison. Leading spaces and accents remain significant."""
    return F.lower(F.rtrim(text))


def text_length(text: Column | str) -> Column:
    """Return the length used for column width checks, which excludes trailing spaces."""
    return F.length(F.rtrim(text))


def text_equals(text: Column | str, value: str) -> Column:
    """Check whether `text` equals `value` after normalization; null for null text."""
    return text_in(text, [value])


def text_in(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether `text` is in `values` after normalization; null for null text."""
    return text_key(text).isin([value.rstrip(" ").lower() for value in values])


def cut(text: Column | str, width: int) -> Column:
    """Truncate a request argument to the target column's width."""
    return F.substring(text, 1, width)
