"""Strict parsing of request strings. Invalid input becomes null and never fails the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from plateflow.schema import MONEY, TIME

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse optionally signed ASCII digits as `data_type`; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp; null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIME))


def is_number(text: Column) -> Column:
    """Check whether `text` is a number of any magnitude, with "." as the decimal separator."""
    return text.rlike(_NUMBER_PATTERN)


def parse_money(text: Column) -> Column:
    """Parse a decimal and round to cents, half away from zero; null if invalid or out of range.

    A plain cast would expand every digit implied by the exponent. To avoid that, first truncate to
    the digits that can affect the result and clamp the exponent to just outside the type's range.
    """
    mantissa = F.regexp_extract(text, r"\A[+-]?0*([0-9.]*)", 1)
    digits = F.regexp_extract(F.replace(mantissa, F.lit(".")), r"\A0*+([0-9]{0,12})", 1)
    integer_digits = F.length(F.substring_index(mantissa, ".", 1))
    leading_zeros = F.length(F.regexp_extract(mantissa, r"\A\.(0*)", 1))
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.*)", 1).try_cast("double"), F.lit(0)
    )
    scale = F.greatest(
        F.least(exponent + integer_digits - leading_zeros, F.lit(9)), F.lit(-3)
    )
    prefix = F.when(text.startswith("-"), "-0.").otherwise("0.")
    normalized = F.concat(prefix, digits, F.lit("e"), scale.cast("int"))
    return F.when(
        is_number(text), F.when(digits == "", "0").otherwise(normalized).try_cast(MONEY)
    )


def split_list(text: Column | str) -> Column:
    """Split a comma-separated string. Null yields no tokens; an empty string yields one."""
    return F.coalesce(F.split(text, ","), F.array())


def parse_integer_token(
    token: Column | str, data_type: DataType, blank_is_zero: bool = True
) -> Column:
    """Parse a list token as an integer, ignoring surrounding spaces."""
    digits = F.trim(token)
    value = parse_integer(digits, data_type)
    return F.when(digits == "", 0).otherwise(value) if blank_is_zero else value
