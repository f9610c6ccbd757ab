"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateflow.schema import MONEY, MONEY_SUM


def to_money(amount: Column) -> Column:
    """Round `amount` to cents, half away from zero. Return null if it overflows the money type."""
    return amount.try_cast(MONEY)


def overflows_money_type(amount: Column) -> Column:
    """Check whether `amount` is non-null and overflows the money type."""
    return amount.isNotNull() & to_money(amount).isNull()


def line_amount(price_col: str = "price") -> Column:
    """Return the exact product of quantity and price, without casting to the money type."""
    return F.col("quantity") * F.col(price_col)


def coalesce_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum a group's non-null amounts, returning 0.00 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_SUM)
