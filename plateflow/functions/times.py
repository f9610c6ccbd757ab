"""Date and time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateflow.schema import TIME

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime | None) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal, using the current UTC time if it is None.

    A literal has the same value in every task and in every table that a batch writes.
    """
    return F.lit((value or utc_now()).isoformat(sep=" ")).cast(TIME)


def truncate_to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp_col), "month")


def iso_weekday(timestamp_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(truncate_to_day(timestamp_col)) + 1


def age_in_days(timestamp_col: str, as_of: datetime | None) -> Column:
    """Return the calendar days from `timestamp_col` to `as_of`, negative for later dates."""
    return F.datediff(
        timestamp_literal(as_of).cast("date"), truncate_to_day(timestamp_col)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(_epoch_seconds(timestamp_col) / bucket_seconds).cast("long")


def ntz_to_timestamp(timestamp_col: str) -> Column:
    """Convert TIMESTAMP_NTZ to TIMESTAMP, assuming UTC. Watermarks require a TIMESTAMP column."""
    return F.timestamp_seconds(_epoch_seconds(timestamp_col))


def timestamp_to_ntz(timestamp_col: str) -> Column:
    """Convert TIMESTAMP to TIMESTAMP_NTZ in UTC. This is the inverse of `ntz_to_timestamp`."""
    return timestamp_literal(_EPOCH) + F.unix_micros(timestamp_col) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def _epoch_seconds(timestamp_col: str) -> Column:
    return seconds_between(timestamp_literal(_EPOCH), F.col(timestamp_col))
