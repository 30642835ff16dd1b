"""Timestamp and calendar month helpers."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel valid_to for open-ended satellite rows.
END_OF_TIME = "TIMESTAMP_LTZ '9999-12-31 23:59:59Z'"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(value: datetime) -> datetime:
    """Convert to UTC. Naive datetimes are treated as UTC regardless of the system time zone."""
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def micros(value: datetime) -> int:
    """Return microseconds since the Unix epoch, Spark's internal timestamp representation."""
    return (as_utc(value) - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(value: datetime) -> Column:
    """Create a UTC timestamp literal."""
    return F.lit(as_utc(value))


def month_number(date_expr: str) -> Column:
    """Return calendar months since January 1970, so consecutive months differ by one."""
    return F.expr(f"(year({date_expr}) - 1970) * 12 + month({date_expr}) - 1")


def month_start(month_number_expr: str) -> Column:
    """Return the first day of the month for a given ``month_number``."""
    return F.expr(f"add_months(DATE '1970-01-01', {month_number_expr})")
