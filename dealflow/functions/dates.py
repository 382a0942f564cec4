"""Date and time arithmetic in UTC, independent of the session and system time zones."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

DateOrDatetime = datetime | date


def to_utc(value: DateOrDatetime) -> datetime:
    """Convert to a UTC datetime, treating dates as midnight UTC and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: DateOrDatetime) -> Column:
    """Return ``value`` as a UTC timestamp literal."""
    return F.lit(to_utc(value))


def date_literal(value: DateOrDatetime) -> Column:
    """Return the UTC date of ``value`` as a date literal."""
    return F.lit(to_utc(value).date())


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp. Casting to date would use the session time zone instead."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_period_start(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``week`` (Monday), ``month`` or ``quarter``."""
    return F.trunc(utc_date(timestamp), unit)


def quarter_end(date_col: ColumnOrName) -> Column:
    """Return the last day of a date's calendar quarter."""
    return F.last_day(F.add_months(F.trunc(date_col, "quarter"), 2))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)
