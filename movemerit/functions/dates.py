"""Column expressions for dates and timezone-naive timestamps (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert through the session time zone and
shift values around DST transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported source date formats: yyyy-MM-dd with an optional HH:mm:ss, and dd/MM/yyyy.
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})\z"

# Spreadsheet serial dates count days from this epoch and end with the year 9999.
_SERIAL_EPOCH = date(1899, 12, 30)
_SERIAL_RANGE = ((date.min - _SERIAL_EPOCH).days, (date.max - _SERIAL_EPOCH).days)


def timestamp_literal(at: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return F.lit(at.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def subtract_months(at: datetime, months: int) -> Column:
    """Subtract calendar months from a timestamp, preserving the time of day."""
    return timestamp_literal(at) - F.make_ym_interval(months=F.lit(months))


def parse_date(text: Column) -> Column:
    """Parse a date string in a supported source format, returning null for anything else."""
    iso_date = F.when(text.rlike(_YEAR_FIRST_PATTERN), F.substring(text, 1, 10)).when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1"),
    )
    return iso_date.try_cast("date")


def serial_date(number_text: Column) -> Column:
    """Convert a spreadsheet serial number to a date, or null if invalid or out of range."""
    days = F.floor(number_text.try_cast("decimal(20,8)"))
    return F.when(
        days.between(*_SERIAL_RANGE), F.date_add(F.lit(_SERIAL_EPOCH), days.cast("int"))
    )


def whole_years(start_date: Column, as_of: date) -> Column:
    """Count completed years up to ``as_of``, negative for a future date.

    Dates are compared as yyyymmdd integers, so in non-leap years a 29 February anniversary
    falls on 1 March.
    """
    start_yyyymmdd = (
        F.year(start_date) * 10_000
        + F.month(start_date) * 100
        + F.dayofmonth(start_date)
    )
    return ((int(f"{as_of:%Y%m%d}") - start_yyyymmdd) / 10_000).cast("int")


def fractional_years(start_date: Column, as_of: date) -> Column:
    """Compute elapsed 365.25-day years up to ``as_of``, rounded to one decimal place."""
    return (F.datediff(F.lit(as_of), start_date) / 365.25).cast("decimal(6,1)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def add_seconds(start: Column, seconds: Column) -> Column:
    """Add a number of seconds to a timestamp."""
    return start + interval_literal(timedelta(seconds=1)) * seconds


def epoch_hour(at: Column) -> Column:
    """Return hours since the Unix epoch, for use as a monotonic time bucket id."""
    return F.unix_date(at.cast("date")) * 24 + F.hour(at)


def month_start(at: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(at.cast("date"), "month")


def second_text(at: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(at.cast("string"), ".", 1)
