"""Date and timestamp helpers.

Timestamps are local wall-clock times (``timestamp_ntz``). Several Spark functions, including ``date_format``
and ``date_trunc``, convert these through the session time zone and shift values that fall in a
daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsmetrics.functions.columns import ColumnOrName, as_column

# Sentinel value that the source systems use for unknown dates.
PLACEHOLDER_DATE = date(1900, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, dropping any time zone without conversion."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def format_timestamp(column: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(column).cast("string"), ".", 1)


def to_day(column: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(column).cast("date")


def day_start(column: ColumnOrName) -> Column:
    """Return the start of the day (00:00:00) for a date or timestamp."""
    return to_day(column).cast("timestamp_ntz")


def truncate_to_seconds(column: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    seconds_of_day = (as_column(column) - day_start(column)).cast("long")
    return day_start(column) + seconds_of_day.cast("interval second")


def is_midnight(column: ColumnOrName) -> Column:
    """Check whether a timestamp is exactly midnight."""
    return as_column(column) == day_start(column)


def month_start(column: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(to_day(column), "month")


def month_end(column: ColumnOrName, month_offset: Column | int = 0) -> Column:
    """Return the last day of the month after adding ``month_offset`` months to a date or timestamp."""
    return F.last_day(F.add_months(to_day(column), month_offset))


def is_month_end(column: ColumnOrName) -> Column:
    """Check whether a date or timestamp falls on the last day of its month."""
    return to_day(column) == F.last_day(to_day(column))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(to_day(end), to_day(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole wall-clock minutes from ``start`` to ``end``. Assumes ``end >= start``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MINUTE")
    )


def hour_index(column: ColumnOrName) -> Column:
    """Return the whole wall-clock hours since 1970-01-01, for use as a sortable hour key."""
    return F.unix_date(to_day(column)).cast("long") * 24 + F.hour(column)
