"""Table-wide scalar aggregates and event pivots.

The table-wide aggregates are scalar subqueries: they are evaluated lazily, once per query, and can be
pushed down into the Parquet scan of the table they filter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.columns import ColumnOrName
from opsmetrics.functions.dates import day_start, to_day
from opsmetrics.functions.text import ci_in


def earliest_day(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the earliest date in a date or timestamp column as a scalar subquery; null if there is none."""
    return df.agg(to_day(F.min(column))).scalar()


def latest_day(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the latest date in a date or timestamp column as a scalar subquery; null if there is none."""
    return df.agg(to_day(F.max(column))).scalar()


def filter_latest_day(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose timestamp falls on the latest date in the table."""
    return df.filter(F.col(column) >= df.agg(day_start(F.max(column))).scalar())


def collect_distinct_days(df: DataFrame, column: ColumnOrName) -> Column:
    """Collect a column's distinct dates into a sorted array, which grows with the date range, not the row count."""
    days = df.select(to_day(column).alias("day")).distinct()
    return days.agg(F.sort_array(F.collect_list("day"))).scalar()


def subtype_counts(subtype: ColumnOrName, aliases: Mapping[str, str]) -> list[Column]:
    """Build conditional counts that pivot events by subtype. ``aliases`` maps each subtype to its output column."""
    return [
        F.count_if(ci_in(subtype, value)).alias(name) for value, name in aliases.items()
    ]
