"""Small helpers for writing column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(column), F.lit(0))


def is_zero_or_null(column: ColumnOrName) -> Column:
    """Check whether the value is 0 or null."""
    return zero_if_null(column) == 0


def row_hash(*column_names: str) -> Column:
    """Compute a 64-bit hash of the columns. Spark's hash skips nulls, so null indicators are hashed as well."""
    return F.xxhash64(*column_names, *map(F.isnull, column_names))
