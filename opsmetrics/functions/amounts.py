"""Sums and ratios of monetary amounts and units. Sums use exact decimals; only ratios use floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsmetrics.functions.columns import ColumnOrName, as_column, zero_if_null

TOTAL_TYPE = "decimal(28,2)"


def total(column: ColumnOrName) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(column).cast(TOTAL_TYPE)


def sum_or_zero(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by ``where``, returning 0 if there are no non-null values."""
    amounts = column if where is None else F.when(where, as_column(column))
    return zero_if_null(F.sum(amounts)).cast(TOTAL_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    divisor = as_column(denominator)
    return F.when(
        divisor > 0, as_column(numerator).cast("double") / divisor.cast("double")
    )
