"""Running totals of units for a dashboard selection."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.text import ci_in
from opsmetrics.operators.joins import lookup_join
from opsmetrics.operators.running import cumulative_total
from opsmetrics.plans.charges import IMAGING_FLAGS
from opsmetrics.plans.dimensions import get_dimension, get_practice_names
from opsmetrics.sources.readers import Tables

# Casing varies across source systems, so these columns are lowercased before filtering and grouping.
CASE_INSENSITIVE_COLUMNS = (
    "billing_type",
    "transaction_type",
    "status",
    *IMAGING_FLAGS.values(),
)
# Department attributes joined from the lookups table.
DIMENSION_ATTRIBUTES = ("department_name", "practice_name")


@dataclass(frozen=True)
class Selection:
    """The filters, groupings, dates and grains selected by a dashboard user.

    Attributes:
        filters: allowed values per attribute; a ``None`` value matches nulls. Valid attributes are the billing
            transaction columns, ``department_name`` and ``practice_name``.
        group_by: attributes that partition the running total.
        date_ranges: inclusive (start, end) date ranges to show; all dates if empty.
        weekdays: days of the week to show (Monday is 0); all if empty.
        grains: any of day, week, month, quarter, year, pay_date and all.
        dates: individual dates to show; all if ``None``. A date must also match ``date_ranges`` and ``weekdays``.
    """

    filters: Mapping[str, Sequence[object]] = field(default_factory=dict)
    group_by: Sequence[str] = ()
    date_ranges: Sequence[tuple[date, date]] = ()
    weekdays: Sequence[int] = ()
    grains: Sequence[str] = ("day",)
    dates: Sequence[date] | None = None

    def keeps(self) -> Column:
        """Return a predicate for enriched transactions that match all filters."""
        return reduce(
            and_,
            [_null_safe_isin(name, values) for name, values in self.filters.items()],
            F.lit(True),
        )

    def shows(self) -> Column:
        """Return a predicate for the calendar rows to include in the output."""
        day = F.col("calendar_date")
        is_visible = F.lit(True) if self.dates is None else day.isin(list(self.dates))
        if self.date_ranges:
            is_visible &= reduce(
                or_, [day.between(start, end) for start, end in self.date_ranges]
            )
        if self.weekdays:
            is_visible &= F.weekday(day).isin(list(self.weekdays))
        return is_visible


def compute_running_units(tables: Tables, selection: Selection) -> DataFrame:
    """Compute ``units_total`` and ``units_cumulative`` for each group and period in the selection.

    Units are attributed to the date of service. Date filters only restrict the output: the running total
    always accumulates from the start of the calendar. It is null for periods that start after
    ``last_sale_date``, the latest date of service across all transactions, regardless of filters.
    """
    totals = cumulative_total(
        with_attributes(
            tables["billing_transactions"],
            tables["lookups"],
            {*selection.filters, *selection.group_by},
        ),
        tables["calendar_days"],
        "date_of_service",
        "units",
        by=selection.group_by,
        grains=selection.grains,
        where=selection.keeps(),
        visible=selection.shows(),
    )
    return totals.withColumnsRenamed(
        {
            "period_total": "units_total",
            "running_total": "units_cumulative",
            "last_fact_date": "last_sale_date",
        }
    )


def with_attributes(
    transactions: DataFrame, lookups: DataFrame, required_columns: Collection[str]
) -> DataFrame:
    """Lowercase the case-insensitive columns and join the dimension attributes if any is in ``required_columns``."""
    normalized = transactions.withColumns(
        {name: F.lower(name) for name in CASE_INSENSITIVE_COLUMNS}
    )
    if not any(name in required_columns for name in DIMENSION_ATTRIBUTES):
        return normalized
    departments = get_dimension(
        lookups,
        "department",
        "department_id",
        department_name="name",
        practice_id="practice_id",
    )
    department_lookup = lookup_join(
        departments, get_practice_names(lookups), "practice_id"
    )
    return lookup_join(
        normalized,
        department_lookup.select("department_id", *DIMENSION_ATTRIBUTES),
        "department_id",
    )


def _null_safe_isin(name: str, values: Sequence[object]) -> Column:
    non_null_values = [value for value in values if value is not None]
    ignore_case = name in (*CASE_INSENSITIVE_COLUMNS, *DIMENSION_ATTRIBUTES)
    is_match = (
        ci_in(name, *map(str, non_null_values))
        if ignore_case
        else F.col(name).isin(non_null_values)
    )
    return is_match | (F.col(name).isNull() & F.lit(None in values))
