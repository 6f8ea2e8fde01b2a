"""Running total queries over the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.plans.units.running_units import Selection, compute_running_units
from opsmetrics.plans.units.saved import (
    compute_running_units_by_selection,
    load_saved_selections,
)
from opsmetrics.sources.readers import FolderOrTables, open_tables

ACTIVE_CHARGES = {"transaction_type": ["Charge"], "status": ["Active"]}

# Year-over-year comparison of weekdays in two spring ranges, plus a summer range after the end of the data.
SPRING_COMPARISON = Selection(
    filters=ACTIVE_CHARGES,
    group_by=("billing_type", "payer_id"),
    date_ranges=(
        (date(2023, 3, 15), date(2023, 5, 15)),
        (date(2024, 3, 15), date(2024, 5, 15)),
        (date(2024, 8, 1), date(2024, 8, 31)),
    ),
    weekdays=range(5),
    grains=("month", "year", "all"),
)


def cumulative_units_any_filter(
    spark: SparkSession,
    sources: FolderOrTables,
    selection: Selection = SPRING_COMPARISON,
) -> DataFrame:
    """Return cumulative units for any combination of filters, groupings, dates and grains."""
    return compute_running_units(open_tables(spark, sources), selection)


def cumulative_units_saved_selections(
    spark: SparkSession, sources: FolderOrTables
) -> DataFrame:
    """Return cumulative units for every saved dashboard selection."""
    tables = open_tables(spark, sources)
    return compute_running_units_by_selection(
        tables, load_saved_selections(tables["report_selections"])
    )


def cumulative_units_daily(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return cumulative units for every calendar day, with nulls after the last sale date."""
    totals = cumulative_units_any_filter(spark, sources, Selection())
    return totals.select(
        F.col("period_start").alias("calendar_date"), "units_total", "units_cumulative"
    )


def cumulative_units_by_period(
    spark: SparkSession, sources: FolderOrTables
) -> DataFrame:
    """Return cumulative units by month, quarter and year, and overall."""
    return cumulative_units_any_filter(
        spark, sources, Selection(grains=("month", "quarter", "year", "all"))
    )


def cumulative_units_by_department(
    spark: SparkSession,
    sources: FolderOrTables,
    first_day: date = date(2024, 3, 15),
    last_day: date = date(2024, 9, 30),
) -> DataFrame:
    """Return cumulative units of active charges by department for each day in the date range."""
    selection = Selection(
        ACTIVE_CHARGES, group_by=["department_id"], date_ranges=[(first_day, last_day)]
    )
    totals = cumulative_units_any_filter(spark, sources, selection)
    return totals.select(
        "department_id",
        F.col("period_start").alias("calendar_date"),
        "units_cumulative",
    )
