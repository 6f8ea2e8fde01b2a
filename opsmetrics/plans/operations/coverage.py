"""Calendar coverage audit for activity that reports silently drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.amounts import sum_or_zero
from opsmetrics.functions.dates import to_day
from opsmetrics.operators.joins import calendar_join
from opsmetrics.operators.rows import union_all
from opsmetrics.sources.readers import Tables


def find_calendar_gaps(tables: Tables) -> DataFrame:
    """Count rows per table and day whose date is null, outside the calendar, or not in any pay period.

    The staffing report drops all three kinds, and running totals drop the first two. Billing rows also
    report their total units.
    """

    def aggregate_by_day(table: str, date_col: str, *measures: Column) -> DataFrame:
        grouped = tables[table].groupBy(to_day(date_col).alias("activity_date"))
        return grouped.agg(
            F.lit(table).alias("source_table"),
            F.count("*").alias("row_count"),
            *measures,
        )

    activity = union_all(
        aggregate_by_day(
            "billing_transactions",
            "date_of_service",
            sum_or_zero("units").alias("units"),
        ),
        aggregate_by_day("visit_cases", "service_datetime"),
        aggregate_by_day("adt_events", "event_datetime"),
    )
    calendar = tables["calendar_days"].select(
        "calendar_date", "pay_date", F.lit(True).alias("is_listed")
    )
    gap_reason = (
        F.when(F.col("activity_date").isNull(), "no_date")
        .when(F.col("is_listed").isNull(), "outside_calendar")
        .otherwise("no_pay_date")
    )
    return (
        calendar_join(activity, "activity_date", calendar, "left")
        .filter(F.col("pay_date").isNull())
        .select(
            "source_table",
            gap_reason.alias("problem"),
            "activity_date",
            "row_count",
            "units",
        )
    )
