"""Patient movement queries over the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.plans.movements import events, flow, stays
from opsmetrics.sources.readers import FolderOrTables, read_table, read_tables


def adt_event_pivot(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return event counts by subtype, with one row per visit, day, location and room."""
    return events.pivot_events(read_table(spark, sources, "adt_events"), site)


def adt_late_events(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Count late-arriving and duplicate ADT events per source and day."""
    return events.count_late_and_duplicate_events(
        read_table(spark, sources, "adt_events")
    )


def visit_length_of_stay(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return the length of stay and transfer count for every registered visit."""
    return stays.length_of_stay(
        *read_tables(spark, sources, "reg_accounts", "adt_events", "lookups")
    )


def readmissions_30_day(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return discharged inpatient visits with a 30-day readmission flag."""
    return stays.readmissions(
        *read_tables(spark, sources, "reg_accounts", "adt_events")
    )


def leave_of_absence_intervals(
    spark: SparkSession, sources: FolderOrTables
) -> DataFrame:
    """Return each leave of absence with its start time, end time and end reason."""
    return stays.leave_intervals(read_table(spark, sources, "adt_events"))


def length_of_stay_model(
    spark: SparkSession, sources: FolderOrTables, cutoff: date = date(2024, 5, 1)
) -> DataFrame:
    """Predict length of stay at admission for inpatients admitted on or after ``cutoff``."""
    return stays.predict_length_of_stay(
        *read_tables(spark, sources, "reg_accounts", "adt_events"), cutoff
    )


def department_transfer_flows(
    spark: SparkSession, sources: FolderOrTables
) -> DataFrame:
    """Count monthly transfers per origin and destination department."""
    return flow.transfer_flows(*read_tables(spark, sources, "adt_events", "lookups"))


def daily_peak_in_house(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return peak occupancy per admitting location and day."""
    return flow.daily_peak_occupancy(
        *read_tables(spark, sources, "adt_events", "calendar_days")
    )


def bed_turnover_times(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return how long beds were vacant between patients, per location and month."""
    return flow.bed_turnovers(*read_tables(spark, sources, "adt_events", "rooms"))


def approx_distinct_visits(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Estimate distinct visits per department and pay date, with subtotals for each dimension."""
    return flow.estimate_distinct_visits(
        *read_tables(spark, sources, "adt_events", "calendar_days")
    )
