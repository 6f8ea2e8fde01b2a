"""Entry points for bed census queries on the source tables. Loads write to a new scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.config import (
    BACKFILL_RUN_TIME,
    DEFAULT_SITE,
    NIGHTLY_RUN_TIME,
    SiteConfig,
)
from opsmetrics.plans.census import beds, history, quality, reports
from opsmetrics.sources.readers import FolderOrTables, open_tables, read_table
from opsmetrics.sources.warehouse import Warehouse


def room_census_daily_load(
    spark: SparkSession,
    sources: FolderOrTables,
    run_time: datetime = NIGHTLY_RUN_TIME,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Load every bed's occupancy for the run date and return the census history."""
    warehouse = Warehouse.scratch(spark)
    history.load_census(open_tables(spark, sources), warehouse, run_time, site)
    return warehouse.table(history.CENSUS_HISTORY).read()


def room_census_backfill(
    spark: SparkSession,
    sources: FolderOrTables,
    run_time: datetime = BACKFILL_RUN_TIME,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Backfill the census over the bed feed's full date range and return the census history."""
    warehouse = Warehouse.scratch(spark)
    history.backfill_census(open_tables(spark, sources), warehouse, run_time, site)
    return warehouse.table(history.CENSUS_HISTORY).read()


def census_daily_summary(
    spark: SparkSession,
    sources: FolderOrTables,
    warehouse: Warehouse | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Count patients, admissions, leaves and discharges per day and location from the census history.

    The history is read from ``warehouse`` if provided; otherwise it is rebuilt first.
    """
    rows = (
        warehouse.read(history.CENSUS_HISTORY)
        if warehouse
        else room_census_backfill(spark, sources, site=site)
    )
    return reports.build_daily_summary(rows)


def empty_discharged_rooms(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the beds vacated by a discharge on each day."""
    return beds.find_vacated_beds(open_tables(spark, sources), site)


def census_occupancy_by_location(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Compute daily occupancy per location, relative to total and licensed beds."""
    return reports.compute_occupancy_by_location(open_tables(spark, sources), site)


def census_day_over_day(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Classify each bed's day-over-day change as stayed, vacated, filled, replaced or empty."""
    return reports.compare_day_over_day(open_tables(spark, sources), site)


def census_bed_stays(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Collapse daily census rows into stays of consecutive days per visit and bed."""
    return reports.compute_bed_stays(read_table(spark, sources, "room_census"))


def census_patient_days(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Compute monthly patient days and average daily census by service line and level of care."""
    return reports.compute_patient_days(open_tables(spark, sources))


def census_feed_conflicts(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Find bed feed entries that the census would drop or double-count."""
    return quality.find_feed_conflicts(open_tables(spark, sources), site)


def census_missed_discharges(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Find discharges that get no discharge row in the census, with the reason for each."""
    return quality.find_missed_discharges(open_tables(spark, sources), site)


def discharge_bed_check(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Check whether each discharged visit occupied its bed on the previous day (null if unknown)."""
    return quality.check_discharge_beds(open_tables(spark, sources), site)


def census_adt_reconciliation(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Reconcile each day's census change against that day's movement events."""
    return quality.reconcile_movements(open_tables(spark, sources), site)
