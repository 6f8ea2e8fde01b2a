"""Staffing queries over the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.config import BACKFILL_RUN_TIME, DEFAULT_SITE, SiteConfig
from opsmetrics.plans.census.history import CENSUS_HISTORY, backfill_census
from opsmetrics.plans.labor import forecast, productivity, reports, workload
from opsmetrics.sources.readers import (
    FolderOrTables,
    open_tables,
    read_table,
    register_sources,
)
from opsmetrics.sources.warehouse import Warehouse, new_scratch_database_name


def labor_stats_report(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return expected staff hours per pay date for all nine activities."""
    return reports.build_staffing_report(open_tables(spark, sources), site=site)


def labor_stats_by_day(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the staffing report with every event counted by date, regardless of time of day."""
    return reports.build_staffing_report(
        open_tables(spark, sources), midnight_only=(), site=site
    )


def labor_case_counts(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return surgical, recovery and sterile-supply hours per location and pay date."""
    tables = open_tables(spark, sources)
    workload_df = workload.case_workload(tables)
    return reports.with_expected_hours(
        workload_df, tables["lookups"]
    ).withColumnRenamed("unit_id", "location_id")


def labor_transfer_counts(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return ward and intensive-care hours from transfers in, per department and pay date."""
    tables = open_tables(spark, sources)
    hours = reports.with_expected_hours(
        workload.movement_workload(tables, ["transfer"], site), tables["lookups"]
    )
    return hours.withColumnRenamed("unit_id", "department_id").drop("activity")


def labor_arrival_counts(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return emergency and endoscopy hours from admissions and transfers in, per department and pay date."""
    tables = open_tables(spark, sources)
    workload_df = workload.movement_workload(tables, workload.ARRIVAL_ACTIVITIES, site)
    return reports.with_expected_hours(
        workload_df, tables["lookups"]
    ).withColumnRenamed("unit_id", "department_id")


def labor_imaging_units(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return CT, MRI and ultrasound hours from charged units, per department and pay date."""
    tables = open_tables(spark, sources)
    workload_df = workload.imaging_workload(tables, site)
    return reports.with_expected_hours(
        workload_df, tables["lookups"]
    ).withColumnRenamed("unit_id", "department_id")


def labor_midnight_match_audit(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Count the events that the staffing report drops by matching only midnight timestamps."""
    return reports.midnight_match_losses(open_tables(spark, sources), site)


def labor_unbudgeted_work(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the workload that has no expected hours because its unit, label or target is missing."""
    return reports.find_unbudgeted_work(open_tables(spark, sources), site)


def labor_hours_trend(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return expected hours per label and pay date, with period-over-period change and a six-period moving average."""
    return reports.hours_trend(open_tables(spark, sources), site)


def labor_hours_per_patient_day(
    spark: SparkSession,
    sources: FolderOrTables,
    warehouse: Warehouse | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Return expected staff hours per patient day for each hospital and pay date.

    Patient days come from the census history in ``warehouse``, which is not modified. If no warehouse is given, the
    history is first backfilled into a scratch database. In that case, if ``sources`` is a folder, the staffing
    tables are also registered in that database and read from it.
    """
    tables = open_tables(spark, sources)
    if not warehouse:
        warehouse = Warehouse.scratch(spark, new_scratch_database_name())
        if isinstance(sources, str):
            tables = register_sources(
                spark, sources, warehouse.database, productivity.STAFFING_TABLES
            )
        backfill_census(tables, warehouse, BACKFILL_RUN_TIME, site)
    return productivity.hours_per_patient_day(
        tables, warehouse.read(CENSUS_HISTORY), site
    )


def imaging_demand_forecast(
    spark: SparkSession,
    sources: FolderOrTables,
    train_from: date = date(2023, 1, 1),
    train_through: date = date(2024, 5, 31),
) -> DataFrame:
    """Forecast daily imaging units per department for the 30 days after the training period."""
    return forecast.forecast_imaging_units(
        read_table(spark, sources, "billing_transactions"), train_from, train_through
    )
