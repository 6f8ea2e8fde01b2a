"""Entry points for streaming queries over a folder of source tables.

Each query processes all available data and returns the contents of its target table. Pass the warehouse
from an earlier call as ``into`` to process only new files; otherwise a scratch warehouse is created.
Pass a trigger interval such as ``"1 minute"`` as ``every`` to keep the query running until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.sources.readers import read_table, read_tables, stream_table
from opsmetrics.sources.warehouse import Warehouse
from opsmetrics.streaming import billing, movements
from opsmetrics.streaming.sinks import read_appended


def stream_adt_visit_tallies(
    spark: SparkSession,
    folder: str,
    into: Warehouse | None = None,
    every: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Return daily admission, leave and discharge counts per visit, ignoring duplicate events."""
    warehouse = into or Warehouse.scratch(spark)
    events = stream_table(spark, folder, "adt_events")
    movements.start_visit_event_counts(
        events, warehouse, every, site
    ).awaitTermination()
    return warehouse.table(movements.VISIT_EVENT_COUNTS).read()


def stream_bed_board(
    spark: SparkSession,
    folder: str,
    into: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return the current bed state of every room."""
    warehouse = into or Warehouse.scratch(spark)
    events = stream_table(spark, folder, "adt_events")
    movements.start_bed_states(events, warehouse, every).awaitTermination()
    return movements.read_bed_board(warehouse, read_table(spark, folder, "rooms"))


def stream_admit_discharge_pairs(
    spark: SparkSession,
    folder: str,
    into: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return admission-discharge pairs and the admissions that are still unmatched."""
    warehouse = into or Warehouse.scratch(spark)
    events = stream_table(spark, folder, "adt_events")
    movements.start_admission_pairs(events, warehouse, every).awaitTermination()
    return movements.admission_pairs(warehouse)


def stream_emergency_arrivals(
    spark: SparkSession,
    folder: str,
    into: Warehouse | None = None,
    every: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Return emergency department arrival counts in four-hour sliding windows."""
    warehouse = into or Warehouse.scratch(spark)
    events = stream_table(spark, folder, "adt_events")
    lookups = read_table(spark, folder, "lookups")
    movements.start_emergency_arrivals(
        events, lookups, warehouse, every, site
    ).awaitTermination()
    return warehouse.table(movements.EMERGENCY_ARRIVALS).read()


def stream_imaging_hours(
    spark: SparkSession,
    folder: str,
    into: Warehouse | None = None,
    every: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Return expected imaging hours per activity, label and pay date."""
    warehouse = into or Warehouse.scratch(spark)
    transactions = stream_table(spark, folder, "billing_transactions")
    calendar, lookups = read_tables(spark, folder, "calendar_days", "lookups")
    billing.start_imaging_hours(
        transactions, calendar, lookups, warehouse, every, site
    ).awaitTermination()
    return warehouse.table(billing.IMAGING_HOURS).read()


def stream_denials_worklist(
    spark: SparkSession,
    folder: str,
    into: Warehouse | None = None,
    every: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Return the worklist of unresolved denials, each written exactly once."""
    warehouse = into or Warehouse.scratch(spark)
    denials = stream_table(spark, folder, "denials_source")
    lookups = read_table(spark, folder, "lookups")
    billing.start_denial_worklist(
        denials, lookups, warehouse, every, site
    ).awaitTermination()
    return read_appended(warehouse, billing.DENIAL_WORKLIST)


def stream_ar_aging_totals(
    spark: SparkSession,
    folder: str,
    into: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return aging totals per snapshot, source, payer and age bucket."""
    warehouse = into or Warehouse.scratch(spark)
    ar_history = stream_table(spark, folder, "ar_history")
    calendar = read_table(spark, folder, "calendar_days")
    billing.start_aging_totals(
        ar_history, calendar, warehouse, every
    ).awaitTermination()
    return warehouse.table(billing.AGING_TOTALS).read()


def stream_cumulative_units(
    spark: SparkSession,
    folder: str,
    into: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Return monthly units per department with their running total."""
    warehouse = into or Warehouse.scratch(spark)
    transactions = stream_table(spark, folder, "billing_transactions")
    calendar = read_table(spark, folder, "calendar_days")
    billing.start_monthly_units(
        transactions, calendar, warehouse, every
    ).awaitTermination()
    return warehouse.table(billing.MONTHLY_UNITS).read()
