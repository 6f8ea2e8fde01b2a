"""Warehouse operations queries over the source tables. Loads write to a new scratch warehouse."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.config import DEFAULT_SITE, NIGHTLY_RUN_TIME, SiteConfig
from opsmetrics.plans.denials.fact import DENIALS_JOB
from opsmetrics.plans.operations import coverage, keys, landing, nightly
from opsmetrics.sources.readers import FolderOrTables, open_tables
from opsmetrics.sources.warehouse import Warehouse


def warehouse_nightly_run(
    spark: SparkSession,
    sources: FolderOrTables,
    run_time: datetime = NIGHTLY_RUN_TIME,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Simulate two nightly runs, stopping and resuming the second after the denial load; return the audit table."""
    tables = open_tables(spark, sources)
    warehouse = Warehouse.scratch(spark)
    nightly.run_nightly(tables, warehouse, run_time - timedelta(days=1), site)
    nightly.run_nightly(tables, warehouse, run_time, site, stop_after=DENIALS_JOB)
    nightly.run_nightly(tables, warehouse, run_time, site)
    return warehouse.table(nightly.LOAD_AUDIT).read()


def remote_source_extract(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Land the denial, ADT, account and room census tables, and report their row counts, freshness and fingerprints.

    Typically ``sources`` specifies a ``JdbcSource`` for each table.
    """
    remote_tables = open_tables(spark, sources, strict=True)
    return landing.build_landing_report(
        landing.land_sources(remote_tables, Warehouse.scratch(spark))
    )


def calendar_coverage_audit(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Report activity whose date is not covered by the calendar or by a pay period."""
    return coverage.find_calendar_gaps(open_tables(spark, sources))


def source_key_audit(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Check that source table keys meet the completeness and uniqueness assumptions of the jobs."""
    return keys.audit_source_keys(open_tables(spark, sources))
