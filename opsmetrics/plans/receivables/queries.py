"""Entry points for the receivables queries over the source tables. Loads write to a new scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.config import (
    BACKFILL_RUN_TIME,
    DEFAULT_SITE,
    NIGHTLY_RUN_TIME,
    SiteConfig,
)
from opsmetrics.plans.loading import METRIC_VALUES
from opsmetrics.plans.receivables import (
    aging_metric,
    estimates,
    ledger,
    load_checks,
    reports,
    rollover,
    segments,
)
from opsmetrics.sources.readers import (
    FolderOrTables,
    open_tables,
    read_table,
    read_tables,
)
from opsmetrics.sources.warehouse import Warehouse


def ar_aging_metric_load(
    spark: SparkSession,
    sources: FolderOrTables,
    run_time: datetime = NIGHTLY_RUN_TIME,
    lookback_months: int = 1,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Load the aging metric for one run's window, and return the metric table."""
    warehouse = Warehouse.scratch(spark)
    aging_metric.load_aging_metric(
        open_tables(spark, sources), warehouse, run_time, lookback_months, site
    )
    return warehouse.table(METRIC_VALUES).read()


def ar_aging_metric_backfill(
    spark: SparkSession,
    sources: FolderOrTables,
    run_time: datetime = BACKFILL_RUN_TIME,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Load the aging metric for the whole snapshot history, and return the metric table."""
    warehouse = Warehouse.scratch(spark)
    aging_metric.backfill_aging_metric(
        open_tables(spark, sources), warehouse, run_time, site
    )
    return warehouse.table(METRIC_VALUES).read()


def ar_load_windows(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return the window and source volume of an aging load, for every run date and lookback."""
    return load_checks.load_window_volumes(
        *read_tables(spark, sources, "ar_history", "calendar_days")
    )


def ar_load_reconciliation(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Reconcile source receivables with the amounts loaded into the aging metric, per snapshot."""
    return load_checks.reconcile(open_tables(spark, sources), site)


def ar_unattributed_amounts(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the latest receivables that are not attributed to a practice, by provider and mapping gap."""
    return load_checks.unattributed_amounts(open_tables(spark, sources), site)


def ar_ledger_mismatches(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Find the latest open balances that do not reconcile with their charge in the billing ledger."""
    return ledger.find_ledger_mismatches(
        *read_tables(spark, sources, "ar_history", "billing_transactions")
    )


def charge_posting_lag(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return the service-to-posting lag of professional charges, per month and department."""
    return ledger.charge_lag(read_table(spark, sources, "billing_transactions"))


def ar_aging_by_payer(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return open receivables per snapshot and payer, with one column per age bucket."""
    return reports.aging_by_payer(read_table(spark, sources, "ar_history"))


def ar_aging_by_practice(
    spark: SparkSession,
    sources: FolderOrTables,
    warehouse: Warehouse | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Return the aging metric per snapshot and practice, with one column per age bucket.

    The metric is read from ``warehouse`` if given, and otherwise computed from the source tables.
    """
    tables = open_tables(spark, sources)
    if warehouse:
        metric = warehouse.read(METRIC_VALUES)
    else:
        metric = aging_metric.build_aging_metric_rows(
            tables, BACKFILL_RUN_TIME, site=site
        )
    return reports.aging_by_practice(metric, tables["lookups"], site)


def ar_aging_rollup(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return month-end receivables per age bucket, with subtotals from department up to the organisation."""
    return reports.aging_rollup(read_table(spark, sources, "ar_history"))


def ar_days_outstanding(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return days in accounts receivable per department and month end."""
    return reports.days_outstanding(
        *read_tables(spark, sources, "ar_history", "billing_transactions")
    )


def ar_credit_balances(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return the credit balances awaiting a refund, and how long each has been outstanding."""
    return reports.credit_balances(read_table(spark, sources, "ar_history"))


def ar_top_aged_providers(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return the top ten billing providers per payer by receivables older than 90 days."""
    return reports.top_aged_providers(read_table(spark, sources, "ar_history"))


def ar_bucket_roll_rates(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return roll rates: how much of each age bucket closes or moves to another by the next month end."""
    return rollover.roll_rates(read_table(spark, sources, "ar_history"))


def ar_month_rollforward(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return each payer's monthly change in receivables, broken down by cause."""
    return rollover.month_rollforward(read_table(spark, sources, "ar_history"))


def ar_runoff_projection(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Project the aging and runoff of each payer's current receivables over twelve months."""
    return rollover.runoff_projection(read_table(spark, sources, "ar_history"))


def approx_ar_percentiles(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Estimate percentiles of balance amount and age per snapshot and payer."""
    return estimates.estimate_balance_percentiles(
        read_table(spark, sources, "ar_history")
    )


def approx_hot_provider_payers(
    spark: SparkSession, sources: FolderOrTables
) -> DataFrame:
    """Find the most frequent provider-payer pairs in the history, with estimated row counts."""
    return estimates.find_frequent_provider_payer_pairs(
        read_table(spark, sources, "ar_history")
    )


def provider_aging_segments(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Cluster billing providers into four segments by the distribution of their receivables across age buckets."""
    return segments.cluster_aging_profiles(read_table(spark, sources, "ar_history"))
