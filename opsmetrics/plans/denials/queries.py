"""Denial queries over the source tables. Each load writes to a new scratch warehouse."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.config import DEFAULT_SITE, NIGHTLY_RUN_TIME, SiteConfig
from opsmetrics.plans.denials import fact, predictions, quality, reports
from opsmetrics.plans.loading import METRIC_VALUES
from opsmetrics.sources.readers import (
    FolderOrTables,
    open_tables,
    read_table,
    read_tables,
)
from opsmetrics.sources.warehouse import Warehouse

MODEL_CUTOFF = date(2024, 1, 1)


def denials_full_refresh(
    spark: SparkSession,
    sources: FolderOrTables,
    run_time: datetime = NIGHTLY_RUN_TIME,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Rebuild the denial fact table from the billing source, and return it."""
    warehouse = Warehouse.scratch(spark)
    fact.refresh_denials(open_tables(spark, sources), warehouse, run_time, site)
    return warehouse.table(fact.DENIAL_FACT).read()


def denial_metric_load(
    spark: SparkSession,
    sources: FolderOrTables,
    run_time: datetime = NIGHTLY_RUN_TIME,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Publish monthly denied and recovered amounts as a metric, and return the metric table."""
    warehouse = Warehouse.scratch(spark)
    fact.load_denial_metric(open_tables(spark, sources), warehouse, run_time, site)
    return warehouse.table(METRIC_VALUES).read()


def denials_validation(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Quarantine source denials that fail validation, and return one row per denial and failed rule."""
    return quality.validate_denials(
        open_tables(spark, sources, strict=True), Warehouse.scratch(spark)
    )


def denial_key_orphans(
    spark: SparkSession, sources: FolderOrTables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return denial foreign keys that have no match in the warehouse."""
    return quality.find_orphan_keys(open_tables(spark, sources), site)


def denial_rate_by_payer(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return the denial rate of professional charges per payer and posting month."""
    return reports.rate_by_payer(
        *read_tables(spark, sources, "billing_transactions", "denials_source")
    )


def denial_reason_pareto(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Rank each payer's denial reasons by denied amount, flagging those that account for the top 80 percent."""
    return reports.reason_pareto(
        *read_tables(spark, sources, "denials_source", "lookups")
    )


def denial_recovery_summary(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Summarize recoveries, write-offs and days to close per category and quarter."""
    return reports.recovery_summary(read_table(spark, sources, "denials_source"))


def denial_backlog_aging(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return the backlog of open denials at each month end, by payer and age bucket."""
    return reports.backlog_aging(
        *read_tables(spark, sources, "denials_source", "calendar_days")
    )


def denial_repeat_chains(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Sequence each charge's denials to identify repeated reasons and incorrect first-denial flags."""
    return reports.sequence_repeat_denials(read_table(spark, sources, "denials_source"))


def denied_ar_exposure(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Break down each receivables snapshot by the denial state of its charges."""
    return reports.receivables_exposure(
        *read_tables(spark, sources, "ar_history", "denials_source")
    )


def denial_audit_sample(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Return a deterministic sample of up to 25 denials per payer, with sample weights, for manual audit."""
    return reports.sample_denials_for_audit(
        read_table(spark, sources, "denials_source")
    )


def denial_risk_model(
    spark: SparkSession, sources: FolderOrTables, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the denial probability of each new professional charge."""
    return predictions.predict_denial_probability(
        *read_tables(spark, sources, "billing_transactions", "denials_source"), cutoff
    )


def denial_recovery_model(
    spark: SparkSession, sources: FolderOrTables, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict the recovery probability of each new denial."""
    return predictions.predict_recovery_probability(
        read_table(spark, sources, "denials_source"), cutoff
    )
