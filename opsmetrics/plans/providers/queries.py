"""Entry points for the provider queries over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.config import BACKFILL_RUN_TIME, DEFAULT_SITE, SiteConfig
from opsmetrics.plans.denials.fact import DENIAL_FACT, refresh_denials
from opsmetrics.plans.loading import METRIC_VALUES
from opsmetrics.plans.providers import identities, practices, revenue
from opsmetrics.plans.receivables.aging_metric import backfill_aging_metric
from opsmetrics.sources.readers import (
    FolderOrTables,
    open_tables,
    read_table,
    read_tables,
)
from opsmetrics.sources.warehouse import Warehouse, new_scratch_database_name


def transaction_practice_assignment(
    spark: SparkSession, sources: FolderOrTables
) -> DataFrame:
    """Assign one practice to each billing transaction, as of its posting date."""
    return practices.assign_practices(open_tables(spark, sources))


def practice_span_overlaps(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Find the date ranges in which a parent provider has overlapping practice spans."""
    return practices.find_span_overlaps(
        read_table(spark, sources, "practice_providers")
    )


def provider_root_resolution(spark: SparkSession, sources: FolderOrTables) -> DataFrame:
    """Resolve each provider id to its root provider, and flag ids whose links lead to a cycle."""
    return identities.resolve_root_providers(
        read_table(spark, sources, "provider_links")
    )


def provider_identity_clusters(
    spark: SparkSession, sources: FolderOrTables
) -> DataFrame:
    """Group linked provider ids into identity clusters, with each cluster's open receivables."""
    return identities.build_identity_clusters(
        *read_tables(spark, sources, "provider_links", "ar_history")
    )


def practice_revenue_scorecard(
    spark: SparkSession,
    sources: FolderOrTables,
    warehouse: Warehouse | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Return charges, payments, denials and closing receivables per practice and month.

    Receivables and denials are read from ``warehouse``, which is not modified. If no warehouse is given,
    both are first loaded into a scratch warehouse.
    """
    tables = open_tables(spark, sources)
    if not warehouse:
        warehouse = Warehouse.scratch(spark, new_scratch_database_name())
        backfill_aging_metric(tables, warehouse, BACKFILL_RUN_TIME, site)
        refresh_denials(tables, warehouse, BACKFILL_RUN_TIME, site)
    return revenue.build_revenue_scorecard(
        tables, warehouse.read(METRIC_VALUES), warehouse.read(DENIAL_FACT), site
    )
