"""Volume planning and data quality checks for aging metric loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.amounts import TOTAL_TYPE, total, sum_or_zero
from opsmetrics.functions.columns import is_true, zero_if_null
from opsmetrics.functions.dates import month_start
from opsmetrics.functions.text import composite_key
from opsmetrics.operators.joins import calendar_join, with_membership_flag
from opsmetrics.plans.providers.practices import with_practice_shares, with_total_copies
from opsmetrics.plans.receivables.snapshots import (
    get_all_items,
    get_latest_open_items,
    get_open_items,
)
from opsmetrics.sources.readers import Tables


def load_window_volumes(
    ar_history: DataFrame, calendar: DataFrame, lookbacks: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Return the load window and source volume for every possible run date and lookback in months.

    Use this to size a reload before running it. The window matches ``aging_metric.get_load_window``.
    """
    exploded_lookbacks = F.explode(F.lit(sorted(set(lookbacks)))).alias(
        "lookback_months"
    )
    months_back = F.col("lookback_months") + 1
    items = get_open_items(ar_history)
    snapshots = items.groupBy("snapshot_date").agg(
        F.count("*").alias("rows"), total("amount").alias("amount")
    )
    # A snapshot is read by runs in its own month and in each later month whose load window includes it.
    snapshots_by_run_month = (
        calendar_join(snapshots, "snapshot_date", calendar, "left_semi")
        .select(*snapshots.columns, exploded_lookbacks)
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), months_back)))
        .withColumn(
            "run_month", F.add_months(month_start("snapshot_date"), "months_later")
        )
    )
    runs = calendar.select(
        F.col("calendar_date").alias("run_date"),
        month_start("calendar_date").alias("run_month"),
        exploded_lookbacks,
    )
    is_in_window = F.col("snapshot_date") <= F.col("run_date")
    return (
        runs.join(snapshots_by_run_month, ["run_month", "lookback_months"], "left")
        .withColumn("window_start", F.add_months("run_month", -months_back))
        .withColumn(
            "scope_text", composite_key("window_start", "run_date", separator=" & ")
        )
        .groupBy("run_date", "lookback_months", "window_start", "scope_text")
        .agg(
            zero_if_null(F.sum(F.when(is_in_window, F.col("rows")))).alias(
                "source_rows"
            ),
            F.count_if(is_in_window).alias("snapshot_days"),
            sum_or_zero("amount", where=is_in_window).alias("source_amount"),
        )
    )


def reconcile(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Reconcile the metric with the source per snapshot, accounting for dropped credits and join fan-out.

    ``dropped_rows`` have no positive amount. ``multiplied_rows`` match the provider mappings more than once,
    and ``excess_amount`` is the amount that their duplicates add to the metric.
    """
    amount, copies = F.col("amount"), F.col("copies")
    subtotals = (
        with_total_copies(get_all_items(tables["ar_history"]), tables, site)
        .groupBy("snapshot_date", "copies", is_true(amount > 0).alias("is_open"))
        .agg(F.count("*").alias("rows"), total("amount").alias("amount"))
    )
    is_open = F.col("is_open")
    row_count = F.col("rows")
    return (
        subtotals.groupBy("snapshot_date")
        .agg(
            F.sum(row_count).alias("source_rows"),
            F.sum(F.when(is_open, 0).otherwise(row_count)).alias("dropped_rows"),
            sum_or_zero(amount, where=~is_open).alias("credit_amount"),
            sum_or_zero(amount, where=is_open).alias("positive_amount"),
            sum_or_zero(amount * copies, where=is_open).alias("loaded_amount"),
            F.sum(F.when(is_open & (copies > 1), row_count).otherwise(0)).alias(
                "multiplied_rows"
            ),
        )
        .withColumn(
            "excess_amount",
            (F.col("loaded_amount") - F.col("positive_amount")).cast(TOTAL_TYPE),
        )
    )


def unattributed_amounts(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Return the metric amounts that have no practice in the latest snapshot, per provider and mapping ``gap``."""
    amounts = (
        with_practice_shares(get_latest_open_items(tables["ar_history"]), tables, site)
        .filter(F.isnull("practice_id"))
        .groupBy(
            F.col("billing_provider_id").alias("provider_id"),
            F.isnotnull("claimed_practice").alias("is_claimed"),
            F.isnotnull("post_date").alias("is_posted"),
        )
        .agg(
            total(F.col("amount") * F.col("copies")).alias("amount"),
            F.min("post_date").alias("first_post_date"),
        )
    )
    parent_links = tables["provider_links"].filter(F.isnotnull("parent_provider_id"))
    gap_reason = (
        F.when(F.col("is_claimed"), "unlisted_practice")
        .when(F.isnull("provider_id"), "no_provider")
        .when(~F.col("is_linked"), "no_link")
        .when(~F.col("is_posted"), "no_post_date")
        .otherwise("no_span")
    )
    return (
        with_membership_flag(
            amounts,
            parent_links.select(F.col("child_provider_id").alias("provider_id")),
            "is_linked",
        )
        .groupBy("provider_id", gap_reason.alias("gap"))
        .agg(
            total("amount").alias("amount"),
            F.min("first_post_date").alias("first_post_date"),
        )
    )
