"""The aging metric: open receivables by age bucket and practice, published in the metric table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.aging import bucketize
from opsmetrics.functions.amounts import total
from opsmetrics.functions.dates import format_timestamp, truncate_to_seconds
from opsmetrics.operators.joins import calendar_join
from opsmetrics.plans.loading import (
    to_metric_rows,
    replace_metric,
    reporting_failure,
    make_run_tag,
)
from opsmetrics.plans.providers.practices import with_practice_shares
from opsmetrics.plans.receivables.snapshots import get_open_items
from opsmetrics.sources.readers import Tables
from opsmetrics.sources.warehouse import Version, Warehouse

log = logging.getLogger(__name__)

AGING_JOB = "ar_aging"


@dataclass(frozen=True)
class LoadWindow:
    """The inclusive range of snapshot dates that a load covers."""

    start: date
    end: date

    def __str__(self) -> str:
        return f"{self.start} & {self.end}"


def get_load_window(run_date: date, lookback_months: int = 1) -> LoadWindow:
    """Return a window covering the run's month to date, the previous month, and ``lookback_months`` months before that.

    Previously loaded months are reloaded to pick up late-arriving rows.
    """
    if lookback_months < 0:
        raise ValueError("The look-back cannot be negative.")
    year, month = divmod(
        run_date.year * 12 + run_date.month - 1 - (lookback_months + 1), 12
    )
    return LoadWindow(date(year, month + 1, 1), run_date)


def build_aging_metric_rows(
    tables: Tables,
    run_time: datetime,
    window: LoadWindow | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Build the metric rows for the snapshots in the calendar, restricted to ``window`` if given.

    Rows are dated by the snapshot's month. ``report_group1`` is the age bucket, and ``report_group3`` is the
    snapshot timestamp truncated to seconds, which distinguishes snapshots within a month. An amount is counted
    once per match in the provider mappings; ``load_checks.reconcile`` measures the effect of this fan-out.
    """
    items = get_open_items(tables["ar_history"])
    if window:
        items = items.filter(F.col("snapshot_date").between(window.start, window.end))
    aggregated = (
        with_practice_shares(items, tables, site)
        .groupBy(
            truncate_to_seconds("ar_history_date").alias("ar_history_date"),
            "data_source",
            "location_id",
            "department_id",
            F.col("billing_provider_id").alias("provider_id"),
            "practice_id",
            "payer_id",
            bucketize("age").alias("report_group1"),
        )
        .agg(total(F.col("amount") * F.col("copies")).alias("metric_value"))
    )
    months = tables["calendar_days"].select(
        "calendar_date", F.col("first_day_of_month").alias("metric_value_date")
    )
    labelled = calendar_join(aggregated, "ar_history_date", months).withColumns(
        {
            "report_group2": F.lit("Snapshot"),
            "report_group3": format_timestamp("ar_history_date"),
        }
    )
    return to_metric_rows(
        labelled.drop("ar_history_date", "calendar_date"),
        site.aging_metric_id,
        run_time,
    )


def load_aging_metric(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime,
    lookback_months: int = 1,
    site: SiteConfig = DEFAULT_SITE,
) -> Version:
    """Atomically replace the metric from the start of the load window onward.

    The delete has no upper bound: a back-dated run also removes the months after its own.
    """
    window = get_load_window(run_time.date(), lookback_months)
    with reporting_failure(f"The aging load between {window}"):
        metric_rows = build_aging_metric_rows(tables, run_time, window, site)
        version = replace_metric(
            warehouse,
            site.aging_metric_id,
            metric_rows,
            window.start,
            make_run_tag(AGING_JOB, run_time),
        )
    log.info("Aging load between %s: deleted %d rows", window, version.deleted)
    log.info("Aging load between %s: inserted %d rows", window, version.inserted)
    return version


def backfill_aging_metric(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE,
) -> Version:
    """Atomically replace the metric's full history, for an initial load or after the mappings change."""
    with reporting_failure("The aging backfill"):
        version = replace_metric(
            warehouse,
            site.aging_metric_id,
            build_aging_metric_rows(tables, run_time, site=site),
        )
    log.info(
        "Aging backfill: deleted %d rows, inserted %d",
        version.deleted,
        version.inserted,
    )
    return version
