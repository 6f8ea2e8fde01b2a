"""Reports on expected staff hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.amounts import TOTAL_TYPE, safe_divide, total
from opsmetrics.functions.columns import zero_if_null
from opsmetrics.operators.rows import union_all
from opsmetrics.operators.running import fill_missing_days
from opsmetrics.plans.labor import workload
from opsmetrics.plans.labor.labels import with_hours, with_label
from opsmetrics.sources.readers import Tables
from opsmetrics.sources.schemas import HOURS

# For these activities, the existing report assigns a pay period only to timestamps at exactly midnight.
MIDNIGHT_ONLY_ACTIVITIES = ("recovery", "emergency", "gastro")


def with_expected_hours(workload_df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``label`` and ``stats_hours`` to a workload, dropping sterile-supply rows whose location matches no rule."""
    in_scope = with_label(workload_df, lookups).filter(
        (F.col("activity") != "sterile") | F.col("rule_id").isNotNull()
    )
    labelled = in_scope.select(
        "activity", "unit_id", "pay_date", "label", "target_events"
    )
    return with_hours(labelled, lookups, "target_events")


def compute_all_activity_hours(
    tables: Tables, midnight_only: Sequence[str] = (), site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Compute expected hours for all nine activities. Those in ``midnight_only`` count only midnight timestamps."""
    workload_df = union_all(
        workload.case_workload(tables),
        workload.movement_workload(tables, site=site),
        workload.imaging_workload(tables, site),
    )
    is_midnight_only = F.col("activity").isin(list(midnight_only))
    event_count = (
        F.when(is_midnight_only, F.col("midnight_events"))
        .otherwise(F.col("target_events"))
        .cast(TOTAL_TYPE)
    )
    filtered = workload_df.filter(
        ~is_midnight_only | F.col("midnight_events").isNotNull()
    ).withColumn("target_events", event_count)
    return with_expected_hours(filtered, tables["lookups"])


def build_staffing_report(
    tables: Tables,
    midnight_only: Sequence[str] = MIDNIGHT_ONLY_ACTIVITIES,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Build the staffing report, with one row per activity, unit and pay date, shown under the unit's label.

    Units that share a label remain separate rows. ``labor_target`` is a null placeholder column that downstream
    consumers expect. Pass an empty ``midnight_only`` to count every event regardless of time of day.
    """
    return compute_all_activity_hours(tables, midnight_only, site).select(
        "pay_date",
        F.col("label").alias("location_name"),
        "target_events",
        F.lit(None).cast(TOTAL_TYPE).alias("labor_target"),
        "stats_hours",
    )


def midnight_match_losses(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Count the events per activity and pay date that the staffing report drops by matching only midnight timestamps.

    Recovery cases are deduplicated across locations, so a case in two locations counts once here.
    """
    counts = union_all(
        workload.count_posted_cases(tables, by=[]).withColumn(
            "activity", F.lit("recovery")
        ),
        workload.movement_workload(tables, workload.ARRIVAL_ACTIVITIES, site),
    )
    return (
        counts.groupBy("activity", "pay_date")
        .agg(
            F.sum("target_events").alias("day_events"),
            zero_if_null(F.sum("midnight_events")).alias("midnight_events"),
        )
        .withColumn("lost_events", F.col("day_events") - F.col("midnight_events"))
        .withColumn("lost_share", safe_divide("lost_events", "day_events"))
    )


def find_unbudgeted_work(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Return the workload with no expected hours per activity and unit, with ``gap`` identifying the missing lookup.

    The staffing report shows these rows with null hours, so they are easy to overlook.
    """
    gap_reason = (
        F.when(F.isnull("unit_id"), "no_unit")
        .when(F.isnull("label"), "no_label")
        .otherwise("no_target")
    )
    return (
        compute_all_activity_hours(tables, site=site)
        .filter(F.isnull("stats_hours") & F.isnotnull("target_events"))
        .groupBy("activity", "unit_id", "label", gap_reason.alias("gap"))
        .agg(
            total("target_events").alias("target_events"),
            F.min("pay_date").alias("first_pay_date"),
            F.max("pay_date").alias("last_pay_date"),
        )
    )


def hours_trend(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Compute hours per label and pay date, with period-over-period change and a moving average.

    Each label's series runs from its first to its last pay date with hours, and gaps are filled with 0. Events
    are counted by date, regardless of time of day. The moving average covers up to six pay dates.
    """
    hours = F.col("stats_hours")
    label_hours = (
        compute_all_activity_hours(tables, site=site)
        .filter(hours.isNotNull())
        .groupBy("label", F.col("pay_date").alias("calendar_date"))
        .agg(F.sum(hours).alias("stats_hours"))
    )
    pay_dates = tables["calendar_days"].select(F.col("pay_date").alias("calendar_date"))
    label_window = Window.partitionBy("label")
    ordered_window = label_window.orderBy("pay_date")
    rolling_window = ordered_window.rowsBetween(-5, Window.currentRow)
    active_date = F.when(hours.isNotNull(), F.col("pay_date"))
    in_active_range = F.col("pay_date").between(
        F.min(active_date).over(label_window), F.max(active_date).over(label_window)
    )
    # Use precision 37, one below the maximum, so Spark can subtract without reducing the scale.
    change = hours.cast("decimal(37,6)") - F.col("previous_hours").cast("decimal(37,6)")
    return (
        fill_missing_days(label_hours, ["label"], pay_dates)
        .withColumnRenamed("calendar_date", "pay_date")
        .withColumn("is_staffed", in_active_range)
        .filter("is_staffed")
        .select(
            "label", "pay_date", zero_if_null(hours).cast(HOURS).alias("stats_hours")
        )
        .withColumn("previous_hours", F.lag(hours).over(ordered_window))
        .withColumn("change_hours", change.cast(HOURS))
        .withColumn(
            "mean_hours_6",
            safe_divide(
                F.sum(hours).over(rolling_window), F.count("*").over(rolling_window)
            ),
        )
    )
