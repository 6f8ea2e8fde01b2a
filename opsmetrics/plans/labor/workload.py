"""Workload counts for the nine activities. Each fact table feeds three activities and is read once.

All counts share the columns ``activity``, ``unit_id``, ``pay_date`` and ``target_events``. Case and
movement counts also include ``midnight_events``: the count when only timestamps at exactly midnight
are matched to a pay period, or null if the group has no such row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.amounts import total
from opsmetrics.functions.dates import is_midnight, to_day
from opsmetrics.functions.text import ci_in, ci_like
from opsmetrics.operators.rows import matching_condition_names
from opsmetrics.plans.charges import get_imaging_charges
from opsmetrics.plans.dimensions import with_lookup_name, with_pay_date
from opsmetrics.plans.labor.labels import CASE_ACTIVITIES
from opsmetrics.plans.movements.events import ARRIVAL_TYPES, TRANSFER_IN_TYPE
from opsmetrics.sources.readers import Tables

ARRIVAL_ACTIVITIES = ("emergency", "gastro")
MOVEMENT_ACTIVITIES = ("transfer", *ARRIVAL_ACTIVITIES)


def count_posted_cases(tables: Tables, by: Sequence[str]) -> DataFrame:
    """Count distinct posted cases, grouped by the ``by`` columns and pay date."""
    cases = tables["visit_cases"].filter(ci_in("log_status", "Posted"))
    at_midnight = F.col("at_midnight")
    return (
        with_pay_date(cases, "service_datetime", tables["calendar_days"])
        .groupBy(*by, "pay_date", "case_id")
        .agg(F.bool_or(is_midnight("service_datetime")).alias("at_midnight"))
        .groupBy(*by, "pay_date")
        .agg(
            F.count("case_id").alias("target_events"),
            F.when(
                F.bool_or(at_midnight), F.count(F.when(at_midnight, F.col("case_id")))
            ).alias("midnight_events"),
        )
    )


def case_workload(tables: Tables) -> DataFrame:
    """Compute surgical, recovery and sterile-supply workload per location. Each posted case counts toward all three."""
    location_counts = count_posted_cases(tables, ["location_id"]).withColumnRenamed(
        "location_id", "unit_id"
    )
    return location_counts.withColumn(
        "activity", F.explode(F.lit(list(CASE_ACTIVITIES)))
    )


def movement_workload(
    tables: Tables,
    activities: Sequence[str] = MOVEMENT_ACTIVITIES,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Compute ward, emergency and endoscopy workload from department arrivals of the staffed hospitals' patients.

    Transfers into an emergency, unknown or unnamed department are kept and grouped under a null ``unit_id``.
    """
    name_col = "department_name"
    activity_conditions = {
        "transfer": F.col("event_type") == TRANSFER_IN_TYPE,
        "emergency": ci_like(name_col, site.emergency_pattern),
        "gastro": ci_like(name_col, site.gastro_pattern)
        & ~ci_like(name_col, site.gastro_excluded_pattern),
    }
    selected_conditions = {
        activity: activity_conditions[activity] for activity in activities
    }
    keep_unit_id = (F.col("activity") != "transfer") | ~ci_like(
        name_col, site.transfer_excluded_pattern
    )

    def with_department_name(df: DataFrame) -> DataFrame:
        return with_lookup_name(
            df, tables["lookups"], "department", "department_id", name_col
        )

    arrivals = tables["adt_events"].filter(F.col("event_type").isin(*ARRIVAL_TYPES))
    staffed_accounts = tables["reg_accounts"].filter(
        F.col("discharge_location_id").isin(list(site.staffed_hospitals))
    )
    # Redelivered events are exact duplicates and fall into the same group, so the distinct counts are safe to sum.
    event_counts = (
        with_department_name(
            with_pay_date(arrivals, "event_datetime", tables["calendar_days"])
        )
        .filter(F.greatest(F.lit(False), *selected_conditions.values()))
        .join(staffed_accounts.select("visit_id"), "visit_id", "left_semi")
        .groupBy(
            "department_id",
            "pay_date",
            "event_type",
            is_midnight("event_datetime").alias("at_midnight"),
        )
        .agg(F.count_distinct("event_id").alias("events"))
    )
    return (
        with_department_name(event_counts)
        .withColumn(
            "activity", F.explode(matching_condition_names(selected_conditions))
        )
        .groupBy(
            "activity",
            F.when(keep_unit_id, F.col("department_id")).alias("unit_id"),
            "pay_date",
        )
        .agg(
            F.sum("events").alias("target_events"),
            F.sum(F.when(F.col("at_midnight"), F.col("events"))).alias(
                "midnight_events"
            ),
        )
    )


def imaging_work(
    transactions: DataFrame, calendar: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return one row per imaging charge and flagged ``activity``, with ``unit_id``, ``pay_date`` and ``units``.

    Supports both batch and streaming input.
    """
    charges = get_imaging_charges(transactions).filter(
        to_day("date_of_service") >= site.imaging_since
    )
    return with_pay_date(charges, "date_of_service", calendar).select(
        F.explode("activities").alias("activity"),
        F.col("department_id").alias("unit_id"),
        "pay_date",
        "units",
    )


def imaging_workload(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Compute CT, MRI and ultrasound workload as the total charged units per department and pay date."""
    charges = imaging_work(
        tables["billing_transactions"], tables["calendar_days"], site
    )
    return charges.groupBy("activity", "unit_id", "pay_date").agg(
        total("units").alias("target_events")
    )
