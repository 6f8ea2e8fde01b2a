"""ADT event constants, filters and daily aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.dates import days_between, to_day
from opsmetrics.functions.text import ci_in, composite_key
from opsmetrics.operators.aggregates import subtype_counts

# The values of event_subtype. LOA is a leave of absence.
ADMIT = "Admit"
DISCHARGE = "Discharge"
TRANSFER_IN = "Transfer In"
TRANSFER_OUT = "Transfer Out"
LEAVE_OUT = "LOA Out"
LEAVE_IN = "LOA In"

# The values of event_type that mark a patient's arrival in a department.
ADMIT_TYPE = 1
TRANSFER_IN_TYPE = 3
ARRIVAL_TYPES = (ADMIT_TYPE, TRANSFER_IN_TYPE)


def is_event(*subtypes: str) -> Column:
    """Return a predicate that matches events with any of the given subtypes."""
    return ci_in("event_subtype", *subtypes)


def event_time_if_subtype(subtype: str) -> Column:
    """Return the event timestamp if the subtype matches, otherwise null."""
    return F.when(is_event(subtype), F.col("event_datetime"))


def get_dated_events(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null timestamp and add ``event_date``."""
    return events.filter(F.col("event_datetime").isNotNull()).withColumn(
        "event_date", to_day("event_datetime")
    )


def get_visit_events(events: DataFrame) -> DataFrame:
    """Return the dated events with a non-null ``visit_id``."""
    return get_dated_events(events).filter(F.col("visit_id").isNotNull())


def get_latest_discharges(events: DataFrame) -> DataFrame:
    """Return the latest discharge timestamp of each discharged visit as ``discharged_at``."""
    discharges = get_visit_events(events).filter(is_event(DISCHARGE))
    return discharges.groupBy("visit_id").agg(
        F.max("event_datetime").alias("discharged_at")
    )


def event_agg_columns() -> list[Column]:
    """Return aggregates for the admission, leave, return and discharge counts and the latest discharge time."""
    aliases = {
        ADMIT: "admits",
        LEAVE_OUT: "loa_begins",
        LEAVE_IN: "loa_returns",
        DISCHARGE: "discharges",
    }
    return [
        *subtype_counts("event_subtype", aliases),
        F.max(event_time_if_subtype(DISCHARGE)).alias("discharge_datetime"),
    ]


def pivot_events(events: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Pivot the census source's events to one row per visit, day, location and room, without deduplicating.

    The columns are counts, not flags, and include redelivered events. The census history is built on them.
    """
    return (
        get_dated_events(events)
        .filter(F.col("data_source") == site.census_source)
        .groupBy("visit_id", "event_date", "location_id", "room_id")
        .agg(
            *event_agg_columns(),
            F.max("transfer_to").alias("transfer_to"),
            F.max("transfer_from").alias("transfer_from"),
        )
        .select(
            composite_key("visit_id", "event_date").alias("visit_date_id"),
            "visit_id",
            "event_date",
            "location_id",
            "room_id",
            "admits",
            "loa_begins",
            "loa_returns",
            "discharges",
            "transfer_to",
            "transfer_from",
            "discharge_datetime",
        )
    )


def count_late_and_duplicate_events(events: DataFrame) -> DataFrame:
    """Count duplicate deliveries and late-arriving events per source and day.

    A late event was recorded after its event date and missed that day's census, so the day ``needs_reload``.
    """
    days_late = F.greatest(days_between("event_date", "recorded_datetime"), F.lit(0))
    is_late = F.col("days_late") > 0
    return (
        get_dated_events(events)
        .groupBy("data_source", "event_date", "event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.max(days_late).alias("days_late"),
            F.bool_or(is_event(DISCHARGE)).alias("is_discharge"),
        )
        .groupBy("data_source", "event_date")
        .agg(
            F.count("*").alias("events"),
            F.sum(F.col("deliveries") - 1).alias("repeated_rows"),
            F.count_if(is_late).alias("late_events"),
            F.count_if(is_late & F.col("is_discharge")).alias("late_discharges"),
            F.max("days_late").alias("max_days_late"),
            F.bool_or(is_late).alias("needs_reload"),
        )
    )
