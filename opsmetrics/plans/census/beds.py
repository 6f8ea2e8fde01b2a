"""Shared census transformations for beds, occupants and discharges.

The bed feed identifies a bed by room code and bed letter. Together they form ``bed_name``, the join key to ``rooms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.dates import to_day
from opsmetrics.functions.text import composite_key
from opsmetrics.operators.aggregates import collect_distinct_days
from opsmetrics.operators.joins import null_safe_join
from opsmetrics.plans.movements.events import DISCHARGE, pivot_events, is_event
from opsmetrics.sources.readers import Tables

BED_DAY_KEYS = ["census_date", "bed_name"]
VISIT_DAY_KEYS = ["census_date", "visit_id"]


def get_census_beds(rooms: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Return the beds covered by the census. Records that share a ``bed_name`` are treated as separate beds."""
    beds = rooms.filter(F.col("data_source") == site.census_source)
    return beds.select(
        "room_id", F.col("room_name").alias("bed_name"), "location_id", "is_licensed"
    )


def get_feed_entries(room_census: DataFrame) -> DataFrame:
    """Return ``census_date``, ``bed_name`` and ``visit_id`` for every row of the bed feed."""
    return room_census.select(
        to_day("census_datetime").alias("census_date"),
        composite_key("room_code", "bed").alias("bed_name"),
        "visit_id",
    )


def get_occupants(room_census: DataFrame) -> DataFrame:
    """Return feed entries with a non-null date, including duplicates and entries with a null ``visit_id``."""
    return get_feed_entries(room_census.filter(F.col("census_datetime").isNotNull()))


def shift_to_next_day(entries: DataFrame) -> DataFrame:
    """Add one day to ``census_date`` so that a join on the date matches the previous day's entries."""
    return entries.withColumn("census_date", F.date_add("census_date", 1))


def get_feed_days(room_census: DataFrame) -> Column:
    """Return the distinct dates in the feed as an array column."""
    return collect_distinct_days(room_census, "census_datetime")


def count_visit_movements(
    events: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Count movements per visit, ``census_date`` and place, excluding events with a null ``visit_id``."""
    return pivot_events(
        events.filter(F.col("visit_id").isNotNull()), site
    ).withColumnRenamed("event_date", "census_date")


def find_vacated_beds(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Return the beds vacated by a discharge on each day, with the discharged visit.

    As in the census history, a discharge counts only if it is the visit's only one for that place and day.
    The visit's bed comes from the previous day's feed. It is vacant if, on the discharge date, it has no
    entry or has an entry with a null ``visit_id``.
    """
    discharges = (
        count_visit_movements(tables["adt_events"].filter(is_event(DISCHARGE)), site)
        .filter(F.col("discharges") == 1)
        .groupBy(*VISIT_DAY_KEYS)
        .agg(F.max("discharge_datetime").alias("discharge_datetime"))
    )
    entries = get_occupants(tables["room_census"])
    occupied = (
        entries.groupBy(*BED_DAY_KEYS)
        .agg(F.bool_and(F.isnotnull("visit_id")).alias("is_held"))
        .filter("is_held")
    )
    departures = null_safe_join(
        shift_to_next_day(entries.distinct()), discharges, VISIT_DAY_KEYS
    )
    return (
        null_safe_join(departures, occupied, BED_DAY_KEYS, "left_anti")
        .join(get_census_beds(tables["rooms"], site), "bed_name")
        .select(
            "census_date",
            "room_id",
            "visit_id",
            F.col("bed_name").alias("room_name"),
            "discharge_datetime",
        )
    )
