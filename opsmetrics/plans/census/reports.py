"""Occupancy reports built from the census history or directly from the bed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.amounts import safe_divide
from opsmetrics.functions.columns import is_true, zero_if_null
from opsmetrics.functions.dates import month_start
from opsmetrics.operators.aggregates import latest_day
from opsmetrics.operators.intervals import find_consecutive_days
from opsmetrics.operators.joins import with_membership_flag, null_safe_join
from opsmetrics.operators.ordered import Timeline, with_history
from opsmetrics.plans.census.beds import (
    BED_DAY_KEYS,
    get_census_beds,
    get_feed_days,
    get_occupants,
    shift_to_next_day,
)
from opsmetrics.plans.dimensions import with_care_names
from opsmetrics.sources.readers import Tables


def build_daily_summary(history: DataFrame) -> DataFrame:
    """Aggregate the census history by source, day and location, including patients in the same bed as the previous day.

    The history contains empty-bed rows and can contain duplicate patients, so summing its columns would
    overcount. Each patient is counted once per bed and day, and occupants with a null ``patient_id`` are excluded.
    """
    group_keys = ["data_source", "census_date", "location_id"]
    occupant_keys = ["room_id", "patient_id"]
    count_conditions = {
        "patients": F.col("is_discharge") == 0,
        "admitted": F.col("is_admit") > 0,
        "on_leave": F.col("is_loa") == 1,
        "discharged": F.col("is_discharge") == 1,
    }
    occupants = history.groupBy(*group_keys, *occupant_keys).agg(
        *[
            F.bool_or(condition & F.isnotnull("patient_id")).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    prior_occupants = shift_to_next_day(occupants.filter("patients")).select(
        "data_source", "census_date", *occupant_keys
    )
    return (
        with_membership_flag(occupants, prior_occupants, "had_bed")
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("room_id").alias("beds"),
            *[F.count_if(name).alias(name) for name in count_conditions],
            F.count_if(F.col("patients") & F.col("had_bed")).alias("in_same_bed"),
        )
    )


def compute_occupancy_by_location(
    tables: Tables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Compute occupancy per location and feed date, relative to total and licensed beds.

    A bed is occupied if it has any feed entry with a non-null ``visit_id``. ``licensed_rate`` is all occupied
    beds divided by licensed beds, so it exceeds 1 when unlicensed beds are used for overflow.
    """
    feed = tables["room_census"]
    bed_counts = [
        F.count("*").alias("beds"),
        F.count_if(F.col("is_licensed") == 1).alias("licensed_beds"),
    ]
    beds = get_census_beds(tables["rooms"], site)
    capacity = (
        beds.groupBy("location_id")
        .agg(*bed_counts)
        .withColumn("census_date", F.explode(get_feed_days(feed)))
    )
    keys = ["census_date", "location_id"]
    occupied = (
        _get_known_occupants(feed)
        .select(*BED_DAY_KEYS)
        .distinct()
        .join(beds.groupBy("bed_name", "location_id").agg(*bed_counts), "bed_name")
        .groupBy(*keys)
        .agg(
            F.sum("beds").alias("occupied"),
            F.sum("licensed_beds").alias("occupied_licensed"),
        )
    )
    return null_safe_join(capacity, occupied, keys, "left").select(
        *keys,
        "beds",
        "licensed_beds",
        zero_if_null("occupied").alias("occupied_beds"),
        zero_if_null("occupied_licensed").alias("occupied_licensed_beds"),
        safe_divide(zero_if_null("occupied"), "beds").alias("occupancy_rate"),
        safe_divide(zero_if_null("occupied"), "licensed_beds").alias("licensed_rate"),
    )


def compare_day_over_day(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Compare each bed's occupant with the previous day's, using the lowest ``visit_id`` if a bed has several.

    ``same_patient`` identifies beds that appear as replaced only because the patient was re-registered. Days
    with no feed data for the previous day are excluded.
    """
    feed = tables["room_census"]
    occupants = (
        _get_known_occupants(feed)
        .groupBy(*BED_DAY_KEYS)
        .agg(F.min("visit_id").alias("visit_id"))
        .join(
            tables["reg_accounts"].select("visit_id", "patient_id"), "visit_id", "left"
        )
    )
    # Each bed's window partition has one row per feed date.
    previous_row = F.lag(F.struct("census_date", "visit_id", "patient_id")).over(
        Window.partitionBy("room_id").orderBy("census_date")
    )
    current_visit = F.col("visit_id")
    previous_visit = F.col("before.visit_id")
    change = (
        F.when(current_visit.isNull() & previous_visit.isNull(), "empty")
        .when(previous_visit.isNull(), "filled")
        .when(current_visit.isNull(), "vacated")
        .when(current_visit == previous_visit, "stayed")
        .otherwise("replaced")
    )
    return (
        get_census_beds(tables["rooms"], site)
        .withColumn("census_date", F.explode(get_feed_days(feed)))
        .join(occupants, BED_DAY_KEYS, "left")
        .withColumn("before", previous_row)
        .filter(F.datediff("census_date", "before.census_date") == 1)
        .select(
            "room_id",
            "census_date",
            "visit_id",
            previous_visit.alias("previous_visit_id"),
            change.alias("bed_change"),
            is_true(F.col("patient_id") == F.col("before.patient_id")).alias(
                "same_patient"
            ),
        )
    )


def compute_bed_stays(room_census: DataFrame) -> DataFrame:
    """Group each visit's consecutive days in the same bed into stays, numbered per visit.

    A single missing day splits a stay. ``is_current`` is true if the stay ends on the feed's latest date.
    """
    entries = _get_known_occupants(room_census)
    stays = find_consecutive_days(entries, ["visit_id", "bed_name"], "census_date")
    timeline = Timeline(entries, ["visit_id"], ["first_date", "bed_name"])
    return with_history(stays, timeline).select(
        "visit_id",
        "bed_name",
        "first_date",
        "last_date",
        F.col("days").alias("nights"),
        F.col("position").cast("int").alias("stay_number"),
        (F.col("last_date") == latest_day(room_census, "census_datetime")).alias(
            "is_current"
        ),
    )


def compute_patient_days(tables: Tables) -> DataFrame:
    """Compute monthly patient days and average daily census by service line and level of care.

    A visit contributes one patient day for each date it appears in any bed. The average uses only the days
    of the month present in the feed, so gaps in the feed do not lower it.
    """
    feed = tables["room_census"]
    # Use a bitmask with one bit per day of the month to count a visit's distinct days in a single aggregation.
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.dayofmonth("census_date")
    )
    visit_months = (
        _get_known_occupants(feed)
        .groupBy("visit_id", month_start("census_date").alias("census_month"))
        .agg(F.bit_count(F.bit_or(day_bit)).alias("days"))
        .join(tables["reg_accounts"], "visit_id", "left")
    )
    days_reported = F.size(
        F.filter("feed_days", lambda day: month_start(day) == F.col("census_month"))
    )
    return (
        with_care_names(visit_months, tables["lookups"])
        .groupBy("census_month", "service_line", "level_of_care")
        .agg(
            F.sum("days").alias("patient_days"),
            F.count("*").alias("visits"),
            F.count_distinct("patient_id").alias("patients"),
        )
        .withColumn("feed_days", get_feed_days(feed))
        .withColumn("average_daily_census", safe_divide("patient_days", days_reported))
        .drop("feed_days")
    )


def _get_known_occupants(room_census: DataFrame) -> DataFrame:
    return get_occupants(room_census).filter(F.col("visit_id").isNotNull())
