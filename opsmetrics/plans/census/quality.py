"""Data quality checks that validate the bed feed internally and against the bed list and the movement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.columns import is_true
from opsmetrics.operators.joins import with_membership_flag, null_aware_in
from opsmetrics.operators.rows import matching_condition_names, union_all
from opsmetrics.plans.census.beds import (
    BED_DAY_KEYS,
    VISIT_DAY_KEYS,
    get_census_beds,
    get_feed_days,
    get_feed_entries,
    get_occupants,
    shift_to_next_day,
    count_visit_movements,
)
from opsmetrics.plans.movements.events import (
    ADMIT,
    DISCHARGE,
    TRANSFER_IN,
    get_dated_events,
    is_event,
    get_visit_events,
)
from opsmetrics.sources.readers import Tables


def find_feed_conflicts(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Find feed entries that the census would drop or double-count, with one row per distinct entry and problem.

    An entry is keyed by date, bed name and visit. An entry with a null date is reported only as ``no_date``.
    """
    has_date = F.col("census_date").isNotNull()
    has_visit = F.col("visit_id").isNotNull()
    entries = (
        get_feed_entries(tables["room_census"])
        .groupBy(*BED_DAY_KEYS, "visit_id")
        .agg(F.count("*").alias("row_count"))
    )

    def find_duplicate_keys(keys: list[str]) -> DataFrame:
        return (
            entries.filter(has_date & has_visit)
            .groupBy(*keys)
            .count()
            .filter(F.col("count") > 1)
            .select(*keys)
        )

    flagged = with_membership_flag(
        entries, find_duplicate_keys(BED_DAY_KEYS), "shares_bed"
    )
    flagged = with_membership_flag(
        flagged, find_duplicate_keys(VISIT_DAY_KEYS), "has_other_bed"
    )
    flagged = with_membership_flag(
        flagged, get_census_beds(tables["rooms"], site).select("bed_name"), "is_listed"
    )
    flagged = with_membership_flag(
        flagged, tables["reg_accounts"].select("visit_id"), "has_account"
    )
    problems = matching_condition_names(
        {
            "unknown_bed": ~F.col("is_listed"),
            "no_visit": ~has_visit,
            "no_account": has_visit & ~F.col("has_account"),
            "shared_bed": has_visit & F.col("shares_bed"),
            "several_beds": F.col("has_other_bed"),
            "repeated": F.col("row_count") > 1,
        }
    )
    problem = F.explode(F.when(has_date, problems).otherwise(F.lit(["no_date"])))
    return flagged.select(
        *BED_DAY_KEYS, "visit_id", problem.alias("problem"), "row_count"
    )


def find_missed_discharges(
    tables: Tables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Find discharges from a bed that get no discharge row in the census history, with the first matching reason.

    The history records a discharge only if the visit occupied a census bed on the previous day, has an account,
    and has exactly one discharge in at least one place. Days with no feed data for the previous day cannot be
    checked and are excluded.
    """
    feed = tables["room_census"]
    discharges = (
        count_visit_movements(tables["adt_events"].filter(is_event(DISCHARGE)), site)
        .groupBy(*VISIT_DAY_KEYS)
        .agg(
            F.sum("discharges").alias("discharge_rows"),
            F.bool_or(F.isnotnull("room_id")).alias("from_bed"),
            F.bool_or(F.col("discharges") == 1).alias("counted_once"),
        )
        .filter(
            F.col("from_bed")
            & F.array_contains(get_feed_days(feed), F.date_sub("census_date", 1))
        )
    )
    bed_names = get_census_beds(tables["rooms"], site).select("bed_name")
    prior_occupants = with_membership_flag(
        shift_to_next_day(get_occupants(feed)), bed_names, "is_listed"
    ).filter("is_listed")
    flagged = with_membership_flag(
        discharges, prior_occupants.select(*VISIT_DAY_KEYS), "was_in_bed"
    )
    flagged = with_membership_flag(
        flagged, tables["reg_accounts"].select("visit_id"), "has_account"
    )
    reason = (
        F.when(~F.col("was_in_bed"), "not_in_prior_census")
        .when(~F.col("has_account"), "no_account")
        .when(~F.col("counted_once"), "counted_twice")
    )
    return flagged.filter(reason.isNotNull()).select(
        "visit_id",
        F.col("census_date").alias("discharge_date"),
        reason.alias("reason"),
        "discharge_rows",
    )


def check_discharge_beds(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Check whether each discharged visit occupied its bed on the previous day, using SQL ``IN`` null semantics.

    ``was_in_bed`` is true on a match, and false if the bed was empty or all visit IDs are non-null and none
    match. Otherwise it is null.
    """
    discharges = (
        get_dated_events(tables["adt_events"])
        .filter(is_event(DISCHARGE))
        .select(
            "event_id", "visit_id", "room_id", F.col("event_date").alias("census_date")
        )
        .distinct()
        .join(get_census_beds(tables["rooms"], site), "room_id")
    )
    prior_occupants = shift_to_next_day(get_occupants(tables["room_census"]))
    return null_aware_in(
        discharges,
        prior_occupants,
        BED_DAY_KEYS,
        "visit_id",
        name="was_in_bed",
        size="prior_rows",
    ).select(
        "event_id",
        "visit_id",
        "room_id",
        F.col("census_date").alias("discharge_date"),
        "prior_rows",
        "was_in_bed",
        (~F.col("was_in_bed")).alias("was_absent"),
    )


def reconcile_movements(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Reconcile daily changes in the visits occupying beds against movement events, counting unexplained changes.

    Current-day entries, previous-day entries and events are unioned and grouped once to avoid joins.
    """
    entries = get_occupants(tables["room_census"]).select(*VISIT_DAY_KEYS)
    movements = (
        get_visit_events(tables["adt_events"])
        .filter(
            (F.col("data_source") == site.census_source)
            & is_event(ADMIT, TRANSFER_IN, DISCHARGE)
        )
        .select(
            F.col("event_date").alias("census_date"),
            "visit_id",
            is_event(ADMIT, TRANSFER_IN).alias("arrived"),
            is_event(DISCHARGE).alias("discharged"),
        )
    )
    flag_columns = ("before", "after", "arrived", "discharged")
    before, after, arrived, discharged = (F.col(name) for name in flag_columns)
    count_conditions = {
        "opening_visits": before,
        "entered": after & ~before,
        "departed": before & ~after,
        "closing_visits": after,
        "entered_unexplained": after & ~before & ~arrived,
        "departed_unexplained": before & ~after & ~discharged,
        "discharged_but_present": after & discharged,
    }
    unioned = union_all(
        entries.withColumn("after", F.lit(True)),
        shift_to_next_day(entries).withColumn("before", F.lit(True)),
        movements,
    )
    return (
        unioned.groupBy(*VISIT_DAY_KEYS)
        .agg(*[is_true(F.bool_or(name)).alias(name) for name in flag_columns])
        .groupBy("census_date")
        .agg(
            (F.bool_or(before) & F.bool_or(after)).alias("both_days_fed"),
            *[
                F.count_if(F.isnotnull("visit_id") & condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        .filter("both_days_fed")
        .drop("both_days_fed")
    )
