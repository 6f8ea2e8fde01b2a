"""Visit-level metrics: length of stay, leaves of absence and readmissions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.columns import is_true, zero_if_null
from opsmetrics.functions.dates import (
    days_between,
    minutes_between,
    seconds_between,
    to_day,
)
from opsmetrics.functions.text import map_labels
from opsmetrics.operators.joins import broadcast_if_few_rows, null_safe_join
from opsmetrics.operators.ordered import Timeline, with_history, with_next
from opsmetrics.plans.dimensions import with_lookup_name
from opsmetrics.plans.movements.events import (
    ADMIT,
    DISCHARGE,
    LEAVE_IN,
    LEAVE_OUT,
    TRANSFER_IN,
    is_event,
    get_latest_discharges,
    event_time_if_subtype,
    get_visit_events,
)
from opsmetrics.session import snapshot

SECONDS_PER_DAY = 24 * 60 * 60


def length_of_stay(
    accounts: DataFrame, events: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute each registered visit's length of stay (first admission to last discharge) and transfer count.

    Falls back to the account's admission time if the visit has no admission event.
    """
    visit_summaries = (
        get_visit_events(events)
        .filter(is_event(ADMIT, DISCHARGE, TRANSFER_IN))
        .groupBy("visit_id")
        .agg(
            F.min(event_time_if_subtype(ADMIT)).alias("first_admission"),
            F.max(event_time_if_subtype(DISCHARGE)).alias("discharged_at"),
            F.count_distinct(F.when(is_event(TRANSFER_IN), F.col("event_id"))).alias(
                "transfers"
            ),
        )
    )
    visits = accounts.join(visit_summaries, "visit_id", "left")
    visits = visits.withColumn(
        "admitted_at", F.coalesce("first_admission", "admit_datetime")
    )
    is_valid_stay = F.col("admitted_at") <= F.col("discharged_at")
    return with_lookup_name(
        visits, lookups, "registration_type", "registration_type_id", "service_line"
    ).select(
        "visit_id",
        "service_line",
        "admitted_at",
        "discharged_at",
        zero_if_null("transfers").alias("transfers"),
        F.when(is_valid_stay, minutes_between("admitted_at", "discharged_at")).alias(
            "stay_minutes"
        ),
        F.when(is_valid_stay, days_between("admitted_at", "discharged_at")).alias(
            "midnights"
        ),
    )


def readmissions(
    accounts: DataFrame, events: DataFrame, within_days: int = 30
) -> DataFrame:
    """Find the next admission after each inpatient discharge and flag readmissions within ``within_days``.

    To avoid a self-join on visits, each patient's admissions and discharges are sorted together in
    descending time order, so the admission preceding a discharge is the next one chronologically.
    """
    inpatients = _filter_inpatients(accounts).filter(F.col("patient_id").isNotNull())
    visits = inpatients.join(get_latest_discharges(events), "visit_id", "left")
    endpoints = F.array(
        F.struct(
            F.col("admit_datetime").alias("at"), F.lit(False).alias("is_discharge")
        ),
        F.struct(F.col("discharged_at").alias("at"), F.lit(True).alias("is_discharge")),
    )
    is_discharge = F.col("is_discharge")
    timeline_desc = Timeline(
        inpatients,
        ["patient_id"],
        [F.desc("at"), F.desc("is_discharge"), F.desc("visit_id")],
    )
    patient_events = with_history(
        visits.select("visit_id", "patient_id", F.inline(endpoints)).filter(
            F.col("at").isNotNull()
        ),
        timeline_desc,
        F.when(~is_discharge, F.struct("visit_id", "at")),
    )
    # A discharge dated before its own admission can match the same visit; use the following admission instead.
    other_admission = F.when(
        F.col("previous.visit_id") != F.col("visit_id"), F.col("previous")
    )
    is_self_match = F.bool_or(
        is_discharge & (F.col("previous.visit_id") == F.col("visit_id"))
    )
    next_admission = F.when(is_self_match, F.max(other_admission)).otherwise(
        F.max(F.when(is_discharge, other_admission))
    )
    days_to_next = days_between("discharged_at", "next.at")
    return (
        patient_events.groupBy("visit_id", "patient_id")
        .agg(
            F.max(F.when(is_discharge, F.col("at"))).alias("discharged_at"),
            next_admission.alias("next"),
        )
        .filter(F.col("discharged_at").isNotNull())
        .select(
            "visit_id",
            "patient_id",
            "discharged_at",
            F.col("next.visit_id").alias("next_visit_id"),
            days_to_next.alias("days_to_next"),
            is_true(days_to_next <= within_days).alias("is_readmitted"),
        )
    )


def leave_intervals(events: DataFrame) -> DataFrame:
    """Return each leave of absence with its end reason: return, discharge, new leave, or still open."""
    end_reasons = {LEAVE_IN: "return", DISCHARGE: "discharge", LEAVE_OUT: "new_leave"}
    candidate_events = get_visit_events(events).filter(is_event(*end_reasons))
    # Few visits have a leave, so filter out the other visits' discharges before sorting.
    visits_with_leave = (
        candidate_events.filter(is_event(LEAVE_OUT)).select("visit_id").distinct()
    )
    boundary_events = (
        null_safe_join(candidate_events, visits_with_leave, ["visit_id"], "left_semi")
        .select(
            "event_id",
            "visit_id",
            "event_datetime",
            map_labels("event_subtype", end_reasons).alias("ending"),
        )
        .distinct()
    )
    timeline = Timeline(candidate_events, ["visit_id"], ["event_datetime", "event_id"])
    return (
        with_next(boundary_events, timeline, ["event_datetime", "ending"])
        .filter(F.col("ending") == end_reasons[LEAVE_OUT])
        .select(
            "event_id",
            "visit_id",
            F.col("event_datetime").alias("left_at"),
            F.col("next.event_datetime").alias("ended_at"),
            F.coalesce("next.ending", F.lit("open")).alias("ended_by"),
            days_between("event_datetime", "next.event_datetime").alias(
                "midnights_away"
            ),
        )
    )


def predict_length_of_stay(
    accounts: DataFrame, events: DataFrame, cutoff: date, min_examples: int = 20
) -> DataFrame:
    """Return ``predicted_days`` and ``actual_days`` for each inpatient admitted on or after ``cutoff``.

    The prediction is the median stay of similar visits discharged before the cutoff, since the median
    minimizes absolute error. Visits are grouped by registration type and accommodation. Groups with fewer
    than ``min_examples`` visits fall back to registration type alone, then to the global median.
    """
    stay_days = (
        seconds_between("admit_datetime", "discharged_at").cast("double")
        / SECONDS_PER_DAY
    )
    visits = _filter_inpatients(accounts).join(
        get_latest_discharges(events), "visit_id", "left"
    )
    visits = visits.withColumn("actual_days", F.when(stay_days >= 0, stay_days))

    features = ["registration_type_id", "accommodation_id"]
    feature_count = sum(1 - F.grouping(feature) for feature in features)
    medians = snapshot(
        visits.filter(
            F.col("actual_days").isNotNull() & (to_day("discharged_at") < cutoff)
        )
        .rollup(*features)
        .agg(
            feature_count.alias("traits_shared"),
            F.count("*").alias("examples"),
            F.percentile_approx("actual_days", 0.5).alias("median"),
        )
    )

    group_count, global_median = medians.agg(
        F.count("*"), F.min_by("median", "traits_shared")
    ).first()
    scored = visits.filter(to_day("admit_datetime") >= cutoff).withColumn(
        "predicted_days", F.lit(global_median or 0.0)
    )
    for keys in (features[:1], features):
        cohorts = medians.filter(
            (F.col("traits_shared") == len(keys)) & (F.col("examples") >= min_examples)
        )
        scored = null_safe_join(
            scored,
            broadcast_if_few_rows(cohorts.select(*keys, "median"), group_count),
            keys,
            "left",
        )
        scored = scored.withColumn(
            "predicted_days", F.coalesce("median", "predicted_days")
        ).drop("median")
    return scored.select("visit_id", "actual_days", "predicted_days")


def _filter_inpatients(accounts: DataFrame) -> DataFrame:
    return accounts.filter(
        F.col("accommodation_id").isNotNull() & F.col("admit_datetime").isNotNull()
    )
