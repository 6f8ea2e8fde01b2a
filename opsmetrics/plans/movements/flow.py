"""Patient flow through locations, departments and beds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.functions.amounts import safe_divide
from opsmetrics.functions.dates import minutes_between, month_start, to_day
from opsmetrics.operators.aggregates import earliest_day, latest_day
from opsmetrics.operators.intervals import (
    compute_concurrency_deltas,
    compute_peak_concurrency,
)
from opsmetrics.operators.ordered import Timeline, with_next
from opsmetrics.plans.dimensions import with_lookup_name, with_pay_date
from opsmetrics.plans.movements.events import (
    ADMIT,
    DISCHARGE,
    TRANSFER_IN,
    TRANSFER_OUT,
    get_dated_events,
    is_event,
    event_time_if_subtype,
    get_visit_events,
)


def transfer_flows(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count monthly transfers per origin and destination department, with their share of the origin's outflow.

    Each transfer is counted once, by its transfer-in event. Null departments form their own group.
    """
    origin_keys = ["event_month", "transfer_from"]
    flows = (
        get_dated_events(events)
        .filter(is_event(TRANSFER_IN))
        .select(
            month_start("event_date").alias("event_month"),
            "transfer_from",
            "transfer_to",
            "visit_id",
            "event_id",
        )
        .distinct()
        .groupBy(*origin_keys, "transfer_to")
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("visit_id").alias("visits"),
        )
        .withColumn(
            "outflow_share",
            safe_divide(
                "transfers", F.sum("transfers").over(Window.partitionBy(*origin_keys))
            ),
        )
    )
    flows = with_lookup_name(flows, lookups, "department", "transfer_from", "from_name")
    flows = with_lookup_name(flows, lookups, "department", "transfer_to", "to_name")
    return flows.select(
        *origin_keys,
        "transfer_to",
        "from_name",
        "to_name",
        "transfers",
        "visits",
        "outflow_share",
    )


def daily_peak_occupancy(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute start-of-day and peak occupancy per admitting location and day.

    A visit counts from its first admission until its last discharge, or indefinitely if never discharged.
    """
    visit_events = get_visit_events(events)
    admission = F.when(
        is_event(ADMIT), F.struct("event_datetime", "event_id", "location_id")
    )
    visits = (
        visit_events.filter(is_event(ADMIT, DISCHARGE))
        .groupBy("visit_id")
        .agg(
            F.min(admission).alias("admission"),
            F.max(event_time_if_subtype(DISCHARGE)).alias("left_at"),
        )
        .filter(F.col("admission").isNotNull())
        .select(
            "admission.location_id",
            F.col("admission.event_datetime").alias("came_at"),
            "left_at",
        )
    )
    # If the discharge precedes the admission, clamp the stay to zero length so its location is still reported.
    end_time = F.when(F.col("left_at") < F.col("came_at"), F.col("came_at")).otherwise(
        F.col("left_at")
    )
    deltas = compute_concurrency_deltas(
        visits, ["location_id"], F.col("came_at"), end_time
    )
    in_range = F.col("calendar_date").between(
        earliest_day(visit_events, "event_datetime"),
        latest_day(visit_events, "event_datetime"),
    )
    return compute_peak_concurrency(deltas, ["location_id"], calendar.filter(in_range))


def bed_turnovers(events: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute how long beds were vacant between patients, per location and month.

    A turnover is a discharge or transfer out directly followed by an admission or transfer in for the same room.
    It is attributed to the month in which the bed was vacated and measured in whole minutes.
    """
    arrival_subtypes = (ADMIT, TRANSFER_IN)
    room_events = (
        get_dated_events(events)
        .filter(
            F.col("room_id").isNotNull()
            & is_event(DISCHARGE, TRANSFER_OUT, *arrival_subtypes)
        )
        .select(
            "room_id",
            F.col("event_datetime").alias("at"),
            is_event(*arrival_subtypes).alias("fills"),
        )
    )
    # On equal timestamps, departures sort before arrivals and events in the same direction are deduplicated.
    timeline = Timeline(room_events, ["room_id"], ["at", "fills"])
    vacant_minutes = minutes_between("at", "next.at")
    room_turnovers = (
        with_next(room_events.distinct(), timeline, ["at", "fills"])
        .filter(~F.col("fills") & F.col("next.fills"))
        .groupBy("room_id", month_start("at").alias("vacated_month"))
        .agg(
            F.count("*").alias("gaps"),
            F.count_if(to_day("at") == to_day("next.at")).alias("same_day"),
            F.sum(vacant_minutes).alias("minutes"),
            F.max(vacant_minutes).alias("longest"),
        )
    )
    return (
        room_turnovers.join(rooms.select("room_id", "location_id"), "room_id")
        .groupBy("location_id", "vacated_month")
        .agg(
            F.sum("gaps").alias("turnovers"),
            F.sum("same_day").alias("same_day_refills"),
            safe_divide(F.sum("minutes"), F.sum("gaps")).alias("mean_minutes"),
            F.max("longest").alias("max_minutes"),
        )
    )


def estimate_distinct_visits(
    events: DataFrame, calendar: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct visits per department and pay date, per department, and per pay date.

    HyperLogLog sketches are built once at the finest grain, then merged for the subtotals.
    A sketch has ``2 ** precision`` registers; the default has a standard error below one percent.
    """
    keys = ["department_id", "pay_date"]
    rollup_level = (
        F.when(F.grouping("department_id") == 1, "pay_date")
        .when(F.grouping("pay_date") == 1, "department")
        .otherwise("department_pay_date")
    )
    return (
        with_pay_date(get_visit_events(events), "event_datetime", calendar)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("visit_id"), precision).alias("sketch"),
        )
        .groupingSets([keys, ["department_id"], ["pay_date"]], *keys)
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_visits"),
        )
        .select("rollup_level", *keys, "row_count", "approx_visits")
    )
