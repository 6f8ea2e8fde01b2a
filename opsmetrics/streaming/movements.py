"""Streaming jobs for the patient movement feed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.dates import minutes_between, to_day
from opsmetrics.functions.text import ci_like, map_labels
from opsmetrics.operators.joins import null_safe_join, lookup_join
from opsmetrics.operators.rows import union_all
from opsmetrics.plans.dimensions import get_dimension
from opsmetrics.plans.movements import events as feed
from opsmetrics.session import estimate_num_partitions, snapshot
from opsmetrics.sources.schemas import BIGINT, TIMESTAMP_NTZ, DATE, TEXT, columns
from opsmetrics.sources.warehouse import Table, TableSpec, Warehouse
from opsmetrics.streaming.sinks import (
    start_derived_append_sink,
    read_appended,
    start_upsert_sink,
)

VISIT_EVENT_COUNTS = TableSpec(
    "visit_tallies",
    columns(
        visit_id=TEXT,
        event_date=DATE,
        events=BIGINT,
        admits=BIGINT,
        loa_begins=BIGINT,
        loa_returns=BIGINT,
        discharges=BIGINT,
        discharge_datetime=TIMESTAMP_NTZ,
    ),
    slice_by="trunc(event_date, 'week')",
)
BED_STATES = TableSpec(
    "bed_states",
    columns(
        room_id=TEXT,
        bed_state=TEXT,
        visit_id=TEXT,
        last_event_id=BIGINT,
        state_since=TIMESTAMP_NTZ,
    ),
    slice_by="pmod(hash(room_id), 16)",
)
STAY_EVENTS = TableSpec(
    "stay_events",
    columns(
        event_id=BIGINT,
        event_subtype=TEXT,
        visit_id=TEXT,
        event_datetime=TIMESTAMP_NTZ,
        event_month=DATE,
    ),
    partition_by=["event_month"],
    sort_by=["event_id"],
)
ADMISSION_PAIRS = TableSpec(
    "admission_pairs",
    columns(
        admit_event_id=BIGINT,
        discharge_event_id=BIGINT,
        visit_id=TEXT,
        admitted_at=TIMESTAMP_NTZ,
        discharged_at=TIMESTAMP_NTZ,
        stay_minutes=BIGINT,
    ),
)
EMERGENCY_ARRIVALS = TableSpec(
    "emergency_arrivals",
    columns(
        department_id=TEXT,
        window_start=TIMESTAMP_NTZ,
        window_end=TIMESTAMP_NTZ,
        arrivals=BIGINT,
        admissions=BIGINT,
    ),
    slice_by="trunc(CAST(window_start AS DATE), 'month')",
)

# Maps each event subtype to the resulting bed state.
BED_STATE_BY_SUBTYPE = {
    feed.ADMIT: "occupied",
    feed.TRANSFER_IN: "occupied",
    feed.LEAVE_IN: "occupied",
    feed.LEAVE_OUT: "on_leave",
    feed.DISCHARGE: "empty",
    feed.TRANSFER_OUT: "empty",
}
# Visits with more admissions and discharges than this are salted to spread the join across tasks.
VISIT_SKEW_THRESHOLD = 32


def first_deliveries(events: DataFrame, event_id: str) -> DataFrame:
    """Deduplicate a stream on the ``event_id`` column, no matter how late a duplicate arrives.

    Spark's stateful deduplication shuffles all copies of an event to one task, so deduplicate map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[event_id]), batch[event_id]))

    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(
        [event_id]
    )


def start_visit_event_counts(
    events: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> StreamingQuery:
    """Maintain daily admission, leave and discharge counts per visit, ignoring duplicate events."""
    keys = ["visit_id", "event_date"]
    daily_counts = (
        feed.get_visit_events(events)
        .filter(F.col("data_source") == site.census_source)
        .select("event_id", *keys, "event_datetime", "event_subtype")
        .transform(first_deliveries, "event_id")
        .groupBy(*keys)
        .agg(F.count("*").alias("events"), *feed.event_agg_columns())
    )
    return start_upsert_sink(
        daily_counts, warehouse, VISIT_EVENT_COUNTS, keys, trigger_interval
    )


def start_bed_states(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each room's bed state from its latest event. Late-arriving older events have no effect."""
    event = F.struct(
        "event_datetime",
        "event_id",
        map_labels("event_subtype", BED_STATE_BY_SUBTYPE).alias("state"),
        "visit_id",
    )
    states = (
        feed.get_dated_events(events)
        .filter(F.col("room_id").isNotNull() & feed.is_event(*BED_STATE_BY_SUBTYPE))
        .groupBy("room_id")
        .agg(F.max(event).alias("latest"))
        .select(
            "room_id",
            F.col("latest.state").alias("bed_state"),
            F.when(F.col("latest.state") != "empty", F.col("latest.visit_id")).alias(
                "visit_id"
            ),
            F.col("latest.event_id").alias("last_event_id"),
            F.col("latest.event_datetime").alias("state_since"),
        )
    )
    return start_upsert_sink(
        states, warehouse, BED_STATES, ["room_id"], trigger_interval
    )


def read_bed_board(warehouse: Warehouse, rooms: DataFrame) -> DataFrame:
    """Return every room with its bed state, or ``unknown``. Joining at read time handles late-arriving rooms."""
    room_dim = rooms.select("room_id", "room_name", "location_id")
    return room_dim.join(warehouse.table(BED_STATES).read(), "room_id", "left").fillna(
        {"bed_state": "unknown"}
    )


def start_admission_pairs(
    events: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    within_days: int = 30,
    num_salts: int = 4,
) -> StreamingQuery:
    """Append each admission, plus a pair for every discharge of the same visit up to ``within_days`` later.

    Either event may arrive first, so both are deduplicated and stored in ``STAY_EVENTS``. A batch's new
    events are joined to each other and to stored events of the same visits in the surrounding months.
    """

    def build_output_rows(new_events: DataFrame, history: DataFrame) -> DataFrame:
        pairs = _build_new_pairs(
            new_events,
            _filter_history_to_join_window(history, new_events, within_days),
            within_days,
            num_salts,
        )
        return union_all(pairs, _select_admissions(new_events))

    return start_derived_append_sink(
        events,
        warehouse,
        STAY_EVENTS,
        _get_new_stay_events,
        ADMISSION_PAIRS,
        build_output_rows,
        trigger_interval,
    )


def _get_new_stay_events(batch: DataFrame, stored: Table) -> DataFrame:
    """Return the batch's deduplicated admissions and discharges that are not yet in ``stored``."""

    def get_distinct_events(subtype: str) -> DataFrame:
        matching = (
            feed.get_visit_events(batch)
            .filter(feed.is_event(subtype))
            .select("event_id", "visit_id", "event_datetime")
        )
        return first_deliveries(matching, "event_id").withColumn(
            "event_subtype", F.lit(subtype)
        )

    new_events = union_all(
        get_distinct_events(feed.ADMIT), get_distinct_events(feed.DISCHARGE)
    )
    if stored.version().folders:
        # Predicate pushdown lets Parquet skip files outside the batch's id range.
        in_range = F.col("event_id").between(
            *batch.agg(F.min("event_id"), F.max("event_id")).first()
        )
        candidates = stored.read().filter(in_range | F.isnull("event_id"))
        new_events = null_safe_join(
            new_events, candidates, ["event_id", "event_subtype"], "left_anti"
        )
    return new_events.withColumn(
        "event_month", F.trunc(to_day("event_datetime"), "month")
    )


def _filter_history_to_join_window(
    history: DataFrame, new_events: DataFrame, days: int
) -> DataFrame:
    """Filter ``history`` to the visits in ``new_events`` and to the months within ``days`` of their event months."""
    date_range = F.sequence(
        F.date_sub("event_month", days), F.date_add(F.last_day("event_month"), days)
    )
    window_dates = (
        new_events.select("event_month")
        .distinct()
        .select(F.explode(date_range).alias("day"))
    )
    # Collect as epoch days: the month after a sentinel such as 9999-12-31 is out of range for Python dates.
    months = [
        row[0]
        for row in window_dates.select(F.unix_date(F.trunc("day", "month")))
        .distinct()
        .collect()
    ]
    history_in_window = history.filter(F.unix_date("event_month").isin(months))
    return history_in_window.join(
        new_events.select("visit_id"), "visit_id", "left_semi"
    )


def _build_new_pairs(
    new_events: DataFrame, history: DataFrame, within_days: int, num_salts: int
) -> DataFrame:
    """Build the admission-discharge pairs that include at least one new event.

    The join key is the visit and the discharge's date bucket. Skewed visits are also salted on both sides: the
    admission id is hashed to ``row`` and the discharge id to ``column``. This spreads each skewed visit over
    ``num_salts`` squared tasks per bucket, and only those visits' events are replicated ``num_salts`` times.
    """
    all_events = union_all(new_events, history)
    skewed_visits = (
        all_events.groupBy("visit_id")
        .count()
        .filter(F.col("count") > VISIT_SKEW_THRESHOLD)
    )
    salt_counts = snapshot(
        skewed_visits.select("visit_id", F.lit(num_salts).alias("grid_size")).hint(
            "rebalance"
        )
    )
    join_keys = ["visit_id", "block", "row", "column"]
    num_partitions = estimate_num_partitions(
        all_events.sparkSession, all_events.count()
    )
    admitted_at = F.col("admitted_at")
    discharged_at = F.col("discharged_at")
    window_end = admitted_at + F.make_dt_interval(F.lit(within_days))

    def to_date_bucket(timestamp: Column) -> Column:
        return F.floor(F.unix_date(to_day(timestamp)) / (within_days + 1))

    def salt_and_replicate(
        df: DataFrame, event_id: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt_count = F.coalesce("grid_size", F.lit(1))
        salted = lookup_join(df, salt_counts, "visit_id").withColumn(
            salt_col, F.pmod(F.hash(event_id), salt_count)
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return replicated.drop("grid_size").repartition(num_partitions, *join_keys)

    def join_pairs(admissions: DataFrame, discharges: DataFrame) -> DataFrame:
        admissions = admissions.withColumn(
            "block",
            F.explode(
                F.sequence(to_date_bucket(admitted_at), to_date_bucket(window_end))
            ),
        )
        discharges = discharges.withColumn("block", to_date_bucket(discharged_at))
        return (
            salt_and_replicate(admissions, "admit_event_id", "row", "column")
            .join(
                salt_and_replicate(discharges, "discharge_event_id", "column", "row"),
                join_keys,
            )
            .filter(discharged_at.between(admitted_at, window_end))
            .withColumn("stay_minutes", minutes_between(admitted_at, discharged_at))
            .drop("block", "row", "column")
        )

    new_admission_pairs = join_pairs(
        _select_admissions(new_events), _select_discharges(all_events)
    )
    return union_all(
        new_admission_pairs,
        join_pairs(_select_admissions(history), _select_discharges(new_events)),
    )


def _select_admissions(stay_events: DataFrame) -> DataFrame:
    return _select_events(stay_events, feed.ADMIT, "admit_event_id", "admitted_at")


def _select_discharges(stay_events: DataFrame) -> DataFrame:
    return _select_events(
        stay_events, feed.DISCHARGE, "discharge_event_id", "discharged_at"
    )


def _select_events(
    stay_events: DataFrame, subtype: str, event_id: str, timestamp_col: str
) -> DataFrame:
    matching = stay_events.filter(F.col("event_subtype") == subtype)
    return matching.select(
        "visit_id",
        F.col("event_id").alias(event_id),
        F.col("event_datetime").alias(timestamp_col),
    )


def admission_pairs(warehouse: Warehouse) -> DataFrame:
    """Read the admission-discharge pairs and the admissions that are still unmatched.

    A stream-stream outer join could emit unmatched admissions only by dropping late discharges, so they
    are identified at read time instead.
    """
    stored = read_appended(warehouse, ADMISSION_PAIRS)
    is_pair = F.col("discharge_event_id").isNotNull()
    matched = stored.filter(is_pair).select("admit_event_id").distinct()
    unmatched = stored.filter(~is_pair).join(matched, "admit_event_id", "left_anti")
    return union_all(stored.filter(is_pair), unmatched)


def start_emergency_arrivals(
    events: DataFrame,
    lookups: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> StreamingQuery:
    """Maintain arrival counts per emergency department in four-hour sliding windows that start on each hour.

    An arrival is an admission or a transfer in. It counts once in each of its four windows.
    """
    departments = get_dimension(
        lookups.filter(ci_like("name", site.emergency_pattern)),
        "department",
        "department_id",
    )
    arrivals = feed.get_dated_events(events).filter(
        F.col("event_type").isin(*feed.ARRIVAL_TYPES)
    )
    windowed_counts = (
        lookup_join(arrivals, departments, "department_id", "inner")
        .select("event_id", "department_id", "event_datetime", "event_type")
        .transform(first_deliveries, "event_id")
        .groupBy("department_id", F.window("event_datetime", "4 hours", "1 hour"))
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(F.col("event_type") == feed.ADMIT_TYPE).alias("admissions"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )
    return start_upsert_sink(
        windowed_counts,
        warehouse,
        EMERGENCY_ARRIVALS,
        ["department_id", "window_start"],
        trigger_interval,
    )
