"""Build and load the census history: a daily snapshot of every bed, with admissions, leaves and discharges."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.columns import to_flag, is_true, is_zero_or_null
from opsmetrics.functions.dates import timestamp_literal, day_start, to_day
from opsmetrics.functions.text import ci_in, composite_key
from opsmetrics.operators.aggregates import earliest_day, latest_day
from opsmetrics.operators.joins import null_safe_join
from opsmetrics.operators.rows import align_to_schema, sorted_distinct, union_all
from opsmetrics.plans.census.beds import (
    BED_DAY_KEYS,
    VISIT_DAY_KEYS,
    get_census_beds,
    get_occupants,
    count_visit_movements,
)
from opsmetrics.plans.dimensions import with_care_names
from opsmetrics.plans.loading import reporting_failure, make_run_tag
from opsmetrics.session import repartition_by_range
from opsmetrics.sources.readers import Tables
from opsmetrics.sources.schemas import TIMESTAMP_NTZ, DATE, INT, TEXT, columns
from opsmetrics.sources.warehouse import TableSpec, Update, Version, Warehouse

log = logging.getLogger(__name__)

CENSUS_JOB = "census"

CENSUS_HISTORY = TableSpec(
    "census_history",
    columns(
        census_id=TEXT,
        data_source=INT,
        census_date=DATE,
        census_midnight=TIMESTAMP_NTZ,
        location_id=TEXT,
        room_id=TEXT,
        patient_id=TEXT,
        visit_id=TEXT,
        account_number=TEXT,
        admit_datetime=TIMESTAMP_NTZ,
        discharge_datetime=TIMESTAMP_NTZ,
        service_line=TEXT,
        level_of_care=TEXT,
        is_licensed=INT,
        is_admit=INT,
        is_loa_begin=INT,
        is_loa=INT,
        is_loa_return=INT,
        is_discharge=INT,
        is_active=INT,
        census_count=INT,
        count_override=INT,
        count_override_datetime=TIMESTAMP_NTZ,
        updated_datetime=TIMESTAMP_NTZ,
    ),
    partition_by=("data_source", "census_date"),
    sort_by=("room_id", "visit_id"),
)

_BED_COLUMNS = ("location_id", "room_id", "is_licensed")
# Bed states, by precedence: _HELD (occupied, no null visit_id), _EMPTIED (had a discharge), _NAMELESS (null visit_id).
_HELD, _EMPTIED, _NAMELESS = range(3)


def build_census_rows(
    tables: Tables,
    days: Sequence[date],
    active_days: Sequence[date],
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Build the census history rows for ``days`` in one batch, marking only ``active_days`` as active.

    On each day, a bed gets one row per occupant who was not discharged (or a single row if it is empty),
    plus one row per previous-day occupant who was discharged. If the bed has not been reoccupied, the
    discharge row is its only row and has ``census_count`` 0; otherwise that row's ID ends in ``|d``.

    A visit with events in several places gets one row per distinct set of movement counts, so IDs are not
    unique. ``is_admit``, ``is_loa_begin`` and ``is_loa_return`` are counts, and are null for a visit with no
    movements that day. An occupant without an account gets an anonymous row and no discharge row.
    """
    start, end = min(days), max(days)
    entries = get_occupants(tables["room_census"]).filter(
        F.col("census_date").between(start - timedelta(days=1), end)
    )
    counts = count_visit_movements(
        tables["adt_events"].filter(to_day("event_datetime").between(start, end)), site
    )
    visits = _build_visit_rows(entries.filter(F.isnotnull("visit_id")), counts).filter(
        F.col("census_date").isin(list(days))
    )
    null_visits = entries.filter(F.isnull("visit_id")).withColumn(
        "has_left", F.lit(False)
    )
    beds = get_census_beds(tables["rooms"], site)
    states = _compute_bed_states(union_all(visits, null_visits))
    state = F.col("state")

    # Build rows without a visit separately, since their null join key can never match.
    anonymous_rows = _build_empty_bed_rows(
        beds, states.filter(state != _NAMELESS), days
    )
    visit_rows = null_safe_join(
        visits, states.filter(state != _HELD), BED_DAY_KEYS, "left"
    ).join(beds, "bed_name")

    # Range-partition in the table's sort order so that deduplication and the write share one shuffle. IDs, names
    # and constants are added after the shuffle.
    sort_keys = ["census_date", *CENSUS_HISTORY.sort_by]
    rows = union_all(_with_accounts(visit_rows, tables["reg_accounts"]), anonymous_rows)
    rows = repartition_by_range(rows, sort_keys, expected_rows=beds.count() * len(days))
    rows = sorted_distinct(rows, sort_keys, unless=F.col("is_anonymous")).drop(
        "is_anonymous"
    )
    suffix = F.when(
        (F.col("is_discharge") == 1) & (F.col("census_count") == 1), "|d"
    ).otherwise("")
    rows = with_care_names(rows, tables["lookups"]).withColumns(
        {
            "census_id": F.concat(composite_key("room_id", "census_date"), suffix),
            "data_source": F.lit(site.census_source),
            # The last timestamp of the previous day at a precision of about 3 ms.
            "census_midnight": day_start("census_date")
            - F.expr("INTERVAL 3 MILLISECONDS"),
            "is_active": to_flag(F.col("census_date").isin(list(active_days))),
            "updated_datetime": timestamp_literal(run_time),
        }
    )
    return align_to_schema(
        rows.drop("registration_type_id", "accommodation_id"), CENSUS_HISTORY.schema
    )


def _build_visit_rows(entries: DataFrame, movement_counts: DataFrame) -> DataFrame:
    """Join movement counts to each bed's daily occupants and discharged previous-day occupants (``has_left``)."""
    roles = F.array(
        F.struct(F.col("census_date"), F.lit(False).alias("has_left")),
        F.struct(
            F.date_add("census_date", 1).alias("census_date"),
            F.lit(True).alias("has_left"),
        ),
    )
    join_keys = [*VISIT_DAY_KEYS, "has_left"]
    has_left = F.col("has_left")
    is_valid_role = ~has_left | (F.col("discharges") == 1)
    # Only discharge rows report the discharge time. Null it on occupant rows so that they can be deduplicated.
    counts_by_role = (
        movement_counts.select(
            *VISIT_DAY_KEYS,
            "admits",
            "loa_begins",
            "loa_returns",
            "discharges",
            "discharge_datetime",
        )
        .withColumn("has_left", F.explode(F.lit([False, True])))
        .filter(is_valid_role)
        .withColumn("discharge_datetime", F.when(has_left, F.col("discharge_datetime")))
    )
    # Each key has at most one row per bed or place on either side, so deduplication and the join can share a shuffle.
    return (
        entries.distinct()
        .select("bed_name", "visit_id", F.inline(roles))
        .join(
            sorted_distinct(counts_by_role.repartition(*join_keys), join_keys),
            join_keys,
            "left",
        )
        .filter(is_valid_role)
    )


def _compute_bed_states(visits: DataFrame) -> DataFrame:
    """Compute the ``state`` of each bed and day that has an occupant or a discharge."""
    has_left = F.col("has_left")
    is_occupied = is_true(F.bool_and(F.when(~has_left, F.isnotnull("visit_id"))))
    state = (
        F.when(is_occupied, _HELD)
        .when(F.bool_or(has_left), _EMPTIED)
        .otherwise(_NAMELESS)
    )
    return visits.groupBy(*BED_DAY_KEYS).agg(state.alias("state"))


def _build_empty_bed_rows(
    beds: DataFrame, used_bed_days: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build an anonymous row for each bed and day that is not in ``used_bed_days``.

    The days are exploded after the join so that it shuffles only one row per bed.
    """
    used_days_by_bed = used_bed_days.groupBy("bed_name").agg(
        F.collect_list("census_date").alias("taken_days")
    )
    return (
        beds.join(used_days_by_bed, "bed_name", "left")
        .withColumn("census_date", F.explode(F.lit(list(days))))
        .filter(~is_true(F.array_contains("taken_days", F.col("census_date"))))
        .select("census_date", *_BED_COLUMNS, F.lit(True).alias("is_anonymous"))
        .withColumns(
            {"is_loa": F.lit(0), "is_discharge": F.lit(0), "census_count": F.lit(1)}
        )
    )


def _with_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich visit rows with account details. Occupants without an account can produce duplicate rows.

    The wide account columns are added late to keep them out of the earlier joins' shuffles.
    """
    has_left = F.col("has_left")
    has_account = F.col("has_account").isNotNull()
    is_emptied = F.col("state").eqNullSafe(_EMPTIED)
    # A _NAMELESS bed already has an anonymous row, which an occupant without an account would duplicate.
    keep_occupant = F.when(has_account, is_zero_or_null("discharges")).otherwise(
        ~F.col("state").eqNullSafe(_NAMELESS)
    )
    return (
        lines.filter(has_left | ~is_emptied)
        .join(accounts.withColumn("has_account", F.lit(True)), "visit_id", "left")
        .filter(F.when(has_left, has_account).otherwise(keep_occupant))
        .select(
            "census_date",
            *_BED_COLUMNS,
            F.when(has_account, F.col("visit_id")).alias("visit_id"),
            "patient_id",
            "account_number",
            "admit_datetime",
            "registration_type_id",
            "accommodation_id",
            F.when(has_account, F.col("admits")).alias("is_admit"),
            F.when(has_account, F.col("loa_begins")).alias("is_loa_begin"),
            F.when(has_account, F.col("loa_returns")).alias("is_loa_return"),
            to_flag(~has_left & ci_in("loa_status", "Y")).alias("is_loa"),
            to_flag(has_left).alias("is_discharge"),
            F.when(has_left, F.col("discharge_datetime")).alias("discharge_datetime"),
            to_flag(~is_emptied).alias("census_count"),
        )
    )


def load_census(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE,
) -> Version:
    """Atomically overwrite the run date's rows and mark the previous day's rows inactive.

    The load is idempotent and does not affect rows from other data sources.
    """
    today = run_time.date()
    yesterday = today - timedelta(days=1)
    source_filter = F.col("data_source") == site.census_source
    with reporting_failure(f"The census load for {today}"):
        version = warehouse.table(CENSUS_HISTORY).replace_where(
            source_filter & (F.col("census_date") == today),
            build_census_rows(tables, [today], [today], run_time, site),
            update=Update(
                source_filter & (F.col("census_date") == yesterday),
                {"is_active": F.lit(0)},
            ),
            tag=make_run_tag(CENSUS_JOB, run_time),
        )
    log.info("Census of %s: deleted %d rows", today, version.deleted)
    log.info("Census of %s: marked %d rows inactive", yesterday, version.updated)
    log.info("Census of %s: inserted %d rows", today, version.inserted)
    return version


def backfill_census(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE,
) -> Version:
    """Rebuild every calendar day in the bed feed's date range in a single write."""
    with reporting_failure("The census backfill"):
        days = _collect_days(_get_covered_days(tables))
        return _overwrite_days(tables, warehouse, days, days[-1:], run_time, site)


def reload_late_days(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime,
    lookback_days: int = 7,
    site: SiteConfig = DEFAULT_SITE,
) -> Version:
    """Rebuild loaded days that received late-arriving movements in the ``lookback_days`` ending on the run date.

    The nightly load misses any events recorded after it runs. Rebuilt days keep their ``is_active`` value.
    Days that were never loaded are not backfilled, and all other days are unchanged.
    """
    today = run_time.date()
    source_filter = F.col("data_source") == site.census_source
    with reporting_failure(f"The reload of late census days on {today}"):
        late_events = tables["adt_events"].filter(
            source_filter & is_late_arriving(today, lookback_days)
        )
        late_days = late_events.select(
            to_day("event_datetime").alias("calendar_date")
        ).distinct()
        days = _collect_days(_get_covered_days(tables).join(late_days, "calendar_date"))
        existing_rows = (
            warehouse.table(CENSUS_HISTORY)
            .read()
            .filter(source_filter & F.col("census_date").isin(days))
        )
        is_active = dict(
            existing_rows.groupBy("census_date").agg(F.max("is_active")).collect()
        )
        return _overwrite_days(
            tables,
            warehouse,
            sorted(is_active),
            [day for day in is_active if is_active[day]],
            run_time,
            site,
        )


def is_late_arriving(run_date: date, lookback_days: int) -> Column:
    """Check whether a movement was recorded after its event date, within the ``lookback_days`` ending on ``run_date``."""
    recorded = to_day("recorded_datetime")
    return (to_day("event_datetime") < recorded) & recorded.between(
        run_date - timedelta(days=lookback_days - 1), run_date
    )


def _get_covered_days(tables: Tables) -> DataFrame:
    feed = tables["room_census"]
    day = F.col("calendar_date")
    in_feed_range = day.between(
        earliest_day(feed, "census_datetime"), latest_day(feed, "census_datetime")
    )
    return tables["calendar_days"].filter(in_feed_range).select(day)


def _collect_days(calendar: DataFrame) -> list[date]:
    """Collect the dates to the driver as a sorted list. Its size depends on the date range, not the fact volume."""
    return sorted(row.calendar_date for row in calendar.collect())


def _overwrite_days(
    tables: Tables,
    warehouse: Warehouse,
    days: list[date],
    active_days: list[date],
    run_time: datetime,
    site: SiteConfig,
) -> Version:
    history = warehouse.table(CENSUS_HISTORY)
    if not days:
        log.info("Census: no day to rebuild")
        return history.version()
    partition_filter = (F.col("data_source") == site.census_source) & F.col(
        "census_date"
    ).isin(days)
    version = history.replace_where(
        partition_filter, build_census_rows(tables, days, active_days, run_time, site)
    )
    log.info(
        "Census of %d days, %s to %s: deleted %d rows",
        len(days),
        days[0],
        days[-1],
        version.deleted,
    )
    log.info(
        "Census of %d days, %s to %s: inserted %d rows",
        len(days),
        days[0],
        days[-1],
        version.inserted,
    )
    return version
