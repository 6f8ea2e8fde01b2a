"""Tests for census history and feed quality checks against hand-computed results. All patient data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from opsmetrics import session
from opsmetrics.operators.rows import align_to_schema
from opsmetrics.plans.census import beds, history, quality, reports
from opsmetrics.plans.census.history import CENSUS_HISTORY
from opsmetrics.plans.loading import LoadFailed
from tests.odd_tables import calendar_records
from tests.support import with_failing_row, make_df, make_records, collect_sorted_rows

YESTERDAY = date(2024, 6, 10)
TODAY = date(2024, 6, 11)


def nightly_run_time(day: int) -> datetime:
    return datetime(2024, 6, day, 23, 50)


@pytest.fixture
def one_bed(sources):
    """Return a factory for single-bed source tables, given two days of visits and the second day's ADT events."""

    def build_tables(yesterday, today, *movements, recorded_at="2024-06-11 12:00"):
        census_rows = [
            (visit, day)
            for day, visits in ((YESTERDAY, yesterday), (TODAY, today))
            for visit in visits
        ]
        return sources(
            rooms=[
                {"room_id": "R", "room_name": "101|", "data_source": 7},
                {"room_id": "S", "room_name": "101|"},
            ],
            room_census=make_records(
                "visit_id census_datetime", *census_rows, room_code="101"
            ),
            reg_accounts=make_records("visit_id loa_status", ("a", "y"), ("b", None)),
            adt_events=make_records(
                "visit_id event_subtype room_id",
                *movements,
                data_source=7,
                event_datetime="2024-06-11 10:00",
                recorded_datetime=recorded_at,
            ),
            calendar_days=calendar_records(),
        )

    return build_tables


DISCHARGE_EVENT = ("a", "Discharge", "R")
# Yesterday's visits, today's visits, today's ADT events and expected (ID suffix, visit, is_discharge, count) rows.
CASES = {
    "empty bed": ([], [], [], [("", None, 0, 1)]),
    "patient stays": (["a"], ["a", "a"], [], [("", "a", 0, 1)]),
    "discharge empties the bed": (["a"], [], [DISCHARGE_EVENT], [("", "a", 1, 0)]),
    "bed is refilled": (
        ["a"],
        ["b"],
        [DISCHARGE_EVENT],
        [("", "b", 0, 1), ("|d", "a", 1, 1)],
    ),
    "discharged but still listed": (
        ["a"],
        ["a"],
        [DISCHARGE_EVENT],
        [("|d", "a", 1, 1)],
    ),
    "entry without a visit": (["a"], ["b", None], [DISCHARGE_EVENT], [("", "a", 1, 0)]),
    "discharge entered twice": (
        ["a"],
        [],
        [DISCHARGE_EVENT, DISCHARGE_EVENT],
        [("", None, 0, 1)],
    ),
    "occupants without accounts": (
        [],
        ["x", "y"],
        [("x", "Discharge", "R")],
        [("", None, 0, 1)],
    ),
    "leaver without an account": (["x"], [], [("x", "Discharge", "R")], []),
}


@pytest.mark.parametrize(
    ("yesterday", "today", "movements", "expected"), CASES.values(), ids=CASES
)
def test_builds_census_rows_for_single_bed(
    one_bed, yesterday, today, movements, expected
):
    census_df = history.build_census_rows(
        one_bed(yesterday, today, *movements), [TODAY], [TODAY], nightly_run_time(11)
    )
    expected_rows = [(f"R|2024-06-11{suffix}", *values) for suffix, *values in expected]
    assert (
        collect_sorted_rows(
            census_df, "census_id", "visit_id", "is_discharge", "census_count"
        )
        == expected_rows
    )


@pytest.mark.parametrize("case", CASES)
def test_bed_is_vacated_by_single_discharge_with_no_next_occupant(one_bed, case):
    yesterday, today, movements, _ = CASES[case]
    discharged_visits = {
        "discharge empties the bed": ["a"],
        "entry without a visit": ["a"],
        "leaver without an account": ["x"],
    }
    vacated_df = beds.find_vacated_beds(one_bed(yesterday * 2, today, *movements))
    assert collect_sorted_rows(vacated_df, "room_id", "visit_id") == [
        ("R", visit) for visit in discharged_visits.get(case, [])
    ]


def test_visit_with_events_in_two_locations_has_one_row_per_event_group(one_bed):
    movements = [("a", "Admit", None), ("a", "LOA In", "R"), ("a", "LOA In", "R")]
    census_df = history.build_census_rows(
        one_bed([], ["a"], *movements), [TODAY], [TODAY], nightly_run_time(11)
    )
    assert collect_sorted_rows(
        census_df,
        "is_admit",
        "is_loa_begin",
        "is_loa",
        "is_loa_return",
        "census_midnight",
    ) == [
        (0, 0, 1, 2, "2024-06-10 23:59:59.997000"),
        (1, 0, 1, 0, "2024-06-10 23:59:59.997000"),
    ]


def test_duplicate_and_null_ids_only_duplicate_empty_bed_rows(sources):
    rooms = [
        ("R", "1|"),
        ("R", "1|"),
        ("R", "2|"),
        ("S", "3|"),
        ("S", "3|"),
        ("T", None),
        (None, "|"),
    ]
    census_rows = [
        ("a", "1", TODAY),
        ("a", "2", TODAY),
        ("x", "1", TODAY),
        ("y", "2", TODAY),
        ("b", None, YESTERDAY),
    ]
    movements = [
        ("a", "Admit", "R", "08:00"),
        ("a", "Admit", None, "09:00"),
        (None, "Discharge", "R", "09:00"),
    ]
    movements += [
        ("b", "Discharge", "R", "10:00"),
        ("b", "Discharge", "S", "11:00"),
        ("b", "Discharge", "T", "11:00"),
    ]
    event_rows = [(*movement, f"{TODAY} {time}") for *movement, time in movements]
    tables = sources(
        rooms=make_records("room_id room_name", *rooms, data_source=7),
        room_census=make_records(
            "visit_id room_code census_datetime",
            *census_rows * 2,
            ("a", "3", None),
            ("a", "9", TODAY),
        ),
        reg_accounts=make_records(
            "visit_id loa_status",
            ("a", "y"),
            ("a", "Y"),
            ("b", None),
            ("b", None),
            (None, "Y"),
        ),
        adt_events=make_records(
            "visit_id event_subtype room_id event_datetime", *event_rows, data_source=7
        ),
    )
    census_df = history.build_census_rows(
        tables, [TODAY], [TODAY], nightly_run_time(11)
    )
    assert collect_sorted_rows(
        census_df,
        "census_id",
        "visit_id",
        "is_admit",
        "is_loa",
        "discharge_datetime",
        "census_count",
    ) == [
        ("R|2024-06-11", None, None, 0, None, 1),
        ("R|2024-06-11", "a", 1, 1, None, 1),
        ("S|2024-06-11", None, None, 0, None, 1),
        ("S|2024-06-11", None, None, 0, None, 1),
        ("T|2024-06-11", None, None, 0, None, 1),
        ("|2024-06-11", "b", 0, 0, "2024-06-11 10:00:00", 0),
        ("|2024-06-11", "b", 0, 0, "2024-06-11 11:00:00", 0),
    ]


def test_write_tasks_scale_with_bed_count_and_output_is_sorted_by_id(
    sources, warehouse, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    room_ids = [f"{number * 37 % 50:02d}" for number in range(50)]
    tables = sources(
        rooms=make_records(
            "room_id room_name", *zip(room_ids, reversed(room_ids)), data_source=7
        )
    )
    history.load_census(tables, warehouse, nightly_run_time(11))
    files = sorted(Path(warehouse.root).rglob("*.parquet"))
    assert [
        room_id
        for file in files
        for room_id in pq.ParquetFile(file).read()["room_id"].to_pylist()
    ] == sorted(room_ids)
    assert len(files) == 5


def test_load_overwrites_run_date_and_deactivates_previous_day(
    spark, one_bed, warehouse
):
    tables = one_bed(["a"], ["a"])
    history_table = warehouse.table(CENSUS_HISTORY)
    history_table.append(
        make_df(
            spark,
            "data_source int, census_date date, is_active int",
            (5, YESTERDAY, 1),
            (5, TODAY, 1),
        )
    )
    versions = [
        history.load_census(tables, warehouse, nightly_run_time(day))
        for day in (8, 10, 11, 11)
    ]
    assert [(version.deleted, version.updated) for version in versions] == [
        (0, 0),
        (0, 0),
        (0, 1),
        (1, 1),
    ]
    active_flags_df = history_table.read().select(
        "data_source", F.day("census_date"), "is_active"
    )
    assert collect_sorted_rows(active_flags_df) == [
        (5, 10, 1),
        (5, 11, 1),
        (7, 8, 1),
        (7, 10, 0),
        (7, 11, 1),
    ]


def test_failed_load_leaves_previous_day_active(one_bed, warehouse):
    tables = one_bed(["a"], ["a"])
    history.load_census(tables, warehouse, nightly_run_time(10))
    with pytest.raises(LoadFailed):
        history.load_census(
            {**tables, "reg_accounts": with_failing_row(tables["reg_accounts"])},
            warehouse,
            nightly_run_time(11),
        )
    assert collect_sorted_rows(
        warehouse.table(CENSUS_HISTORY).read(), "census_date", "is_active"
    ) == [("2024-06-10", 1)]


def test_backfill_matches_daily_loads(one_bed, warehouse):
    tables = one_bed(["a"], ["b"], DISCHARGE_EVENT)
    history_table = warehouse.table(CENSUS_HISTORY)
    for day in (10, 11):
        history.load_census(tables, warehouse, nightly_run_time(day))
    daily_load_rows = collect_sorted_rows(history_table.read().drop("updated_datetime"))
    assert (
        history.backfill_census(tables, warehouse, nightly_run_time(30)).deleted
        == len(daily_load_rows)
        == 3
    )
    assert (
        collect_sorted_rows(history_table.read().drop("updated_datetime"))
        == daily_load_rows
    )


def test_late_arriving_discharge_is_applied_to_its_event_date(one_bed, warehouse):
    for day in (10, 11):
        history.load_census(one_bed(["a"], ["b"]), warehouse, nightly_run_time(day))
    tables = one_bed(["a"], ["b"], DISCHARGE_EVENT, recorded_at="2024-06-14 09:00")
    initial_version = warehouse.table(CENSUS_HISTORY).version()
    assert (
        history.reload_late_days(tables, warehouse, nightly_run_time(13))
        == initial_version
    )
    history.reload_late_days(tables, warehouse, nightly_run_time(14), lookback_days=1)
    assert collect_sorted_rows(
        warehouse.table(CENSUS_HISTORY)
        .read()
        .select("census_id", F.day("updated_datetime"))
    ) == [
        ("R|2024-06-10", 10),
        ("R|2024-06-11", 14),
        ("R|2024-06-11|d", 14),
    ]


@pytest.mark.parametrize(("loaded", "is_active"), [((8, 11), 1), ((8, 11, 12), 0)])
def test_reload_preserves_active_flag_and_other_days(
    one_bed, warehouse, loaded, is_active
):
    for day in loaded:
        history.load_census(one_bed(["a"], ["b"]), warehouse, nightly_run_time(day))
    history_table = warehouse.table(CENSUS_HISTORY)
    is_today = F.col("census_date") == TODAY
    other_day_rows = collect_sorted_rows(history_table.read().filter(~is_today))
    late_event_tables = one_bed(
        ["a"], ["b"], DISCHARGE_EVENT, recorded_at="2024-06-14 09:00"
    )
    version = history.reload_late_days(
        late_event_tables, warehouse, nightly_run_time(20)
    )
    assert (version.deleted, version.inserted) == (1, 2)
    assert collect_sorted_rows(
        history_table.read().filter(is_today), "is_discharge", "is_active"
    ) == [(0, is_active), (1, is_active)]
    assert collect_sorted_rows(history_table.read().filter(~is_today)) == other_day_rows
    assert (
        history.reload_late_days(late_event_tables, warehouse, nightly_run_time(21))
        == version
    )


def test_reload_skips_late_events_for_days_never_loaded(one_bed, warehouse):
    late_event_tables = one_bed(
        ["a"], ["b"], DISCHARGE_EVENT, recorded_at="2024-06-14 09:00"
    )
    assert history.load_census(
        late_event_tables, warehouse, nightly_run_time(10)
    ) == history.reload_late_days(late_event_tables, warehouse, nightly_run_time(14))


@pytest.mark.parametrize(
    ("yesterday", "movements", "reasons"),
    [
        (["a"], [DISCHARGE_EVENT], []),
        (["b"], [DISCHARGE_EVENT], [("not_in_prior_census",)]),
        (["x"], [("x", "Discharge", "R")], [("no_account",)]),
        (["a"], [DISCHARGE_EVENT, DISCHARGE_EVENT], [("counted_twice",)]),
    ],
)
def test_discharge_is_reported_missed_exactly_when_absent_from_census(
    one_bed, yesterday, movements, reasons
):
    tables = one_bed(yesterday, [], *movements)
    assert (
        collect_sorted_rows(quality.find_missed_discharges(tables), "reason") == reasons
    )
    discharges_df = history.build_census_rows(
        tables, [TODAY], [TODAY], nightly_run_time(11)
    ).filter("is_discharge = 1")
    assert discharges_df.isEmpty() == bool(reasons)


def test_daily_summary_counts_distinct_patients(spark):
    ddl = "census_date date, room_id string, patient_id string, is_admit int, is_loa int, is_discharge int"
    census_df = make_df(
        spark,
        ddl,
        (YESTERDAY, "1", "stays", 1, 0, 0),
        (YESTERDAY, "1", "stays", 0, 0, 0),
        (YESTERDAY, "2", "moves", None, 0, 0),
        (YESTERDAY, "3", "moves", 0, 0, 1),
        (TODAY, "1", "stays", None, 1, 0),
        (TODAY, "2", None, None, 0, 0),
        (TODAY, "3", "moves", 0, 0, 0),
        (TODAY, "3", "leaves", 0, 0, 1),
    )
    summary_df = reports.build_daily_summary(
        align_to_schema(census_df, CENSUS_HISTORY.schema)
    ).drop("data_source", "location_id")
    assert collect_sorted_rows(summary_df) == [
        ("2024-06-10", 3, 2, 1, 0, 1, 0),
        ("2024-06-11", 3, 2, 0, 1, 1, 1),
    ]
