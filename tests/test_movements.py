"""Tests for stays and patient flow, with hand-computed expected results. All patient data is synthetic."""

from __future__ import annotations

from opsmetrics.plans.movements import flow, stays
from tests.odd_tables import calendar_records
from tests.support import make_records, collect_sorted_rows

EVENT_COLUMNS = "event_id visit_id event_subtype event_datetime"


def test_readmission_is_strictly_after_discharge_and_within_30_days(sources):
    tables = sources(
        reg_accounts=make_records(
            "visit_id admit_datetime",
            ("first", "2024-01-01 08:00"),
            ("same instant", "2024-01-02 10:00"),
            ("second b", "2024-02-01 23:00"),
            ("second a", "2024-02-01 23:00"),
            ("third", "2024-03-04 00:00"),
            patient_id="P",
            accommodation_id="1",
        ),
        adt_events=make_records(
            EVENT_COLUMNS,
            (1, "first", "Discharge", "2024-01-02 10:00"),
            (2, "second b", "Discharge", "2024-02-02 23:59"),
            (3, "third", "Discharge", "2024-03-03 00:00"),
        ),
    )
    readmissions = stays.readmissions(tables["reg_accounts"], tables["adt_events"])
    assert collect_sorted_rows(
        readmissions, "visit_id", "next_visit_id", "days_to_next", "is_readmitted"
    ) == [
        ("first", "second a", 30, True),
        ("second b", "third", 31, False),
        ("third", None, None, False),
    ]


def test_leave_interval_ends_at_next_return_discharge_or_leave(sources):
    subtypes = [
        "LOA In",
        "LOA Out",
        "Transfer In",
        "LOA In",
        "LOA Out",
        "LOA Out",
        "Discharge",
        "LOA Out",
    ]
    events = make_records(
        EVENT_COLUMNS,
        *[
            (day, "V", subtype, f"2024-06-0{day}")
            for day, subtype in enumerate(subtypes, 1)
        ],
    )
    leaves = stays.leave_intervals(sources(adt_events=events * 2)["adt_events"])
    assert collect_sorted_rows(leaves, "event_id", "ended_by", "midnights_away") == [
        (2, "return", 2),
        (5, "new_leave", 1),
        (6, "discharge", 1),
        (8, "open", None),
    ]


def test_peak_occupancy_includes_same_day_stays(sources):
    tables = sources(
        adt_events=make_records(
            EVENT_COLUMNS,
            (1, "stays", "Admit", "2024-06-01 00:00"),
            (2, "brief", "Admit", "2024-06-01 09:15"),
            (3, "brief", "Discharge", "2024-06-01 11:00"),
            (4, "follows", "Admit", "2024-06-01 11:00"),
            (5, "follows", "Discharge", "2024-06-03 00:00"),
        ),
        calendar_days=calendar_records(),
    )
    assert collect_sorted_rows(
        flow.daily_peak_occupancy(tables["adt_events"], tables["calendar_days"])
    ) == [
        (None, "2024-06-01", 1, 2, "2024-06-01 09:15:00"),
        (None, "2024-06-02", 2, 2, "2024-06-02 00:00:00"),
        (None, "2024-06-03", 1, 1, "2024-06-03 00:00:00"),
    ]


def test_bed_turnover_orders_departure_before_arrival_at_same_timestamp(sources):
    tables = sources(
        adt_events=make_records(
            EVENT_COLUMNS,
            (1, "b", "Transfer In", "2024-05-31 08:00"),
            (2, "a", "Discharge", "2024-05-31 08:00"),
            (3, "b", "Transfer Out", "2024-05-31 23:00:01"),
            (4, "c", "Admit", "2024-06-01 01:00"),
            room_id="R",
        ),
        rooms=[{"room_id": "R", "location_id": "L"}],
    )
    assert collect_sorted_rows(
        flow.bed_turnovers(tables["adt_events"], tables["rooms"])
    ) == [("L", "2024-05-01", 2, 1, 59.5, 119)]
