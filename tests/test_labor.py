"""Tests for the staffing report, with hand-computed expected results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from opsmetrics.config import SiteConfig
from opsmetrics.plans.labor import reports
from tests.odd_tables import calendar_records
from tests.support import make_records, collect_sorted_rows

LOOKUPS = [
    *make_records(
        "lookup_id name",
        ("L1", "Alder OR"),
        ("L2", "ALDER PAIN"),
        ("L3", "Dune OR"),
        kind="location",
    ),
    *make_records(
        "lookup_id name",
        ("ER", "Birch Emergency"),
        ("ICU", "Birch ICU"),
        ("CT", "Birch CT"),
        kind="department",
    ),
    *make_records(
        "kind lookup_id code name",
        ("label_surgical", "10", "alder%", "Surgery"),
        ("label_surgical", "9", "%or", "Other surgery"),
        ("label_recovery", "1", "alder%", "Recovery"),
        ("label_sterile", "1", "%pain", "Sterile"),
        ("label_transfer", "1", "birch%", "Ward"),
        ("label_emergency", "1", "%", "Emergency"),
        ("label_ct", "1", "%", "CT"),
    ),
    *make_records(
        "lookup_id target_variable",
        ("Surgery", "4.6"),
        ("CT", "0.5"),
        kind="labor_target",
    ),
]


@pytest.fixture
def cases(sources):
    case_records = make_records(
        "case_id location_id service_datetime log_status",
        ("1", "L1", "2024-06-10 00:00", "Posted"),
        ("1", "L1", "2024-06-11 00:00", "POSTED"),
        ("2", "L1", "2024-06-11 08:00", "Posted"),
        ("3", "L2", "2024-06-11 08:00", "Posted"),
        ("4", "L3", "2024-06-11 08:00", "Posted"),
        ("5", "L1", "2024-06-11 00:00", "Voided"),
        ("6", "L1", "2024-03-20 00:00", "Posted"),
    )
    return sources(
        visit_cases=case_records, lookups=LOOKUPS, calendar_days=calendar_records()
    )


def test_cases_are_counted_once_per_location_using_first_matching_rule(cases):
    assert collect_sorted_rows(
        reports.build_staffing_report(cases),
        "location_name",
        "target_events",
        "stats_hours",
    ) == [
        ("Other surgery", 1, None),
        ("Recovery", 1, None),
        ("Sterile", 1, None),
        ("Surgery", 1, Decimal("4.6")),
        ("Surgery", 2, Decimal("9.2")),
    ]


def test_non_midnight_recovery_cases_are_dropped_unless_matched_by_date(cases):
    date_matched_df = reports.build_staffing_report(cases, midnight_only=()).filter(
        "location_name = 'Recovery'"
    )
    assert collect_sorted_rows(date_matched_df, "target_events") == [(1,), (2,)]
    assert collect_sorted_rows(reports.midnight_match_losses(cases)) == [
        ("recovery", "2024-06-15", 4, 1, 3, 0.75)
    ]


def test_unbudgeted_work_reports_missing_label_or_target(cases):
    unbudgeted_df = reports.find_unbudgeted_work(cases).filter("unit_id = 'L3'")
    assert collect_sorted_rows(unbudgeted_df, "activity", "gap") == [
        ("recovery", "no_label"),
        ("surgical", "no_target"),
    ]


def test_hours_trend_excludes_labels_without_target(cases):
    assert collect_sorted_rows(reports.hours_trend(cases), "label", "stats_hours") == [
        ("Surgery", Decimal("13.8"))
    ]


def test_transfers_to_emergency_or_unknown_departments_are_grouped_together(sources):
    events = make_records(
        "event_id visit_id department_id event_type",
        (1, "ours", "ICU", 3),
        (1, "ours", "ICU", 3),
        (2, "ours", "ICU", 1),
        (3, "ours", "ER", 3),
        (4, "ours", "ER", 1),
        (5, "ours", "unknown", 3),
        (6, "theirs", "ICU", 3),
        event_datetime="2024-06-11 00:00",
    )
    accounts = make_records(
        "visit_id discharge_location_id", ("ours", "here"), ("theirs", "elsewhere")
    )
    tables = sources(
        adt_events=events,
        reg_accounts=accounts,
        lookups=LOOKUPS,
        calendar_days=calendar_records(),
    )
    report = reports.build_staffing_report(
        tables, site=SiteConfig(staffed_hospitals=("here",))
    )
    assert collect_sorted_rows(report, "location_name", "target_events") == [
        (None, 2),
        ("Emergency", 2),
        ("Ward", 1),
    ]


def test_hours_trend_zero_fills_pay_dates_without_activity(sources):
    charges = make_records(
        "date_of_service units",
        ("2022-12-31 23:59", 100),
        ("2024-05-18 10:00", 14),
        ("2024-05-18 11:00", -2),
        ("2024-06-15 10:00", 6),
        department_id="CT",
        billing_type="HB",
        transaction_type="Charge",
        status="Active",
        is_ct_charge="yes",
    )
    tables = sources(
        billing_transactions=charges, lookups=LOOKUPS, calendar_days=calendar_records()
    )
    assert collect_sorted_rows(reports.hours_trend(tables)) == [
        ("CT", "2024-05-18", 6, None, None, 6.0),
        ("CT", "2024-06-01", 0, 6, -6, 3.0),
        ("CT", "2024-06-15", 3, 0, 3, 3.0),
    ]
