"""Tests for how dashboard selections affect the running total of units."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from opsmetrics.plans.units.running_units import Selection, compute_running_units
from tests.odd_tables import calendar_records
from tests.support import make_records, collect_sorted_rows


@pytest.fixture
def totals(sources):
    """Compute the group keys, starting day of month, units and running total of each period from June 1 to 6."""
    sales = make_records(
        "date_of_service status units",
        ("2024-05-31 10:00", "Active", 1000),
        ("2024-06-02 10:00", "Active", 5),
        ("2024-06-04 10:00", "ACTIVE", -1),
        ("2024-06-04 11:00", None, 20),
        ("2024-06-05 10:00", "Voided", None),
    )
    tables = sources(
        billing_transactions=sales,
        calendar_days=calendar_records(date(2024, 6, 1), date(2024, 6, 6)),
    )

    def compute_totals(**selection_kwargs) -> list[tuple]:
        selection = Selection(**selection_kwargs)
        result_df = compute_running_units(tables, selection)
        return collect_sorted_rows(
            result_df.select(
                *selection.group_by,
                F.day("period_start"),
                "units_total",
                "units_cumulative",
            )
        )

    return compute_totals


def test_running_total_spans_first_to_last_sale_within_calendar(totals):
    assert totals() == [
        (1, None, None),
        (2, 5, 5),
        (3, None, 5),
        (4, 19, 24),
        (5, None, 24),
        (6, None, None),
    ]


def test_running_total_includes_unselected_dates_and_last_sale_date_ignores_filters(
    totals,
):
    disjoint_ranges = [
        (date(2024, 6, 3), date(2024, 6, 3)),
        (date(2024, 6, 5), date(2024, 6, 9)),
    ]
    active_totals = totals(filters={"status": ["active"]}, date_ranges=disjoint_ranges)
    assert active_totals == [(3, None, 5), (5, None, 4), (6, None, None)]


def test_last_sale_period_has_running_total_for_every_group(totals):
    totals_by_status = totals(
        filters={"status": ["Active", None]}, group_by=["status"], grains=["week"]
    )
    assert totals_by_status == [
        (None, 1, None, None),
        (None, 3, 20, 20),
        ("active", 1, 5, 5),
        ("active", 3, -1, 4),
    ]


@pytest.fixture
def by_pay_period(sources):
    """Compute the group keys, start date, units and running total of each pay period from May 19 to July 13."""
    sales = make_records(
        "date_of_service department_id units",
        ("2024-05-20 10:00", "heart", 1),
        ("2024-06-01 23:59", "lung", 2),
        ("2024-06-02 00:00", "heart", 4),
        ("2024-06-16 10:00", "unknown", 8),
    )
    lookups = make_records(
        "kind lookup_id name practice_id",
        ("department", "heart", "Heart Clinic", 7),
        ("department", "lung", "Lung Clinic", 7),
        ("practice", "a", "Chest", 7),
        ("practice", "b", "Chest, listed again", 7),
    )
    calendar = calendar_records(date(2024, 5, 19), date(2024, 7, 13))
    tables = sources(
        billing_transactions=sales, lookups=lookups, calendar_days=calendar
    )

    def compute_totals(**selection_kwargs) -> list[tuple]:
        selection = Selection(grains=["pay_date"], **selection_kwargs)
        result_df = compute_running_units(tables, selection)
        return collect_sorted_rows(
            result_df,
            *selection.group_by,
            "period_start",
            "units_total",
            "units_cumulative",
        )

    return compute_totals


def test_last_sale_date_ignores_department_name_filter(by_pay_period):
    assert by_pay_period(filters={"department_name": ["HEART CLINIC"]}) == [
        ("2024-05-19", 1, 1),
        ("2024-06-02", 4, 5),
        ("2024-06-16", None, 5),
        ("2024-06-30", None, None),
    ]


def test_practice_rollup_counts_each_department_once_on_selected_dates(by_pay_period):
    assert by_pay_period(
        group_by=["practice_name"], dates=[date(2024, 6, 1), date(2024, 6, 16)]
    ) == [
        (None, "2024-06-01", None, None),
        (None, "2024-06-16", 8, 8),
        ("Chest", "2024-06-01", 2, 3),
        ("Chest", "2024-06-16", None, 7),
    ]
