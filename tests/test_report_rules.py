"""Tests for null handling, tie-breaking and boundary conditions in reports, against hand-calculated results."""

from __future__ import annotations

import pytest

from opsmetrics.catalog import QUERIES
from opsmetrics.plans.census.history import CENSUS_HISTORY
from opsmetrics.plans.denials.fact import DENIAL_FACT
from opsmetrics.plans.loading import METRIC_VALUES
from tests.odd_tables import calendar_records
from tests.support import make_arrow_table, make_records, collect_sorted_rows

CHARGE = {"billing_type": "pb", "transaction_type": "CHARGE", "status": "Active"}
CENSUS_COLUMNS = "census_datetime room_code visit_id"
LINK_COLUMNS = "child_provider_id parent_provider_id"
SPAN_COLUMNS = "parent_provider_id practice_id effective_date end_date"
MAY_31 = "2024-05-31"
JUNE_1 = "2024-06-01"
JUNE_2 = "2024-06-02"
JUNE_4 = "2024-06-04"


@pytest.fixture
def report(spark, sources):
    """Return a function that runs a named query on the given records and collects its sorted rows."""
    return lambda name, **tables: collect_sorted_rows(
        QUERIES[name](spark, sources(**tables))
    )


@pytest.fixture
def store(spark, warehouse):
    """Return a function that appends records to a warehouse table and returns the table version."""

    def append_records(spec, records):
        return warehouse.table(spec).append(
            spark.createDataFrame(make_arrow_table(spec.schema, records), spec.schema)
        )

    return append_records


def make_bed_records(*names: str) -> list[dict]:
    return make_records(
        "room_id room_name", *[(name, f"{name}|") for name in names], data_source=7
    )


def test_aging_by_payer_uses_inclusive_buckets_and_excludes_unknown_ages_from_mean(
    report,
):
    balances = [
        (1, 30, 1),
        (1, 31, 2),
        (2, 90, 3),
        (3, 91, 4),
        (4, -1, 5),
        (5, None, 5),
        (6, 121, -9),
        (7, 0, 0),
    ]
    history = make_records(
        "transaction_id service_date_age ar_amount_active",
        *balances,
        ar_history_date=f"{MAY_31} 23:45",
    )
    assert report("ar_aging_by_payer", ar_history=history) == [
        (MAY_31, None, 1, 2, 3, 4, 0, 10, 20, 5, 0.2, 72.6)
    ]


def test_aging_by_practice_reports_unlisted_practice_as_null(report):
    balances = [("listed", 90, 1), ("listed", 121, 3), ("unlisted", None, 8)]
    lookups = [
        ("department", "listed", 1, None),
        ("department", "unlisted", 9, None),
        ("practice", "x", 1, "Heart"),
    ]
    assert report(
        "ar_aging_by_practice",
        ar_history=make_records(
            "department_id service_date_age ar_amount_active",
            *balances,
            ar_history_date=MAY_31,
        ),
        lookups=make_records("kind lookup_id practice_id name", *lookups),
        calendar_days=calendar_records(),
    ) == [
        (MAY_31, None, None, 0, 0, 0, 0, 0, 8, 8, 0),
        (MAY_31, 1, "Heart", 0, 0, 1, 0, 3, 0, 4, 0.75),
    ]


def test_rollup_separates_null_ids_from_subtotals_and_counts_distinct_per_level(report):
    balances = [
        (MAY_31, "L", "D", "p", 1),
        (MAY_31, "L", None, "p", 2),
        (MAY_31, None, None, None, 4),
    ]
    balances += [(JUNE_1, "L", "D", "p", 8)]
    columns = (
        "ar_history_date location_id department_id billing_provider_id ar_amount_active"
    )
    assert report(
        "ar_aging_rollup", ar_history=make_records(columns, *balances, transaction_id=1)
    ) == [
        (MAY_31, "unknown", "all", None, None, 7, 1, 1),
        (MAY_31, "unknown", "department", None, None, 4, 1, 0),
        (MAY_31, "unknown", "department", "L", None, 2, 1, 1),
        (MAY_31, "unknown", "department", "L", "D", 1, 1, 1),
        (MAY_31, "unknown", "location", None, None, 4, 1, 0),
        (MAY_31, "unknown", "location", "L", None, 3, 1, 1),
    ]


def test_days_outstanding_uses_90_day_lookback(report):
    charges = [(None, "2024-03-02", 1000), (None, "2024-03-03", 50), (None, MAY_31, -5)]
    charges += [(None, JUNE_1, 1000), ("D", MAY_31, -1)]
    assert report(
        "ar_days_outstanding",
        ar_history=make_records(
            "department_id ar_amount_active",
            (None, 10),
            ("D", 1),
            ar_history_date=MAY_31,
        ),
        billing_transactions=make_records(
            "department_id post_date amount", *charges, **CHARGE
        ),
    ) == [(MAY_31, None, 10, 45, 20.0), (MAY_31, "D", 1, -1, None)]


def test_load_reconciliation_accounts_for_credits_and_overlapping_spans(report):
    balances = [("a", MAY_31, 10), ("a", JUNE_1, 100), (None, MAY_31, 1000)]
    balances += [("a", MAY_31, -3), ("a", MAY_31, 0), ("a", None, None)]
    assert report(
        "ar_load_reconciliation",
        ar_history=make_records(
            "billing_provider_id post_date ar_amount_active",
            *balances,
            ar_history_date=JUNE_4,
        ),
        provider_links=make_records(LINK_COLUMNS, ("a", "P")),
        practice_providers=make_records(
            SPAN_COLUMNS, ("P", 1, "2024-01-01", MAY_31), ("P", 2, MAY_31, JUNE_4)
        ),
    ) == [(JUNE_4, 6, 3, -3, 1110, 1120, 1, 10)]


def test_ledger_mismatches_report_every_issue_in_latest_snapshot(report):
    balances = [
        (1, JUNE_1, 5),
        (2, JUNE_1, 3),
        (2, JUNE_1, 3),
        (3, JUNE_1, 1),
        (4, JUNE_1, 1),
        (5, MAY_31, 1),
    ]
    charges = make_records("transaction_id amount", (1, 5), (2, 5), **CHARGE) + [
        {"transaction_id": 3}
    ]
    assert report(
        "ar_ledger_mismatches",
        ar_history=make_records(
            "transaction_id ar_history_date ar_amount_active", *balances
        ),
        billing_transactions=charges,
    ) == [
        (2, "exceeds_charge", 6, 5),
        (2, "listed_twice", 6, 5),
        (3, "not_billable", 1, None),
        (4, "no_charge", 1, None),
    ]


def test_orphan_keys_are_checked_per_kind_and_null_id_maps_to_prefix(report):
    columns = "location_id department_id billing_provider_id charge_transaction_id denied_amount denial_post_date"
    assert report(
        "denial_key_orphans",
        denials_source=make_records(
            columns, ("1", "1", "p", 7, 5, JUNE_1), ("1", "1", "p ", None, None, None)
        ),
        lookups=make_records("kind lookup_id", ("location", "5~1")),
        provider_links=make_records(LINK_COLUMNS, ("5~p", None), ("5~p", None)),
        billing_transactions=[{"transaction_id": 7}],
    ) == [
        ("charge", "5~", 1, 0, None),
        ("department", "5~1", 2, 5, JUNE_1),
        ("provider", "5~p ", 1, 0, None),
    ]


def test_denial_rate_counts_each_denied_charge_once(report):
    charges = [
        (1, None, JUNE_4, 30),
        (2, None, JUNE_1, 10),
        (3, "P", JUNE_1, None),
        (4, "P", None, 5),
    ]
    assert report(
        "denial_rate_by_payer",
        billing_transactions=make_records(
            "transaction_id payer_id post_date amount", *charges, **CHARGE
        ),
        denials_source=make_records(
            "charge_transaction_id", (1,), (1,), (4,), (99,), (None,)
        ),
    ) == [(JUNE_1, None, 2, 1, 40, 30, 0.5, 0.75), (JUNE_1, "P", 1, 0, 0, 0, 0.0, None)]


def test_recovery_summary_ignores_category_case_and_interpolates_median(report):
    denials = [("Coding", "2024-04-01", 10, 4, 1), ("CODING", "2024-06-30", 2, -1, 4)]
    denials += [(None, "2024-03-31", None, None, None), ("coding", None, 9, 9, 9)]
    columns = "denial_category denial_complete_date denied_amount recovery_amount days_to_close"
    assert report(
        "denial_recovery_summary", denials_source=make_records(columns, *denials)
    ) == [
        ("2024-01-01", None, 1, 0, 0, 0, 0, None, None),
        ("2024-04-01", "coding", 2, 1, 12, 3, 0, 0.25, 2.5),
    ]


def test_denial_chains_break_ties_by_id_and_sort_null_dates_last(report):
    denials = [
        (1, 7, None, None, None),
        (2, 7, JUNE_4, None, "Y"),
        (4, 7, JUNE_1, "r", "n"),
        (3, 7, JUNE_1, "r", "y"),
    ]
    columns = (
        "bdc_id charge_transaction_id denial_post_date reason_code_id first_denial_flag"
    )
    assert report(
        "denial_repeat_chains",
        denials_source=make_records(columns, *denials, (5, None, JUNE_1, "r", "Y")),
    ) == [
        (1, 7, 4, 4, 2, None, False, False),
        (2, 7, 3, 4, 4, 3, False, False),
        (3, 7, 1, 4, None, None, False, True),
        (4, 7, 2, 4, 3, 0, True, True),
    ]


def test_occupancy_counts_same_name_rooms_separately_and_shared_beds_once(report):
    rooms = [("1", "A|", "L", 1), ("2", "A|", "L", 0), ("3", "B|", None, None)]
    assert report(
        "census_occupancy_by_location",
        rooms=make_records(
            "room_id room_name location_id is_licensed", *rooms, data_source=7
        ),
        room_census=make_records(
            CENSUS_COLUMNS,
            (JUNE_1, "A", "v"),
            (JUNE_1, "A", "w"),
            (JUNE_1, "B", None),
            (None, "B", "x"),
        ),
    ) == [(JUNE_1, None, 1, 0, 0, 0, 0.0, None), (JUNE_1, "L", 2, 1, 2, 1, 1.0, 2.0)]


def test_day_over_day_uses_min_visit_id_and_skips_day_after_gap(report):
    june_1_entries = [(JUNE_1, "A", "a"), (JUNE_1, "B", "b"), (JUNE_1, "C", "c")]
    june_2_entries = [
        (JUNE_2, "A", "z"),
        (JUNE_2, "A", "a"),
        (JUNE_2, "B", "b2"),
        (JUNE_2, "C", None),
        (JUNE_2, "D", "d"),
    ]
    assert report(
        "census_day_over_day",
        rooms=make_bed_records(*"ABCDE"),
        room_census=make_records(
            CENSUS_COLUMNS, *june_1_entries, *june_2_entries, (JUNE_4, "A", "a")
        ),
        reg_accounts=make_records(
            "visit_id patient_id", ("a", None), ("b", "p"), ("b2", "p")
        ),
    ) == [
        ("A", JUNE_2, "a", "a", "stayed", False),
        ("B", JUNE_2, "b2", "b", "replaced", True),
        ("C", JUNE_2, None, "c", "vacated", False),
        ("D", JUNE_2, "d", None, "filled", False),
        ("E", JUNE_2, None, None, "empty", False),
    ]


def test_bed_stays_split_on_date_gaps_and_break_ties_by_bed_name(report):
    bed_b_entries = [
        (day, "B", "v")
        for day in (JUNE_1, f"{JUNE_2} 08:00", f"{JUNE_2} 23:00", JUNE_4, None)
    ]
    assert report(
        "census_bed_stays",
        room_census=make_records(
            CENSUS_COLUMNS, *bed_b_entries, (JUNE_1, "A", "v"), (JUNE_4, "A", None)
        ),
    ) == [
        ("v", "A|", JUNE_1, JUNE_1, 1, 1, False),
        ("v", "B|", JUNE_1, JUNE_2, 2, 2, False),
        ("v", "B|", JUNE_4, JUNE_4, 1, 3, True),
    ]


def test_patient_days_deduplicate_daily_visits_and_include_empty_days_in_average(
    report,
):
    entries = [
        (JUNE_1, "A", "v"),
        (JUNE_1, "B", "v"),
        (JUNE_1, "C", "unregistered"),
        (JUNE_2, "A", None),
    ]
    assert report(
        "census_patient_days",
        room_census=make_records(CENSUS_COLUMNS, *entries),
        reg_accounts=make_records(
            "visit_id patient_id registration_type_id accommodation_id",
            ("v", "p", "1", "1"),
        ),
        lookups=make_records(
            "kind lookup_id name", ("registration_type", "1", "Inpatient")
        ),
    ) == [(JUNE_1, None, None, 1, 1, 0, 0.5), (JUNE_1, "Inpatient", None, 1, 1, 1, 0.5)]


def test_feed_conflicts_report_every_issue_per_entry_unless_date_is_null(report):
    entries = [
        (JUNE_1, "A", "v"),
        (JUNE_1, "A", "w"),
        (JUNE_1, "X", "v"),
        (JUNE_2, "A", "v"),
    ]
    duplicates = [(JUNE_2, "A", None), (None, "X", None)] * 2
    assert report(
        "census_feed_conflicts",
        rooms=make_bed_records("A"),
        room_census=make_records(CENSUS_COLUMNS, *entries, *duplicates),
        reg_accounts=[{"visit_id": "v"}],
    ) == [
        (None, "X|", None, "no_date", 2),
        (JUNE_1, "A|", "v", "several_beds", 1),
        (JUNE_1, "A|", "v", "shared_bed", 1),
        (JUNE_1, "A|", "w", "no_account", 1),
        (JUNE_1, "A|", "w", "shared_bed", 1),
        (JUNE_1, "X|", "v", "several_beds", 1),
        (JUNE_1, "X|", "v", "unknown_bed", 1),
        (JUNE_2, "A|", None, "no_visit", 2),
        (JUNE_2, "A|", None, "repeated", 2),
    ]


def test_discharge_bed_check_uses_three_valued_logic_for_null_visits(report):
    discharges = [
        (1, "v", "A"),
        (1, "v", "A"),
        (2, "w", "A"),
        (3, "w", "B"),
        (4, None, "B"),
        (5, None, "C"),
        (6, "v", "X"),
    ]
    assert report(
        "discharge_bed_check",
        rooms=make_bed_records(*"ABC"),
        room_census=make_records(
            CENSUS_COLUMNS,
            (JUNE_1, "A", "v"),
            (JUNE_1, "A", None),
            (JUNE_1, "B", "b"),
            (JUNE_2, "C", "c"),
        ),
        adt_events=make_records(
            "event_id visit_id room_id",
            *discharges,
            event_subtype="DISCHARGE",
            event_datetime=JUNE_2,
        ),
    ) == [
        (1, "v", "A", JUNE_2, 2, True, False),
        (2, "w", "A", JUNE_2, 2, None, None),
        (3, "w", "B", JUNE_2, 1, False, True),
        (4, None, "B", JUNE_2, 1, None, None),
        (5, None, "C", JUNE_2, 0, False, True),
    ]


def test_census_changes_reconcile_only_against_same_day_adt_events(report):
    entries = [(JUNE_1, "A", visit) for visit in ("stays", "leaves", "vanishes")]
    entries += [(JUNE_2, "A", visit) for visit in ("stays", "comes", "appears", None)]
    events = [
        ("leaves", "Discharge", JUNE_2),
        ("stays", "discharge", JUNE_2),
        ("comes", "Transfer In", JUNE_2),
    ]
    events += [
        ("appears", "Admit", f"{JUNE_1} 23:59"),
        ("vanishes", " Discharge", JUNE_2),
    ]
    assert report(
        "census_adt_reconciliation",
        room_census=make_records(CENSUS_COLUMNS, *entries, (JUNE_4, "A", "stays")),
        adt_events=make_records(
            "visit_id event_subtype event_datetime", *events, *events, data_source=7
        ),
    ) == [(JUNE_2, 3, 2, 2, 3, 1, 1, 1)]


def test_event_pivot_counts_duplicates_and_groups_rooms_and_null_visits_separately(
    report,
):
    discharge = ("v", "A", "discharge", f"{JUNE_1} 09:00", "Z")
    other_events = [
        ("v", "A", " Admit", f"{JUNE_1} 23:00", "a"),
        ("v", "B", "LOA Out", JUNE_1, None),
    ]
    other_events += [(None, None, "LOA In", JUNE_1, None)]
    columns = "visit_id room_id event_subtype event_datetime transfer_to"
    assert report(
        "adt_event_pivot",
        adt_events=make_records(
            columns, discharge, discharge, *other_events, data_source=7
        ),
    ) == [
        (
            f"v|{JUNE_1}",
            "v",
            JUNE_1,
            None,
            "A",
            0,
            0,
            0,
            2,
            "a",
            None,
            f"{JUNE_1} 09:00:00",
        ),
        (f"v|{JUNE_1}", "v", JUNE_1, None, "B", 0, 1, 0, 0, None, None, None),
        (f"|{JUNE_1}", None, JUNE_1, None, None, 0, 0, 1, 0, None, None, None),
    ]


def test_event_is_late_when_recorded_at_or_after_next_midnight(report):
    late_events = [
        (1, 7, "Discharge", JUNE_2),
        (1, 7, "Discharge", JUNE_2),
        (2, 7, "Admit", JUNE_4),
    ]
    on_time_events = [
        (3, None, "Discharge", f"{JUNE_1} 23:59:59.997"),
        (4, None, "Discharge", None),
    ]
    columns = "event_id data_source event_subtype recorded_datetime"
    events = make_records(
        columns, *late_events, *on_time_events, event_datetime=f"{JUNE_1} 23:59"
    )
    assert report("adt_late_events", adt_events=events) == [
        (None, JUNE_1, 2, 0, 0, 0, 0, False),
        (7, JUNE_1, 2, 1, 2, 1, 3, True),
    ]


def test_length_of_stay_uses_wall_clock_time_and_is_null_when_negative(report):
    # Daylight saving time starts on March 10, between admission and discharge.
    admitted_at = "2024-03-09 23:00:30"
    discharged_at = "2024-03-10 04:00:00"
    registered_at = f"{JUNE_2} 00:00:00"
    events = [
        (1, "v", "Admit", admitted_at),
        (2, "v", "Admit", JUNE_1),
        (3, "v", "Discharge", discharged_at),
    ]
    events += [(4, "v", "Transfer In", JUNE_1)] * 2 + [
        (5, "w", "Discharge", discharged_at)
    ]
    assert report(
        "visit_length_of_stay",
        adt_events=make_records(
            "event_id visit_id event_subtype event_datetime", *events
        ),
        reg_accounts=make_records(
            "visit_id admit_datetime",
            ("v", registered_at),
            ("w", registered_at),
            ("x", None),
        ),
    ) == [
        ("v", None, admitted_at, discharged_at, 1, 299, 1),
        ("w", None, registered_at, discharged_at, 0, None, None),
        ("x", None, None, None, 0, None, None),
    ]


def test_transfer_flows_compute_outflow_shares_for_null_department(report):
    transfers = [
        (1, "v", "D"),
        (1, "v", "D"),
        (2, "v", "D"),
        (3, None, "D"),
        (4, None, None),
    ]
    assert report(
        "department_transfer_flows",
        adt_events=make_records(
            "event_id visit_id transfer_to",
            *transfers,
            event_subtype="transfer in",
            event_datetime=JUNE_4,
        ),
        lookups=make_records("kind lookup_id name", ("department", "D", "Ward")),
    ) == [
        (JUNE_1, None, None, None, None, 1, 0, 0.25),
        (JUNE_1, None, "D", None, "Ward", 3, 1, 0.75),
    ]


def test_coverage_audit_reports_units_only_for_billing(report):
    transactions = [(None, None), ("1900-01-01", 2), ("1900-01-01", 2), (JUNE_1, 9)]
    assert report(
        "calendar_coverage_audit",
        billing_transactions=make_records("date_of_service units", *transactions),
        visit_cases=make_records(
            "service_datetime", ("2024-03-23 23:59",), ("2024-03-24 00:00",)
        ),
        calendar_days=calendar_records(),
    ) == [
        ("billing_transactions", "no_date", None, 1, 0),
        ("billing_transactions", "outside_calendar", "1900-01-01", 2, 4),
        ("visit_cases", "no_pay_date", "2024-03-23", 1, None),
    ]


def test_hours_per_patient_day_requires_complete_census_history_for_period(
    spark, sources, warehouse, store
):
    census_rows = [
        (JUNE_1, "L", "v", 0),
        (JUNE_1, "L", "v", 0),
        (JUNE_2, "L", "v", 0),
        (JUNE_2, "L", "w", 1),
    ]
    census_rows += [
        (JUNE_2, "L", None, 0),
        (JUNE_2, None, "x", 0),
        (JUNE_4, "L", "v", 0),
    ]
    version = store(
        CENSUS_HISTORY,
        make_records(
            "census_date location_id visit_id is_discharge", *census_rows, data_source=7
        ),
    )
    lookups = [
        ("location", "L", None, "Cedar at birch", None),
        ("label_surgical", "1", "%", "OR", None),
    ]
    cases = [("a", JUNE_1), ("b", JUNE_4)]
    pay_dates = [JUNE_2, JUNE_2, JUNE_4, JUNE_4]
    tables = sources(
        visit_cases=make_records(
            "case_id service_datetime", *cases, location_id="L", log_status="Posted"
        ),
        lookups=make_records(
            "kind lookup_id code name target_variable",
            *lookups,
            ("labor_target", "OR", None, None, 3),
        ),
        calendar_days=make_records(
            "calendar_date pay_date",
            *zip([JUNE_1, JUNE_2, "2024-06-03", JUNE_4], pay_dates),
        ),
    )
    assert collect_sorted_rows(
        QUERIES["labor_hours_per_patient_day"](spark, tables, warehouse)
    ) == [
        (None, JUNE_2, None, None, 1, True, None),
        ("BIRCH", JUNE_2, 3, None, 2, True, 1.5),
        ("BIRCH", JUNE_4, 3, None, 1, False, None),
    ]
    assert warehouse.table(CENSUS_HISTORY).version() == version


def test_scorecard_reads_latest_stored_snapshot_and_counts_each_denial_once(
    spark, sources, warehouse, store
):
    metric_rows = [
        (11, 1, "121+", f"{JUNE_4} 00:00:00", 1),
        (11, 1, "61-90", f"{JUNE_4} 23:45:00", 2),
    ]
    metric_rows += [
        (11, 2, "121+", f"{JUNE_2} 00:00:00", 4),
        (12, 1, "121+", "2024-06-30 00:00:00", 8),
    ]
    denials = [
        ("5~2", JUNE_4, 5, None),
        ("5~2", JUNE_4, 5, 3),
        ("5~", JUNE_4, None, None),
        ("5~1", None, 9, 9),
    ]
    versions = [
        store(
            METRIC_VALUES,
            make_records(
                "metric_id practice_id report_group1 report_group3 metric_value",
                *metric_rows,
            ),
        ),
        store(
            DENIAL_FACT,
            make_records(
                "denial_transaction_charge_id denial_posting_date denial_amount denial_recovery_amount",
                *denials,
            ),
        ),
    ]
    transactions = [
        (1, "Charge", "Active", 100),
        (2, "Charge", "Voided", 50),
        (3, "PAYMENT", "active", -40),
    ]
    defaults = {"billing_type": "PB", "billing_provider_id": "a", "post_date": JUNE_2}
    tables = sources(
        billing_transactions=make_records(
            "transaction_id transaction_type status amount", *transactions, **defaults
        ),
        provider_links=make_records(LINK_COLUMNS, ("a", "P"), ("a", "P")),
        practice_providers=make_records(
            SPAN_COLUMNS, ("P", 2, MAY_31, JUNE_4), ("P", 1, JUNE_1, JUNE_4)
        ),
    )
    assert collect_sorted_rows(
        QUERIES["practice_revenue_scorecard"](spark, tables, warehouse)
    ) == [
        (None, JUNE_1, 0, 0, 0, 1, 0, 0, 0, 0),
        (1, JUNE_1, 100, -40, 0, 2, 10, 3, 3, 1),
    ]
    assert [
        warehouse.table(spec).version() for spec in (METRIC_VALUES, DENIAL_FACT)
    ] == versions
