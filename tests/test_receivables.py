"""Tests for the aging loads and receivables reports against hand-calculated results."""

from __future__ import annotations

import logging
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from opsmetrics import session
from opsmetrics.plans.loading import METRIC_VALUES, LoadFailed
from opsmetrics.plans.receivables import ledger, load_checks, reports, rollover
from opsmetrics.plans.receivables.aging_metric import (
    backfill_aging_metric,
    load_aging_metric,
    get_load_window,
)
from tests.odd_tables import calendar_records
from tests.support import (
    with_failing_row,
    get_physical_plan,
    make_records,
    collect_sorted_rows,
    force_shuffle_partitions,
)

BALANCE_COLUMNS = (
    "transaction_id ar_history_date current_payer_id service_date_age ar_amount_active"
)
MARCH_RUN, MAY_RUN, JUNE_RUN = (
    datetime(2024, month, day, 23, 50) for month, day in ((3, 31), (5, 15), (6, 30))
)


@pytest.fixture
def half_a_year(sources):
    """Create sources with one balance per month end from January to June, each equal to its month number."""
    month_ends = [
        "2024-01-31",
        "2024-02-29",
        "2024-03-31",
        "2024-04-30",
        "2024-05-31",
        "2024-06-30",
    ]
    balances = [(1, day, "p", 0, month) for month, day in enumerate(month_ends, 1)]
    return sources(
        ar_history=make_records(BALANCE_COLUMNS, *balances),
        calendar_days=calendar_records(),
    )


def read_metric_months(warehouse) -> list[tuple]:
    """Return (metric ID, metric month, load month) for each stored metric row."""
    metrics_df = warehouse.table(METRIC_VALUES).read()
    return collect_sorted_rows(
        metrics_df.select(
            "metric_id", F.month("metric_value_date"), F.month("update_datetime")
        )
    )


@pytest.mark.parametrize(
    ("run_day", "lookback", "start"),
    [
        (date(2024, 7, 31), 1, date(2024, 5, 1)),
        (date(2024, 1, 1), 0, date(2023, 12, 1)),
        (date(2024, 2, 29), 12, date(2023, 1, 1)),
    ],
)
def test_load_window_starts_one_month_before_lookback(run_day, lookback, start):
    window = get_load_window(run_day, lookback)
    assert (window.start, window.end) == (start, run_day)


def test_aging_metric_sums_positive_balances_per_snapshot_and_bucket(
    sources, warehouse, caplog
):
    balances = make_records(
        BALANCE_COLUMNS,
        (1, "2024-03-31 23:45", "p", 30, 1000),
        (1, "2024-04-01 00:00", "p", 31, 1),
        (1, "2024-04-01 00:00", "p", 31, 1),
        (2, "2024-04-01 00:00", "p", 60, -5),
        (3, "2024-04-08 23:45", "p", -1, 4),
        (4, "2024-06-30 23:55", "p", 121, 8),
        (4, "2024-07-01 00:00", "p", 122, 1000),
    )
    with caplog.at_level(logging.INFO, "opsmetrics"):
        load_aging_metric(
            sources(ar_history=balances, calendar_days=calendar_records()),
            warehouse,
            JUNE_RUN,
        )
    metrics_df = warehouse.table(METRIC_VALUES).read()
    assert collect_sorted_rows(
        metrics_df,
        "metric_value_date",
        "report_group3",
        "report_group1",
        "metric_value",
    ) == [
        ("2024-04-01", "2024-04-01 00:00:00", "31-60", 2),
        ("2024-04-01", "2024-04-08 23:45:00", None, 4),
        ("2024-06-01", "2024-06-30 23:55:00", "121+", 8),
    ]
    assert "2024-04-01 & 2024-06-30: deleted 0 rows" in caplog.text
    assert "2024-04-01 & 2024-06-30: inserted 3 rows" in caplog.text


def test_backdated_reload_deletes_later_months_and_preserves_other_metrics(
    half_a_year, warehouse
):
    load_aging_metric(half_a_year, warehouse, MARCH_RUN)
    metrics_table = warehouse.table(METRIC_VALUES)
    metrics_table.append(metrics_table.read().withColumn("metric_id", F.lit(12)))
    other_metric_rows = [(12, 1, 3), (12, 2, 3), (12, 3, 3)]
    load_aging_metric(half_a_year, warehouse, JUNE_RUN)
    for _ in range(2):
        load_aging_metric(half_a_year, warehouse, MAY_RUN)
        assert read_metric_months(warehouse) == [
            (11, 1, 3),
            (11, 2, 3),
            (11, 3, 5),
            (11, 4, 5),
            *other_metric_rows,
        ]
    backfill_aging_metric(half_a_year, warehouse, JUNE_RUN)
    assert read_metric_months(warehouse) == [
        *[(11, month, 6) for month in range(1, 7)],
        *other_metric_rows,
    ]


def test_failed_load_logs_error_and_preserves_existing_rows(
    half_a_year, warehouse, caplog
):
    load_aging_metric(half_a_year, warehouse, MAY_RUN)
    with pytest.raises(LoadFailed):
        load_aging_metric(
            {**half_a_year, "ar_history": with_failing_row(half_a_year["ar_history"])},
            warehouse,
            JUNE_RUN,
        )
    assert "made-up fault" in caplog.text
    assert read_metric_months(warehouse) == [(11, 3, 5), (11, 4, 5)]
    load_aging_metric(half_a_year, warehouse, JUNE_RUN)
    assert read_metric_months(warehouse) == [
        (11, 3, 5),
        (11, 4, 6),
        (11, 5, 6),
        (11, 6, 6),
    ]


def test_planned_windows_match_load_windows(half_a_year):
    volumes_df = load_checks.load_window_volumes(
        half_a_year["ar_history"], half_a_year["calendar_days"]
    )
    assert all(
        row.scope_text == str(get_load_window(row.run_date, row.lookback_months))
        for row in volumes_df.collect()
    )
    may_run_df = volumes_df.where(F.col("run_date") == MAY_RUN.date())
    assert collect_sorted_rows(may_run_df, "lookback_months", "source_amount") == [
        (1, 7),
        (3, 10),
        (12, 10),
    ]


def test_credit_streak_resets_on_non_negative_or_missing_balance(sources):
    days = ["2024-01-31", "2024-02-29", "2024-03-31"]
    net_amounts = {
        1: [-1, -1, -1],
        2: [-1, 5, -2],
        3: [-1, None, -3],
        4: [-1, -1, 0],
        5: [-1, 0, -5],
    }
    balances = [
        (key, day, "p", 0, net)
        for key in net_amounts
        for day, net in zip(days, net_amounts[key])
        if net is not None
    ]
    credits_df = reports.credit_balances(
        sources(ar_history=make_records(BALANCE_COLUMNS, *balances))["ar_history"]
    )
    assert collect_sorted_rows(
        credits_df,
        "transaction_id",
        "credit_amount",
        "snapshots_in_credit",
        "days_in_credit",
    ) == [
        (1, -1, 3, 60),
        (2, -2, 1, 0),
        (3, -3, 1, 0),
        (5, -5, 1, 0),
    ]


@pytest.fixture
def two_month_ends(sources):
    """Create two AR snapshots where charge 1 ages and is partly paid, 2 closes, 3 changes payer, and 4 is new."""
    january = [
        (1, "2024-01-31", "a", 10, 50),
        (2, "2024-01-31", "a", 10, 30),
        (3, "2024-01-31", "a", 10, 20),
    ]
    february = [
        (1, "2024-02-29", "a", 39, 40),
        (3, "2024-02-29", "b", 39, 15),
        (4, "2024-02-29", "a", 5, 200),
    ]
    return sources(ar_history=make_records(BALANCE_COLUMNS, *january, *february))[
        "ar_history"
    ]


def test_rollforward_categorizes_every_balance_change(two_month_ends):
    assert collect_sorted_rows(rollover.month_rollforward(two_month_ends)) == [
        ("2024-02-29", "a", 100, 200, 0, -10, 20, 30, 240),
        ("2024-02-29", "b", 0, 0, 15, 0, 0, 0, 15),
    ]


def test_roll_rates_track_charges_across_payers(two_month_ends):
    assert collect_sorted_rows(rollover.roll_rates(two_month_ends)) == [
        ("2024-01-31", "0-30", "31-60", 2, 70, 0.7),
        ("2024-01-31", "0-30", "closed", 1, 30, 0.3),
    ]


def test_runoff_projection_uses_per_payer_roll_rates(two_month_ends):
    projection_df = rollover.runoff_projection(two_month_ends)
    assert projection_df.count() == 2 * 12 * 6
    assert collect_sorted_rows(projection_df.where("projected_amount != 0")) == [
        ("a", 1, "31-60", 80.0)
    ]


def test_runoff_projection_excludes_payers_without_current_balance(sources):
    balances = make_records(
        BALANCE_COLUMNS,
        (1, "2024-01-31", "gone", 10, 5),
        (2, "2024-02-29", "here", 10, 5),
    )
    projection_df = rollover.runoff_projection(
        sources(ar_history=balances)["ar_history"]
    )
    assert collect_sorted_rows(projection_df.select("payer_id").distinct()) == [
        ("here",)
    ]


@pytest.fixture
def shuffles_by_charge(sources, monkeypatch):
    """Return a function that lists the partition counts of a report's transaction_id shuffles, at 100 rows per task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)

    def get_partition_counts(build_report, num_rows: int) -> list[int]:
        balances = [
            (n, day, "a", 10, 1)
            for n in range(num_rows // 2)
            for day in ("2024-01-31", "2024-02-29")
        ]
        plan = get_physical_plan(
            build_report(
                sources(ar_history=make_records(BALANCE_COLUMNS, *balances))[
                    "ar_history"
                ]
            )
        )
        return [
            int(count)
            for count in re.findall(
                r"hashpartitioning\(transaction_id#[^)]* (\d+)\)", plan
            )
        ]

    return get_partition_counts


def test_runoff_partition_count_scales_with_input_size(shuffles_by_charge):
    assert [
        shuffles_by_charge(rollover.runoff_projection, num_rows)
        for num_rows in (500, 3000)
    ] == [[5], [30]]


def test_roll_rates_partition_count_scales_with_input_size(shuffles_by_charge):
    assert [
        shuffles_by_charge(rollover.roll_rates, num_rows) for num_rows in (500, 3000)
    ] == [[5], [30]]


def test_rollforward_shuffles_by_charge_once_and_scales_partition_count(
    shuffles_by_charge,
):
    assert [
        shuffles_by_charge(rollover.month_rollforward, num_rows)
        for num_rows in (500, 3000)
    ] == [[5], [30]]


def test_hot_charge_key_causes_no_skew_and_is_fully_counted(spark, sources):
    uniform_rows = [(n, "2024-01-31", "a", 10, 1) for n in range(1, 1001)]
    hot_key_rows = [
        (0, day, "a", n % 40, 2)
        for n in range(500)
        for day in ("2024-01-31", "2024-02-29")
    ]
    history_df = sources(
        ar_history=make_records(BALANCE_COLUMNS, *uniform_rows, *hot_key_rows)
    )["ar_history"]
    with force_shuffle_partitions(spark, 8):
        partition_ids = (
            rollover._partition_items_by_charge(history_df, by=[])
            .select(F.spark_partition_id().alias("task"))
            .toPandas()
        )
    assert partition_ids["task"].value_counts().max() < 200
    assert collect_sorted_rows(rollover.roll_rates(history_df)) == [
        ("2024-01-31", "0-30", "closed", 1000, 1000, 1.0),
        ("2024-01-31", "31-60", "31-60", 1, 1000, 1.0),
    ]


def test_top_providers_break_ties_by_id_and_report_share_of_payer_total(sources):
    balances = make_records(
        "billing_provider_id service_date_age ar_amount_active",
        ("c", 91, 25),
        ("b", 91, 25),
        ("d", 200, 50),
        ("a", 90, 900),
        (None, 200, 900),
        ar_history_date="2024-06-30",
    )
    top_providers_df = reports.top_aged_providers(
        sources(ar_history=balances)["ar_history"], per_payer=2
    )
    assert collect_sorted_rows(
        top_providers_df, "provider_rank", "provider_id", "payer_share"
    ) == [(1, "d", 0.5), (2, "b", 0.25)]


def test_unattributed_amounts_identify_mapping_gap(sources):
    postings = [
        (provider, "2024-06-01")
        for provider in (None, "unlinked", "orphan", "lapsed", "stray", "sound")
    ]
    tables = sources(
        ar_history=make_records(
            "billing_provider_id post_date",
            *postings,
            ("sound", None),
            ar_history_date="2024-06-30",
            ar_amount_active=1,
        ),
        provider_links=make_records(
            "child_provider_id parent_provider_id",
            ("orphan", None),
            ("lapsed", "L"),
            ("stray", "X"),
            ("sound", "S"),
        ),
        practice_providers=make_records(
            "parent_provider_id practice_id end_date",
            ("L", 1, "2024-05-31"),
            ("X", 99, "2099-12-31"),
            ("S", 1, "2099-12-31"),
            effective_date="2024-01-01",
        ),
        lookups=make_records("kind lookup_id practice_id", ("practice", "1", 1)),
    )
    assert collect_sorted_rows(
        load_checks.unattributed_amounts(tables), "provider_id", "gap"
    ) == [
        (None, "no_provider"),
        ("lapsed", "no_span"),
        ("orphan", "no_link"),
        ("sound", "no_post_date"),
        ("stray", "unlisted_practice"),
        ("unlinked", "no_link"),
    ]


def test_charge_lag_is_measured_from_service_date(sources):
    charges = make_records(
        "date_of_service amount",
        ("2024-03-31 23:00", 1),
        ("2024-03-01 08:00", 2),
        ("2024-02-29 08:00", 4),
        ("2024-04-01 00:00", 8),
        (None, 16),
        ("1900-01-01 00:00", 32),
        post_date="2024-03-31",
        billing_type="PB",
        transaction_type="Charge",
        status="Active",
    )
    lag_df = ledger.charge_lag(
        sources(billing_transactions=charges)["billing_transactions"]
    )
    assert collect_sorted_rows(
        lag_df, "charges", "undated_charges", "late_charges", "late_amount"
    ) == [(3, 2, 1, 4)]
    assert collect_sorted_rows(lag_df, "lag_p50", "lag_p90") == [
        (30.0, pytest.approx(30.8))
    ]


def test_snapshots_in_same_second_aggregate_into_one_metric_row(sources, warehouse):
    snapshots = [
        ("2024-05-31 23:45:00", 10),
        ("2024-05-31 23:45:00.003", 20),
        ("2024-05-31 23:45:01.999", 40),
    ]
    tables = sources(
        ar_history=make_records("ar_history_date ar_amount_active", *snapshots),
        calendar_days=calendar_records(),
    )
    for load in (load_aging_metric, backfill_aging_metric, load_aging_metric):
        load(tables, warehouse, JUNE_RUN)
        metric_rows = collect_sorted_rows(
            warehouse.read(METRIC_VALUES), "report_group3", "metric_value"
        )
        assert metric_rows == [("2024-05-31 23:45:00", 30), ("2024-05-31 23:45:01", 40)]
