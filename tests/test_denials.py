"""Tests for denial loads, validation and reports, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from opsmetrics.config import SiteConfig
from opsmetrics.plans.denials import fact, quality, reports
from opsmetrics.plans.loading import METRIC_VALUES, LoadFailed
from tests.odd_tables import calendar_records, generate_edge_case_records
from tests.support import with_failing_row, make_df, make_records, collect_sorted_rows

EARLIER_RUN = datetime(2024, 3, 31, 23, 50)
LATER_RUN = datetime(2024, 6, 11, 23, 50)
DENIAL_DATE_COLUMNS = "bdc_id denial_post_date denial_complete_date"


def test_full_refresh_replaces_all_rows_and_prefixes_keys(sources, warehouse):
    fact.refresh_denials(
        sources(denials_source=[{"bdc_id": 9}]), warehouse, EARLIER_RUN
    )
    tables = sources(
        denials_source=make_records(
            "bdc_id charge_procedure_id reason_code_id",
            (1, "77", "16"),
            (2, None, "17"),
        ),
        lookups=make_records(
            "kind lookup_id code",
            ("reason", "16", "CO16"),
            ("location", "17", "other kind"),
        ),
    )
    version = fact.refresh_denials(
        tables, warehouse, LATER_RUN, SiteConfig(billing_source=3)
    )
    assert (version.deleted, version.inserted) == (1, 2)
    fact_df = warehouse.table(fact.DENIAL_FACT).read()
    assert collect_sorted_rows(
        fact_df,
        "denial_id",
        "denial_procedure_id",
        "denial_procedure_code",
        "denial_reason_code",
    ) == [
        (1, "3~77", "77", "CO16"),
        (2, "3~", None, None),
    ]


def test_failed_refresh_preserves_existing_rows(sources, warehouse):
    tables = sources(denials_source=[{"bdc_id": 1}])
    fact.refresh_denials(tables, warehouse, EARLIER_RUN)
    with pytest.raises(LoadFailed):
        fact.refresh_denials(
            {**tables, "denials_source": with_failing_row(tables["denials_source"])},
            warehouse,
            LATER_RUN,
        )
    assert collect_sorted_rows(
        warehouse.table(fact.DENIAL_FACT).read(), "denial_update_date"
    ) == [(str(EARLIER_RUN),)]


def test_merge_upserts_denials_posted_or_completed_after_watermark(sources, warehouse):
    initial_records = make_records(
        DENIAL_DATE_COLUMNS,
        (1, "2024-01-05", "2024-03-31"),
        (2, "2023-12-05", None),
        (3, "2024-03-31", None),
    )
    current_records = make_records(
        DENIAL_DATE_COLUMNS,
        (1, "2024-01-05", "2024-03-31"),
        (2, "2023-12-05", "2024-04-01"),
        (3, "2024-04-02", None),
    )
    tables = sources(
        denials_source=[
            *current_records,
            *make_records(
                DENIAL_DATE_COLUMNS, (4, "2024-04-01", None), (5, None, None)
            ),
        ]
    )
    fact.refresh_denials(
        sources(denials_source=initial_records), warehouse, EARLIER_RUN
    )

    merge = fact.merge_denials(
        tables, warehouse, LATER_RUN, loaded_through=date(2024, 3, 31)
    )
    assert collect_sorted_rows(
        fact.get_merge_result(warehouse, merge, LATER_RUN), "denial_id", "merge_action"
    ) == [
        (1, "kept"),
        (2, "updated"),
        (3, "updated"),
        (4, "inserted"),
        (5, "inserted"),
    ]
    merged_df = warehouse.table(fact.DENIAL_FACT).read()
    source_rows = collect_sorted_rows(
        tables["denials_source"], *DENIAL_DATE_COLUMNS.split()
    )
    assert (
        collect_sorted_rows(
            merged_df, "denial_id", "denial_posting_date", "denial_completion_date"
        )
        == source_rows
    )

    fact.merge_denials(tables, warehouse, LATER_RUN, loaded_through=date(2024, 3, 31))
    assert collect_sorted_rows(
        warehouse.table(fact.DENIAL_FACT).read()
    ) == collect_sorted_rows(merged_df)


def test_denial_metric_load_overwrites_only_its_own_rows(spark, sources, warehouse):
    metrics = warehouse.table(METRIC_VALUES)
    metrics.append(
        make_df(
            spark,
            "metric_id int, metric_value_date date",
            (11, "2024-01-01"),
            (12, "2020-01-01"),
        )
    )
    denials = make_records(
        "denial_category denied_amount recovery_amount",
        ("Coding", 100, 30),
        ("CODING", 50, None),
        denial_post_date="2024-01-15",
    )
    fact.load_denial_metric(
        sources(denials_source=denials, calendar_days=calendar_records()),
        warehouse,
        LATER_RUN,
    )
    metric_rows = collect_sorted_rows(
        metrics.read(),
        "metric_id",
        "report_group1",
        "metric_value_numerator",
        "metric_value",
    )
    assert metric_rows == [(11, None, None, None), (12, "coding", 30, 120)]


def test_union_of_accepted_and_quarantined_denials_equals_source(sources, warehouse):
    tables = sources(**generate_edge_case_records(seed=3))
    quality.validate_denials(tables, warehouse)
    accepted_df, quarantined_df = (
        warehouse.table(spec).read()
        for spec in (quality.ACCEPTED, quality.QUARANTINE_TABLE)
    )
    assert not accepted_df.isEmpty()
    assert quarantined_df.agg(F.min(F.size("failed_rules"))).first()[0] == 1
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df.drop("failed_rules"))
    ) == collect_sorted_rows(tables["denials_source"])


def test_pareto_flags_reasons_as_vital_until_cumulative_share_reaches_threshold(
    sources,
):
    tables = sources(
        denials_source=make_records(
            "reason_code_id denied_amount",
            ("1", 50),
            ("2", 30),
            ("3", 10),
            ("4", 10),
            ("4", -5),
        ),
        lookups=make_records(
            "lookup_id code", ("1", "A"), ("2", "B"), ("3", "C"), kind="reason"
        ),
    )
    pareto = reports.reason_pareto(tables["denials_source"], tables["lookups"])
    assert collect_sorted_rows(
        pareto, "reason_rank", "reason_code", "cumulative_share", "is_vital"
    ) == [
        (1, "A", 0.5, True),
        (2, "B", 0.8, True),
        (3, "C", 0.9, False),
        (4, "unknown", 1.0, False),
    ]


def test_charge_denial_state_is_open_until_last_denial_closes(sources):
    days = ["2024-01-01", "2024-01-10", "2024-01-25", "2024-01-31"]
    tables = sources(
        ar_history=make_records(
            "ar_history_date", *zip(days), transaction_id=7, ar_amount_active=5
        ),
        denials_source=make_records(
            DENIAL_DATE_COLUMNS,
            (1, "2024-01-10", "2024-01-31"),
            (2, "2024-01-15", "2024-01-20"),
            (3, None, None),
            charge_transaction_id=7,
        ),
    )
    exposure = reports.receivables_exposure(
        tables["ar_history"], tables["denials_source"]
    )
    expected = [
        (day, state, 5) for day, state in zip(days, ["none", "open", "open", "closed"])
    ]
    assert (
        collect_sorted_rows(exposure, "snapshot_date", "denial_state", "amount")
        == expected
    )


def test_backlog_includes_denial_from_posting_until_completion(sources):
    denials = make_records(
        DENIAL_DATE_COLUMNS,
        (1, "2024-01-31", "2024-02-29"),
        (2, "2023-12-31", "2024-03-01"),
        (3, "2024-02-29", None),
        (4, "2024-01-10", "2024-01-09"),
    )
    tables = sources(denials_source=denials, calendar_days=calendar_records())
    backlog = reports.backlog_aging(tables["denials_source"], tables["calendar_days"])
    assert collect_sorted_rows(
        backlog, "month_end", "age_bucket", "open_denials", "oldest_age"
    ) == [
        ("2023-12-31", "0-30", 1, 0),
        ("2024-01-31", "0-30", 1, 0),
        ("2024-01-31", "31-60", 1, 31),
        ("2024-02-29", "0-30", 1, 0),
        ("2024-02-29", "31-60", 1, 60),
    ]
