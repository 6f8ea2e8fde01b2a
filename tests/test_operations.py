"""Tests for the nightly run, source landing and key audit."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from urllib.parse import unquote

import pytest

from opsmetrics.plans.census.history import CENSUS_HISTORY
from opsmetrics.plans.denials.fact import DENIAL_FACT
from opsmetrics.plans.loading import METRIC_VALUES, LoadFailed
from opsmetrics.plans.operations.keys import audit_source_keys
from opsmetrics.plans.operations.landing import (
    REMOTE_TABLES,
    land_sources,
    build_landing_report,
)
from opsmetrics.plans.operations.nightly import LOAD_AUDIT, run_nightly
from opsmetrics.plans.receivables.aging_metric import load_aging_metric
from tests.odd_tables import generate_edge_case_records
from tests.support import with_failing_row, make_records, collect_sorted_rows

RUN_TIME = datetime(2024, 6, 11, 23, 50)


@pytest.fixture
def tables(sources):
    return sources(**generate_edge_case_records(seed=4))


def get_table_versions(warehouse) -> list[int]:
    return [
        warehouse.table(spec).version().number
        for spec in (METRIC_VALUES, DENIAL_FACT, CENSUS_HISTORY)
    ]


def test_restart_resumes_from_failed_load(tables, warehouse):
    with pytest.raises(LoadFailed):
        run_nightly(
            {**tables, "denials_source": with_failing_row(tables["denials_source"])},
            warehouse,
            RUN_TIME,
        )
    assert get_table_versions(warehouse) == [1, 0, 0]
    for _ in range(2):
        run_nightly(tables, warehouse, RUN_TIME)
        assert get_table_versions(warehouse) == [1, 1, 1]
    insert_audit_df = warehouse.table(LOAD_AUDIT).read().filter("step = 'insert'")
    targets = {
        "ar_aging": METRIC_VALUES,
        "census": CENSUS_HISTORY,
        "denials": DENIAL_FACT,
    }
    expected_counts = [
        (job, warehouse.table(spec).read().count()) for job, spec in targets.items()
    ]
    assert collect_sorted_rows(insert_audit_df, "job", "row_count") == expected_counts


def test_published_load_without_audit_record_is_not_rerun(spark, tables, warehouse):
    published_version = load_aging_metric(tables, warehouse, RUN_TIME)
    run_nightly(
        tables, replace(warehouse, database="nightly"), RUN_TIME, stop_after="ar_aging"
    )
    assert spark.table("nightly.metric_values").count() == published_version.inserted
    assert get_table_versions(warehouse) == [1, 0, 0]
    assert collect_sorted_rows(warehouse.table(LOAD_AUDIT).read()) == [
        ("2024-06-11", "ar_aging", "delete", "2024-04-01", 0),
        ("2024-06-11", "ar_aging", "insert", "2024-04-01", published_version.inserted),
    ]


def test_landed_tables_match_sources(tables, warehouse):
    landed_tables = land_sources(tables, warehouse)
    for name in REMOTE_TABLES:
        assert all(
            warehouse.root in unquote(path) for path in landed_tables[name].inputFiles()
        )
        assert (
            landed_tables[name].dtypes,
            collect_sorted_rows(landed_tables[name]),
        ) == (tables[name].dtypes, collect_sorted_rows(tables[name]))
    assert landed_tables["rooms"] is tables["rooms"]
    assert collect_sorted_rows(
        build_landing_report(landed_tables)
    ) == collect_sorted_rows(build_landing_report(tables))


def test_fingerprint_depends_on_row_content_but_not_order(sources):
    def compute_fingerprint(*rows) -> list[tuple]:
        return collect_sorted_rows(
            build_landing_report(
                sources(room_census=make_records("room_code bed", *rows))
            ),
            "fingerprint",
        )

    assert compute_fingerprint(("1", None), ("2", "A")) == compute_fingerprint(
        ("2", "A"), ("1", None)
    )
    assert compute_fingerprint(("1", None), ("2", "A")) != compute_fingerprint(
        (None, "1"), ("2", "A")
    )


def test_key_audit_allows_exact_duplicates_but_not_conflicting_or_null_keys(sources):
    audit = audit_source_keys(
        sources(
            adt_events=make_records("event_id visit_id", (1, "a"), (1, "a")),
            reg_accounts=make_records(
                "visit_id patient_id", ("a", "1"), ("a", "1"), ("b", "1"), ("b", "2")
            ),
            lookups=make_records(
                "kind lookup_id",
                ("reason", None),
                ("reason", None),
                ("reason", "1"),
                ("location", "1"),
            ),
        )
    )
    assert collect_sorted_rows(audit.filter("row_count > 0")) == [
        ("adt_events", 2, 0, 1, 0, True),
        ("lookups", 4, 2, 0, 0, False),
        ("reg_accounts", 4, 0, 2, 1, False),
    ]
