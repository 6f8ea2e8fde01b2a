"""Tests for attributing charges to practices through the provider mappings."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from opsmetrics.catalog import QUERIES
from opsmetrics.config import SiteConfig
from opsmetrics.plans.providers import mappings
from opsmetrics.plans.providers.identities import (
    build_identity_clusters,
    resolve_root_providers,
)
from opsmetrics.plans.providers.practices import assign_practices, with_practice_shares
from opsmetrics.session import snapshot
from opsmetrics.specs import load_spec_sql
from tests.odd_tables import generate_edge_case_records
from tests.support import (
    assert_matches_sql,
    make_records,
    collect_sorted_rows,
    write_sources,
)

LINK_COLUMNS = "child_provider_id parent_provider_id"
SPAN_COLUMNS = "provider_id parent_provider_id practice_id effective_date end_date"
CHARGE = "transaction_id billing_provider_id department_id post_date"
LOOKUPS = make_records(
    "kind lookup_id practice_id",
    ("practice", "1", 1),
    ("practice", "2", 2),
    ("practice", "3", 3),
    ("department", "in 2", 2),
    ("department", "in 3", 3),
    ("department", "unlisted", 99),
)


@pytest.fixture(params=["by period", "by day"])
def either_way(request, monkeypatch):
    """Run a test with both mapping lookup strategies: by period and by day."""
    if request.param == "by day":
        monkeypatch.setattr(mappings, "MAX_SPANS_PER_PROVIDER", 0)


@pytest.fixture
def shares(sources, either_way):
    """Return a function that sums copies per charge and practice for given links. Parent P has three spans; Q has none."""
    spans = make_records(
        SPAN_COLUMNS,
        ("a", "P", 1, "2024-01-01", "2024-01-31"),
        ("b", "P", 2, "2024-01-31", "2024-02-29"),
        ("b", "P", 2, "2024-01-31", "2024-02-29"),
    )

    def attribute_charges(links, *charges, site=SiteConfig()):
        tables = sources(
            provider_links=make_records(LINK_COLUMNS, *links),
            practice_providers=spans,
            billing_transactions=make_records(CHARGE, *charges),
            lookups=LOOKUPS,
        )
        attributed_df = with_practice_shares(
            tables["billing_transactions"], tables, site
        )
        return collect_sorted_rows(
            attributed_df.groupBy("transaction_id", "practice_id").sum("copies")
        )

    return attribute_charges


def test_charge_counts_once_per_span_covering_post_date(shares):
    post_dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
        "2024-02-29",
        "2024-03-01",
        None,
    ]
    charges = [
        (transaction_id, "a", None, post_date)
        for transaction_id, post_date in enumerate(post_dates)
    ]
    expected = [
        (0, None, 1),
        (1, 1, 1),
        (2, 1, 1),
        (2, 2, 2),
        (3, 2, 2),
        (4, None, 1),
        (5, None, 1),
    ]
    assert shares([("a", "P")], *charges) == expected


def test_charge_counts_once_per_link_even_without_matching_span(shares):
    links = [("a", "P"), ("a", "P"), ("a", "Q"), ("a", None), (None, "P")]
    charges = [
        (1, "a", None, "2024-01-01"),
        (2, "a", None, None),
        (3, None, None, "2024-01-01"),
    ]
    assert shares(links, *charges) == [
        (1, None, 2),
        (1, 1, 2),
        (2, None, 4),
        (3, None, 1),
    ]


def test_department_overrides_practice_without_changing_copies(shares):
    charges = [(1, "a", "in 3", "2024-01-31"), (2, "a", "unlisted", "2024-01-01")]
    assert shares([("a", "P")], *charges) == [(1, 3, 3), (2, None, 1)]


def test_multi_practice_provider_matches_spans_by_department_or_provider_id(shares):
    charges = [
        (transaction_id, "a", department, "2024-01-31")
        for transaction_id, department in enumerate([None, "in 2", "in 3"])
    ]
    site = SiteConfig(multi_practice_providers=("a",))
    assert shares([("a", "P")], *charges, site=site) == [
        (0, 1, 1),
        (1, 2, 2),
        (2, 3, 1),
    ]


def test_assignment_uses_span_with_latest_effective_date(sources, either_way):
    tables = sources(
        provider_links=make_records(LINK_COLUMNS, ("a", "P"), ("a", "Q")),
        practice_providers=make_records(
            SPAN_COLUMNS,
            ("a", "P", 1, "2024-01-01", "2024-12-31"),
            ("a", "P", 8, "2024-02-01", "2024-02-29"),
            ("a", "Q", 7, "2024-02-01", "2024-02-15"),
        ),
        billing_transactions=make_records(
            CHARGE,
            (1, "a", None, "2024-02-15"),
            (2, "a", None, "2024-02-16"),
            (3, "a", "unlisted", "2024-03-01"),
            (4, "a", None, "2025-01-01"),
        ),
        lookups=LOOKUPS,
    )
    assert collect_sorted_rows(assign_practices(tables).drop("amount")) == [
        (1, 7, "provider", 3),
        (2, 8, "provider", 2),
        (3, 99, "department", 1),
        (4, None, "none", 0),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "ar_aging_metric_backfill",
        "ar_load_reconciliation",
        "transaction_practice_assignment",
    ],
)
def test_no_spans_are_dropped_when_parent_exceeds_span_limit(spark, tmp_path, name):
    tables = generate_edge_case_records(seed=2)
    start_dates = [
        date(2023, 11, 1) + timedelta(days=offset)
        for offset in range(2 * mappings.MAX_SPANS_PER_PROVIDER)
    ]
    skewed_spans = [
        ("5~7002", "crowded", start.day % 4, start, start + timedelta(days=9))
        for start in start_dates
    ]
    tables["practice_providers"] += make_records(SPAN_COLUMNS, *skewed_spans)
    tables["provider_links"] += make_records(
        LINK_COLUMNS, ("5~1", "crowded"), ("5~7002", "crowded")
    )
    source_dir = write_sources(tmp_path, **tables)
    assert_matches_sql(
        QUERIES[name](spark, source_dir), load_spec_sql(name), source_dir
    )


def test_daily_lookup_applies_only_to_providers_exceeding_span_limit(
    sources, monkeypatch
):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(10_000)]
    spans = [
        ("a", "P", 1, "2024-01-01", "2024-01-31"),
        *(("b", "Q", day.day, day, day) for day in days),
    ]
    tables = sources(
        provider_links=make_records(LINK_COLUMNS, ("a", "P"), ("b", "Q")),
        practice_providers=make_records(SPAN_COLUMNS, *spans),
        billing_transactions=make_records(
            CHARGE, (1, "a", None, "2024-01-09"), (2, "b", None, "2024-01-09")
        ),
    )
    snapshots = []
    monkeypatch.setattr(
        mappings, "snapshot", lambda df: snapshots.append(snapshot(df)) or snapshots[-1]
    )
    assert collect_sorted_rows(
        assign_practices(tables), "transaction_id", "practice_id"
    ) == [(1, 1), (2, 9)]
    assert collect_sorted_rows(
        snapshots[-1], "billing_provider_id", "own_day", "until"
    ) == [
        ("a", None, None),
        ("a", None, "2024-01-01"),
        ("a", None, "2024-02-01"),
        ("b", "2024-01-09", None),
    ]


def test_roots_use_min_non_self_parent_and_clusters_use_all_links(sources):
    links = make_records(
        LINK_COLUMNS,
        ("a", "a"),
        ("a", "c"),
        ("a", "b"),
        ("b", "b"),
        ("x", "y"),
        ("y", "x"),
        ("z", None),
    )
    balances = make_records(
        "billing_provider_id ar_amount_active",
        ("a", 1),
        ("c", 2),
        ("c", -9),
        ar_history_date="2024-06-30",
    )
    tables = sources(provider_links=links, ar_history=balances)
    assert collect_sorted_rows(resolve_root_providers(tables["provider_links"])) == [
        ("a", "b", "b", 1, False),
        ("b", None, "b", 0, False),
        ("c", None, "c", 0, False),
        ("x", "y", None, None, True),
        ("y", "x", None, None, True),
        ("z", None, "z", 0, False),
    ]
    clusters_df = (
        build_identity_clusters(tables["provider_links"], tables["ar_history"])
        .drop("provider_id")
        .distinct()
    )
    assert collect_sorted_rows(clusters_df) == [("a", 3, 3), ("x", 2, 0), ("z", 1, 0)]
