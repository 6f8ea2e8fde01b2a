"""Tests that compare sketch-based estimates and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from opsmetrics.catalog import QUERIES
from opsmetrics.plans.denials.reports import sample_denials_for_audit
from opsmetrics.plans.receivables.estimates import (
    PERCENTILES,
    estimate_balance_percentiles,
    find_frequent_provider_payer_pairs,
)
from opsmetrics.sources.readers import read_table
from opsmetrics.specs import load_spec_sql
from tests.odd_tables import generate_edge_case_records
from tests.support import (
    make_df,
    make_records,
    collect_sorted_rows,
    run_sql,
    sample_folder,
    write_sources,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_folder("sf0.1")
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_records(seed=6)
    )


def assert_finds_frequent_pairs(
    result_rows, exact_counts: dict[tuple, int], min_share: float
) -> None:
    total_rows = sum(exact_counts.values())
    estimates = {
        (provider, payer): estimate for provider, payer, estimate, _ in result_rows
    }
    assert len(estimates) == len(result_rows) > 0
    assert {row.total_rows for row in result_rows} == {total_rows}
    assert {
        pair for pair, count in exact_counts.items() if count >= min_share * total_rows
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= min_share / 2 * total_rows
        assert abs(estimate - exact_counts[pair]) <= max(min_share / 5 * total_rows, 1)


def test_approx_percentiles_are_group_values_within_rank_tolerance(spark, folder):
    sql = load_spec_sql("balance_distributions")
    distributions = {
        (day, payer): measures
        for day, payer, *measures in run_sql(sql, folder).fetchall()
    }
    result_rows = QUERIES["approx_ar_percentiles"](spark, folder).collect()
    assert len(result_rows) == len(distributions)
    for row in result_rows:
        for measure, values in zip(
            ("amount", "age"), distributions[row.snapshot_date, row.payer_id]
        ):
            assert row.row_count == len(values)
            for percentile in PERCENTILES:
                estimate = row[f"{measure}_p{percentile}"]
                assert estimate in values
                assert bisect_left(values, estimate) <= (
                    percentile / 100 + 0.005
                ) * len(values)
                assert bisect_right(values, estimate) >= (
                    percentile / 100 - 0.005
                ) * len(values)


@pytest.mark.parametrize("huge", ["9999999999999999.99", "1234567890123456.78"])
def test_max_amount_beyond_double_precision_is_exact(sources, huge):
    balances = make_records(
        "ar_amount_active",
        ("0.07",),
        (huge,),
        ar_history_date="2024-06-30",
        service_date_age=1,
    )
    percentiles = estimate_balance_percentiles(
        sources(ar_history=balances)["ar_history"]
    )
    assert collect_sorted_rows(percentiles, "amount_p50", "amount_p99") == [
        (Decimal("0.07"), Decimal(huge))
    ]


def test_median_beyond_double_precision_is_exact(sources):
    amounts = ["0.07", "1234567890123456.71", "9999999999999999.99"]
    balances = make_records(
        "ar_amount_active",
        *zip(amounts),
        ar_history_date="2024-05-31",
        service_date_age=1,
    )
    percentiles = estimate_balance_percentiles(
        sources(ar_history=balances)["ar_history"]
    )
    assert collect_sorted_rows(percentiles, "amount_p50") == [(Decimal(amounts[1]),)]


def test_approx_distinct_visits_are_within_five_percent_at_every_grouping_level(
    spark, folder
):
    sql = load_spec_sql("exact_distinct_visits")
    exact_counts = {row[:3]: row[3:] for row in run_sql(sql, folder).fetchall()}
    result_rows = QUERIES["approx_distinct_visits"](spark, folder).collect()
    assert len(result_rows) == len(exact_counts)
    for row in result_rows:
        row_count, visit_count = exact_counts[row[:3]]
        assert row.row_count == row_count
        assert abs(row.approx_visits - visit_count) <= max(0.05 * visit_count, 2)


def test_finds_all_frequent_provider_payer_pairs(spark, folder):
    sql = load_spec_sql("provider_payer_rows")
    exact_counts = {row[:2]: row[2] for row in run_sql(sql, folder).fetchall()}
    assert_finds_frequent_pairs(
        QUERIES["approx_hot_provider_payers"](spark, folder).collect(),
        exact_counts,
        0.0005,
    )


def test_frequent_pairs_handle_sketch_overflow_and_concatenated_key_collisions(spark):
    pairs = (
        [("1:a", "b")] * 2000
        + [("1:", "ab")] * 300
        + [("", "😀")] * 300
        + [(str(n), "c") for n in range(12_400)]
    )
    history = make_df(
        spark, "billing_provider_id string, current_payer_id string", *pairs
    ).repartition(5)
    assert_finds_frequent_pairs(
        find_frequent_provider_payer_pairs(history, min_share=0.02).collect(),
        Counter(pairs),
        0.02,
    )


def test_audit_sample_is_uniform_within_strata_and_weights_sum_to_population(
    spark, folder
):
    strata = dict(run_sql(load_spec_sql("denial_strata"), folder).fetchall())
    sample = QUERIES["denial_audit_sample"](spark, folder).collect()
    assert len({row.bdc_id for row in sample}) == len(sample)
    assert Counter(row.payer_id for row in sample) == {
        payer: min(len(ids), 25) for payer, ids in strata.items()
    }
    assert sum(row.sample_weight for row in sample) == pytest.approx(
        sum(map(len, strata.values()))
    )
    downsampled_rows = [row for row in sample if row.stratum_size > 25]
    relative_ranks = [
        (strata[row.payer_id].index(row.bdc_id) + 0.5) / row.stratum_size
        for row in downsampled_rows
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.2 / math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, folder):
    denials = read_table(spark, folder, "denials_source")
    sample = collect_sorted_rows(sample_denials_for_audit(denials))
    assert sample == collect_sorted_rows(
        sample_denials_for_audit(denials.repartition(7))
    )
    assert sample != collect_sorted_rows(sample_denials_for_audit(denials, seed=1))
