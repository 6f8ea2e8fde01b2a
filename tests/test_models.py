"""Tests for model accuracy on a time-based holdout and for target leakage."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from opsmetrics.catalog import QUERIES
from opsmetrics.operators.rows import update_where
from opsmetrics.operators.scorecard import Scorecard
from opsmetrics.plans.denials.predictions import (
    predict_denial_probability,
    predict_recovery_probability,
)
from opsmetrics.plans.labor.forecast import forecast_imaging_units
from opsmetrics.plans.movements.stays import predict_length_of_stay
from opsmetrics.plans.receivables.segments import SHARE_COLUMNS, cluster_aging_profiles
from opsmetrics.sources.readers import Sources
from opsmetrics.specs import expand_sql_references
from tests.odd_tables import generate_edge_case_records
from tests.support import (
    assert_matches_sql,
    make_df,
    make_records,
    collect_sorted_rows,
    run_sql,
    sample_folder,
    write_sources,
)

NEW_YEAR = date(2024, 1, 1)
MAY_DAY = date(2024, 5, 1)

# Maps each model to a range check on its prediction (the last column) and reference SQL for the other columns.
MODELS = {
    "denial_risk_model": (
        "denial_probability BETWEEN 0 AND 1",
        "FROM $charges_to_score",
    ),
    "denial_recovery_model": (
        "recovery_probability BETWEEN 0 AND 1",
        "FROM $denials_to_score",
    ),
    "length_of_stay_model": (
        "predicted_days BETWEEN 0 AND 1000",
        "SELECT * EXCLUDE baseline FROM $stays_to_predict",
    ),
    "imaging_demand_forecast": (
        "forecast_units BETWEEN 0 AND 1000",
        "SELECT * EXCLUDE baseline FROM $imaging_days_to_forecast",
    ),
    "provider_aging_segments": ("segment BETWEEN 0 AND 3", "FROM $aging_profiles"),
}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_records(seed=7)
    )


@pytest.fixture
def on_sample(spark):
    """Return a function that runs a query on the largest sample dataset and drops rows with no outcome yet."""
    return lambda name: QUERIES[name](spark, sample_folder("sf0.1")).toPandas().dropna()


def with_baseline(
    predictions: pd.DataFrame, spec_name: str, key_column: str
) -> pd.DataFrame:
    """Add a ``baseline`` column with the naive prediction for each key from the named SQL spec."""
    baseline_rows = run_sql(
        expand_sql_references(f"SELECT {key_column}, baseline FROM ${spec_name}"),
        sample_folder("sf0.1"),
    ).fetchall()
    return predictions.assign(baseline=predictions[key_column].map(dict(baseline_rows)))


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_same_estimates(left_df, right_df) -> None:
    """Assert that two DataFrames have approximately equal estimates (last column) for each key (first column)."""
    estimates = [
        dict(df.select(df.columns[0], df.columns[-1]).collect())
        for df in (left_df, right_df)
    ]
    assert estimates[0] and estimates[0] == pytest.approx(estimates[1])


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_predictions_are_in_range_and_other_columns_match_sql(
    spark, odd_folder, name
):
    range_check, sql = MODELS[name]
    result = QUERIES[name](spark, odd_folder)
    comparison_df = result.where(range_check).drop(result.columns[-1])
    assert (
        assert_matches_sql(comparison_df, expand_sql_references(sql), odd_folder)
        == result.count()
        > 0
    )


def test_denial_risk_ranks_denied_charges_first(on_sample):
    predictions = on_sample("denial_risk_model")
    assert roc_auc(predictions.denial_probability, predictions.was_denied) >= 0.70
    assert predictions.denial_probability.mean() == pytest.approx(
        predictions.was_denied.mean(), rel=0.25
    )


def test_recovery_probability_ranks_recovered_denials_first(on_sample):
    predictions = on_sample("denial_recovery_model")
    assert roc_auc(predictions.recovery_probability, predictions.was_recovered) >= 0.72


def test_length_of_stay_model_outperforms_median_baseline(on_sample):
    predictions = with_baseline(
        on_sample("length_of_stay_model"), "stays_to_predict", "visit_id"
    )
    actual = predictions.actual_days
    assert (actual - predictions.predicted_days).abs().mean() <= 0.95 * (
        actual - predictions.baseline
    ).abs().mean()


def test_imaging_forecast_outperforms_department_mean_baseline(on_sample):
    forecast = with_baseline(
        on_sample("imaging_demand_forecast"),
        "imaging_days_to_forecast",
        "department_id",
    )
    actual = forecast.actual_units.astype(float)
    assert ((actual - forecast.forecast_units) ** 2).mean() <= 0.85 * (
        (actual - forecast.baseline) ** 2
    ).mean()


def test_segments_are_compact_and_ordered_by_age(on_sample):
    providers = on_sample("provider_aging_segments")
    shares = providers[list(SHARE_COLUMNS)]
    centroids = shares.groupby(providers.segment).mean().to_numpy()
    squared_distances = ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert list(np.argsort(centroids @ np.arange(len(SHARE_COLUMNS)))) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == providers.segment).mean() >= 0.98
    within_cluster_sse = squared_distances[
        np.arange(len(providers)), providers.segment
    ].sum()
    assert within_cluster_sse <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_identical_profiles_share_segment_with_fewer_profiles_than_clusters(sources):
    balances = make_records(
        "billing_provider_id service_date_age ar_amount_active",
        ("a", 200, 1),
        ("b", 300, 9),
        ("c", 0, 1),
        ar_history_date="2024-06-30",
    )
    segments = cluster_aging_profiles(sources(ar_history=balances)["ar_history"])
    assert collect_sorted_rows(segments, "provider_id", "segment") == [
        ("a", 1),
        ("b", 1),
        ("c", 0),
    ]


def test_denial_models_have_no_target_leakage(sources):
    tables = sources(**generate_edge_case_records(seed=7))
    transactions = tables["billing_transactions"]
    denials = tables["denials_source"]
    holdout_df = transactions.where(F.col("post_date") >= NEW_YEAR)
    non_holdout_denials = denials.join(
        holdout_df,
        denials.charge_transaction_id == holdout_df.transaction_id,
        "left_anti",
    )
    assert_same_estimates(
        predict_denial_probability(transactions, denials, NEW_YEAR),
        predict_denial_probability(transactions, non_holdout_denials, NEW_YEAR),
    )

    outcome_columns = [
        "resolution_category",
        "denial_status",
        "days_to_close",
        "recovery_amount",
        "adjustment_amount",
    ]
    null_outcomes = dict.fromkeys(
        [*outcome_columns, "denial_complete_date"], F.lit(None)
    )
    masked_denials = update_where(
        denials, F.col("denial_post_date") >= NEW_YEAR, null_outcomes
    )
    assert_same_estimates(
        predict_recovery_probability(denials, NEW_YEAR),
        predict_recovery_probability(masked_denials, NEW_YEAR),
    )


def test_length_of_stay_predictions_use_only_events_before_cutoff(spark):
    tables = Sources(spark, sample_folder("sf0.001"))
    accounts = tables["reg_accounts"]
    events = tables["adt_events"]
    pre_cutoff_events = events.where(F.to_date("event_datetime") < MAY_DAY)
    assert_same_estimates(
        predict_length_of_stay(accounts, events, MAY_DAY),
        predict_length_of_stay(accounts, pre_cutoff_events, MAY_DAY),
    )


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_actuals(sources):
    days = [NEW_YEAR + timedelta(days=offset) for offset in range(77)]
    charges = make_records(
        "date_of_service units",
        *[(day, 10) for day in days[:70] if day.weekday() < 5],
        *[(day, 500) for day in days[70:]],
        department_id="CT",
        billing_type="HB",
        transaction_type="Charge",
        status="Active",
        is_ct_charge="Yes",
        is_mri_charge="Yes",
    )
    forecast = forecast_imaging_units(
        sources(billing_transactions=charges)["billing_transactions"],
        days[0],
        days[69],
        7,
    )
    units = [
        value
        for _, value in collect_sorted_rows(forecast, "service_date", "forecast_units")
    ]
    assert units == pytest.approx([10, 10, 10, 10, 10, 0, 0], abs=0.1)


def test_scorecard_smooths_rare_categories_toward_prior(spark):
    class_counts = {"bad": (80, 20), "good": (10, 90), None: (60, 40), "rare": (1, 0)}
    rows = [
        (value, label)
        for value, (positives, negatives) in class_counts.items()
        for label in [True] * positives + [False] * negatives
    ]
    scorecard = Scorecard.fit(
        make_df(spark, "x string, hit boolean", *rows), {"x": F.col("x")}, "hit"
    )
    probabilities = dict(
        scorecard.score(
            make_df(spark, "x string", *zip([*class_counts, "unseen"])), "chance"
        ).collect()
    )
    assert 0.55 < probabilities.pop("rare") < 0.75
    assert probabilities == pytest.approx(
        {"bad": 0.8, "good": 0.1, None: 0.6, "unseen": 0.5}, abs=0.02
    )
