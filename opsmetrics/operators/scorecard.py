"""A scorecard model that predicts a binary outcome from categorical features, fitted in one aggregation.

Each feature value is assigned points (its weight of evidence): the log-odds of the outcome for that value
minus the overall log-odds. Its rate is first shrunk towards the base rate using Bühlmann-Straub credibility,
so rare values and uninformative features score near zero, with no hyperparameters to tune. Points are
additive, which assumes conditionally independent features, so exclude redundant ones.

The model is stored as a table and applied with joins, so features can have any cardinality.
Low-cardinality features are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.amounts import safe_divide
from opsmetrics.functions.columns import zero_if_null
from opsmetrics.operators.joins import broadcast_if_few_rows, null_safe_join
from opsmetrics.session import snapshot


@dataclass(frozen=True, eq=False)
class Scorecard:
    """A fitted scorecard.

    Attributes:
        features: the column expression for each feature name. Null is treated as its own category.
        base_rate: the overall rate of the outcome.
        points: a ``_value`` to ``_points`` lookup table for each informative feature.
    """

    features: Mapping[str, Column]
    base_rate: float
    points: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Mapping[str, Column], label_col: str
    ) -> Scorecard:
        """Fit on rows whose boolean ``label_col`` is known. With no training rows, every prediction is 0.5."""
        feature_structs = [
            F.struct(
                F.lit(name).alias("feature"), column.cast("string").alias("_value")
            )
            for name, column in features.items()
        ]
        value_counts = snapshot(
            train_df.select(label_col, F.inline(F.array(*feature_structs)))
            .groupBy("feature", "_value")
            .agg(
                F.count("*").cast("double").alias("rows"),
                F.count_if(label_col).cast("double").alias("hits"),
            )
        )
        summaries = _estimate_feature_variance(value_counts).collect()
        base_rate = summaries[0].base_rate if summaries else 0.5
        points = {}
        for summary in (summary for summary in summaries if summary.spread > 0):
            # Weight of the base rate prior, as a pseudo-count of rows.
            prior_weight = base_rate * (1 - base_rate) / summary.spread
            smoothed_rate = (F.col("hits") + prior_weight * base_rate) / (
                F.col("rows") + prior_weight
            )
            feature_points = value_counts.filter(
                F.col("feature") == summary.feature
            ).select(
                "_value",
                (_log_odds(smoothed_rate) - _log_odds(F.lit(base_rate))).alias(
                    "_points"
                ),
            )
            points[summary.feature] = broadcast_if_few_rows(
                feature_points, summary.values_seen
            )
        return cls(features, base_rate, points)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Unseen feature values contribute zero points."""
        scored = df.withColumn("_score", _log_odds(F.lit(self.base_rate)))
        for feature, feature_points in self.points.items():
            with_value = scored.withColumn(
                "_value", self.features[feature].cast("string")
            )
            joined = null_safe_join(with_value, feature_points, ["_value"], "left")
            scored = joined.withColumn(
                "_score", F.col("_score") + zero_if_null("_points")
            ).drop("_value", "_points")
        return scored.withColumn(output_col, 1 / (1 + F.exp(-F.col("_score")))).drop(
            "_score"
        )


def _estimate_feature_variance(value_counts: DataFrame) -> DataFrame:
    """Estimate each feature's ``spread``: the variance in outcome rate between its values, net of sampling noise."""
    total, positives = F.sum("rows"), F.sum("hits")
    # Laplace smoothing keeps the rate away from 0 and 1.
    base_rate = (positives + 1) / (total + 2)
    observed_sum_sq = F.sum(F.col("hits") ** 2 / F.col("rows")) - positives**2 / total
    expected_sum_sq = (F.count("*") - 1) * base_rate * (1 - base_rate)
    variance = safe_divide(
        observed_sum_sq - expected_sum_sq, total - F.sum(F.col("rows") ** 2) / total
    )
    return value_counts.groupBy("feature").agg(
        F.count("*").alias("values_seen"),
        base_rate.alias("base_rate"),
        zero_if_null(variance).alias("spread"),
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
