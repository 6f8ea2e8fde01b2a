"""Predict which charges will be denied and which denials will be recovered.

Both models train on data before a cutoff date and score data on or after it. The output includes the
actual outcome, so it also serves as a backtest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.columns import is_true
from opsmetrics.functions.dates import days_between
from opsmetrics.operators.scorecard import Scorecard
from opsmetrics.plans.denials.reports import flag_denied_charges


def predict_denial_probability(
    transactions: DataFrame, denials: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``denial_probability`` for professional charges posted on or after the cutoff, using charge-level features."""
    features = {
        "payer": F.col("payer_id"),
        "procedure": F.col("procedure_id"),
        "amount": _log2_bucket(F.col("amount")),
        "billing_delay": _log2_bucket(days_between("date_of_service", "post_date")),
        "provider": F.col("billing_provider_id"),
    }
    charges = flag_denied_charges(transactions, denials)
    scorecard = Scorecard.fit(
        charges.filter(F.col("post_date") < cutoff), features, "was_denied"
    )
    scored = scorecard.score(
        charges.filter(F.col("post_date") >= cutoff), "denial_probability"
    )
    return scored.select("transaction_id", "was_denied", "denial_probability")


def predict_recovery_probability(denials: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``recovery_probability`` for denials posted on or after the cutoff, using features known at posting."""
    features = {
        "category": F.lower(F.trim("denial_category")),
        "payer": F.col("payer_id"),
        "is_first": F.lower(F.trim("first_denial_flag")),
        "amount": _log2_bucket(F.col("denied_amount")),
    }
    post_date = F.col("denial_post_date")
    complete_date = F.col("denial_complete_date")
    labeled = denials.withColumn(
        "was_recovered",
        F.when(complete_date.isNotNull(), is_true(F.col("recovery_amount") > 0)),
    )
    scorecard = Scorecard.fit(
        labeled.filter((post_date < cutoff) & (complete_date < cutoff)),
        features,
        "was_recovered",
    )
    scored = scorecard.score(
        labeled.filter(post_date >= cutoff), "recovery_probability"
    )
    return scored.select("bdc_id", "was_recovered", "recovery_probability")


def _log2_bucket(value: Column) -> Column:
    """Bucket a value on a log2 scale, returning null for negative values."""
    return F.when(value >= 0, F.floor(F.log2(value + 1)))
