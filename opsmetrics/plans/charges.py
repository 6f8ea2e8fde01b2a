"""Filters that select active charges from billing transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.text import ci_in
from opsmetrics.operators.rows import matching_condition_names

# Maps each imaging activity to its flag column.
IMAGING_FLAGS = {
    "ct": "is_ct_charge",
    "mri": "is_mri_charge",
    "ultrasound": "is_ultrasound_charge",
}


def is_active_charge(billing_type: str) -> Column:
    """Check whether a transaction is an active charge of the given type: hospital (``HB``) or professional (``PB``)."""
    return (
        ci_in("billing_type", billing_type)
        & ci_in("transaction_type", "Charge")
        & ci_in("status", "Active")
    )


def get_professional_charges(transactions: DataFrame) -> DataFrame:
    """Return active professional charges that have been posted."""
    return transactions.filter(is_active_charge("PB") & F.col("post_date").isNotNull())


def get_imaging_charges(transactions: DataFrame) -> DataFrame:
    """Return active hospital imaging charges, with each charge's flagged activities in an ``activities`` array."""
    activity_conditions = {
        activity: ci_in(column, "Yes") for activity, column in IMAGING_FLAGS.items()
    }
    charges = transactions.filter(
        is_active_charge("HB") & F.greatest(*activity_conditions.values())
    )
    return charges.withColumn(
        "activities", matching_condition_names(activity_conditions)
    )
