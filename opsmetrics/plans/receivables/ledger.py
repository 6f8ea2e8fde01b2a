"""Billing ledger checks: charge posting lag and reconciliation against receivables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.amounts import safe_divide, total, sum_or_zero
from opsmetrics.functions.columns import is_true, zero_if_null
from opsmetrics.functions.dates import (
    PLACEHOLDER_DATE,
    days_between,
    month_start,
    to_day,
)
from opsmetrics.operators.rows import matching_condition_names
from opsmetrics.plans.charges import is_active_charge, get_professional_charges
from opsmetrics.plans.receivables.snapshots import get_latest_open_items


def charge_lag(transactions: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Compute the service-to-posting lag of professional charges in days, per posting month and department.

    Receivables age from the date of service, so a late charge starts in an older age bucket. The percentiles
    are exact, and are computed from a histogram of lags. Charges posted before their service date are excluded.
    Charges with a missing or placeholder date of service are counted only in ``undated_charges``.
    """
    keys = ["post_month", "department_id"]
    lag, charge_count = F.col("lag"), F.col("posted")
    is_late = lag > late_after_days
    service_date = F.when(
        to_day("date_of_service") > PLACEHOLDER_DATE, F.col("date_of_service")
    )

    def count_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, charge_count)))

    return (
        get_professional_charges(transactions)
        .withColumns(
            {
                "post_month": month_start("post_date"),
                "lag": days_between(service_date, "post_date"),
            }
        )
        .filter(~is_true(lag < 0))
        .groupBy(*keys, "lag")
        .agg(F.count("*").alias("posted"), total("amount").alias("amount"))
        .groupBy(*keys)
        .agg(
            count_where(lag.isNotNull()).alias("charges"),
            count_where(lag.isNull()).alias("undated_charges"),
            F.percentile(lag, 0.5, charge_count).alias("lag_p50"),
            F.percentile(lag, 0.9, charge_count).alias("lag_p90"),
            count_where(is_late).alias("late_charges"),
            sum_or_zero("amount", where=is_late).alias("late_amount"),
        )
        .withColumn("late_share", safe_divide("late_charges", "charges"))
    )


def find_ledger_mismatches(ar_history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find open balances in the latest snapshot that do not reconcile with their charge, one row per ``problem``."""
    balances = (
        get_latest_open_items(ar_history)
        .groupBy("transaction_id")
        .agg(F.count("*").alias("listings"), total("amount").alias("open_amount"))
    )
    charges = transactions.select(
        "transaction_id",
        F.col("amount").alias("charge_amount"),
        is_true(is_active_charge("PB")).alias("is_billable"),
    )
    mismatch_rules = {
        "no_charge": F.isnull("is_billable"),
        "not_billable": ~F.col("is_billable"),
        "exceeds_charge": F.col("open_amount") > F.col("charge_amount"),
        "listed_twice": F.col("listings") > 1,
    }
    return balances.join(charges, "transaction_id", "left").select(
        "transaction_id",
        F.explode(matching_condition_names(mismatch_rules)).alias("problem"),
        "open_amount",
        "charge_amount",
    )
