"""Monthly revenue scorecard by practice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.aging import OVERDUE_BUCKETS
from opsmetrics.functions.amounts import total, sum_or_zero
from opsmetrics.functions.columns import zero_if_null
from opsmetrics.functions.dates import month_start, to_day
from opsmetrics.functions.text import ci_in, source_key
from opsmetrics.operators.joins import null_safe_join
from opsmetrics.operators.rows import union_all
from opsmetrics.plans.providers.practices import with_assigned_practice
from opsmetrics.sources.readers import Tables

POSTING_AMOUNTS = {
    "charge_amount": "Charge",
    "payment_amount": "Payment",
    "adjustment_amount": "Adjustment",
}


def build_revenue_scorecard(
    tables: Tables,
    metric_values: DataFrame,
    denial_fact: DataFrame,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Aggregate postings, denials and closing receivables per practice and ``report_month``.

    Active professional postings are grouped by posting month and assigned practice. Stored denials are grouped by
    their own posting month and their charge's practice (null if it has none). Receivables come from the stored aging
    metric at the month's last snapshot. Undated rows are excluded, amounts keep their sign, and empty sums are 0.
    """
    transactions = with_assigned_practice(tables)
    is_active_professional = ci_in("billing_type", "PB") & ci_in("status", "Active")
    amounts = {
        name: F.when(ci_in("transaction_type", txn_type), F.col("amount"))
        for name, txn_type in POSTING_AMOUNTS.items()
    }
    postings = (
        transactions.filter(
            is_active_professional
            & ci_in("transaction_type", *POSTING_AMOUNTS.values())
        )
        .withColumns(amounts)
        .select("practice_id", month_start("post_date").alias("report_month"), *amounts)
    )
    denial_and_ar_columns = (
        "denied_amount",
        "recovered_amount",
        "ar_amount",
        "ar_over_90",
    )
    return (
        union_all(
            postings,
            _aggregate_denials(denial_fact, transactions, site),
            _get_closing_receivables(metric_values, site),
        )
        .filter(F.isnotnull("report_month"))
        .groupBy("practice_id", "report_month")
        .agg(
            *[sum_or_zero(name).alias(name) for name in POSTING_AMOUNTS],
            zero_if_null(F.sum("denials")).alias("denials"),
            *[sum_or_zero(name).alias(name) for name in denial_and_ar_columns],
        )
    )


def _aggregate_denials(
    denial_fact: DataFrame, transactions: DataFrame, site: SiteConfig
) -> DataFrame:
    """Aggregate denials per charge and month, then add the charge's practice. Pre-aggregating avoids join skew."""
    per_charge = denial_fact.groupBy(
        F.col("denial_transaction_charge_id").alias("charge"),
        month_start("denial_posting_date").alias("report_month"),
    ).agg(
        F.count("*").alias("denials"),
        total("denial_amount").alias("denied_amount"),
        total("denial_recovery_amount").alias("recovered_amount"),
    )
    practices = transactions.select(
        source_key(site.billing_source, "transaction_id").alias("charge"), "practice_id"
    )
    return per_charge.join(practices, "charge", "left").drop("charge")


def _get_closing_receivables(metric_values: DataFrame, site: SiteConfig) -> DataFrame:
    """Return aged receivables per practice on each month's last snapshot date, determined across all practices."""
    is_overdue = F.col("report_group1").isin(list(OVERDUE_BUCKETS))
    aging_rows = metric_values.filter(
        F.col("metric_id") == site.aging_metric_id
    ).withColumn("day", to_day("report_group3"))
    closing_days = aging_rows.groupBy(month_start("day").alias("report_month")).agg(
        F.max("day").alias("day")
    )
    daily_totals = aging_rows.groupBy("practice_id", "day").agg(
        total("metric_value").alias("ar_amount"),
        sum_or_zero("metric_value", where=is_overdue).alias("ar_over_90"),
    )
    return null_safe_join(daily_totals, closing_days, ["day"]).drop("day")
