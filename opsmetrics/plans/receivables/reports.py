"""Reports on receivables snapshots by payer, age, practice and department."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.aging import (
    AGE_BUCKETS,
    OVERDUE_AFTER_DAYS,
    OVERDUE_BUCKETS,
    UNKNOWN_AGE,
    bucketize,
)
from opsmetrics.functions.amounts import TOTAL_TYPE, safe_divide, total, sum_or_zero
from opsmetrics.functions.columns import is_true, zero_if_null
from opsmetrics.functions.dates import days_between, month_end, to_day
from opsmetrics.operators.aggregates import collect_distinct_days, filter_latest_day
from opsmetrics.operators.joins import (
    broadcast_if_few_rows,
    null_safe_join,
    lookup_join,
)
from opsmetrics.operators.ordered import top_k
from opsmetrics.plans.charges import get_professional_charges
from opsmetrics.plans.dimensions import get_practice_names
from opsmetrics.plans.receivables.snapshots import (
    get_all_items,
    get_latest_open_items,
    get_month_end_items,
    get_open_items,
)
from opsmetrics.session import snapshot


def aging_by_payer(ar_history: DataFrame) -> DataFrame:
    """Build the aging report with one row per snapshot and payer, and one column per age bucket.

    Balances with a negative or missing age are included in ``amount_unknown`` and the total, but not in
    ``mean_age``, the amount-weighted mean. ``transactions`` counts distinct charges.
    """
    keys = ["snapshot_date", "payer_id"]
    items = get_open_items(ar_history)
    age = F.col("age")
    # Compute the distinct count separately so that it shuffles only ids, not ids with nine partial sums each.
    counts = items.groupBy(*keys).agg(
        F.count_distinct("transaction_id").alias("transactions")
    )
    amounts = {
        **{
            f"amount_{bucket.suffix}": sum_or_zero("amount", where=bucket.holds(age))
            for bucket in AGE_BUCKETS
        },
        "amount_unknown": sum_or_zero("amount", where=~is_true(age >= 0)),
        "total_amount": total("amount"),
    }
    known_age_amount = F.when(age >= 0, F.col("amount"))
    sums = (
        items.groupBy(*keys, "age")
        .agg(total("amount").alias("amount"))
        .groupBy(*keys)
        .agg(
            *[column.alias(name) for name, column in amounts.items()],
            safe_divide(
                sum_or_zero("amount", where=age > OVERDUE_AFTER_DAYS), total("amount")
            ).alias("share_over_90"),
            safe_divide(F.sum(known_age_amount * age), F.sum(known_age_amount)).alias(
                "mean_age"
            ),
        )
    )
    return null_safe_join(sums, counts, keys).select(
        *keys, *amounts, "transactions", "share_over_90", "mean_age"
    )


def aging_by_practice(
    metric_values: DataFrame, lookups: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Pivot the aging metric by age bucket, with one row per snapshot date and practice.

    Amounts come from the metric, so they include any fan-out from the provider mappings. Amounts that
    match no practice in the practice dimension are reported under a null practice.
    """
    bucket_label = F.col("report_group1")
    overdue_labels = list(OVERDUE_BUCKETS)
    amounts = {
        **{
            f"amount_{bucket.suffix}": sum_or_zero(
                "metric_value", where=bucket_label == bucket.label
            )
            for bucket in AGE_BUCKETS
        },
        "amount_unknown": sum_or_zero("metric_value", where=bucket_label.isNull()),
        "total_amount": total("metric_value"),
        "share_over_90": safe_divide(
            sum_or_zero("metric_value", where=bucket_label.isin(overdue_labels)),
            total("metric_value"),
        ),
    }
    practice_totals = (
        metric_values.filter(F.col("metric_id") == site.aging_metric_id)
        .groupBy(to_day("report_group3").alias("snapshot_date"), "practice_id")
        .agg(*[column.alias(name) for name, column in amounts.items()])
    )
    enriched = lookup_join(practice_totals, get_practice_names(lookups), "practice_id")
    return enriched.select("snapshot_date", "practice_id", "practice_name", *amounts)


def aging_rollup(ar_history: DataFrame) -> DataFrame:
    """Roll up month-end receivables per age bucket to the department, location and organisation levels.

    ``rollup_level`` distinguishes a subtotal from a group whose id is null. Every level sums to the same
    amount. Charge and provider counts are distinct counts at each level, so they are not additive.
    """
    base_keys = ["month_end", "age_bucket"]
    org_keys = ["location_id", "department_id"]
    levels = {
        "department": [*base_keys, *org_keys],
        "location": [*base_keys, "location_id"],
        "all": base_keys,
    }
    items = get_month_end_items(ar_history).withColumn(
        "age_bucket", bucketize("age", otherwise=UNKNOWN_AGE)
    )

    def aggregate_by_department(prefix: str, id_column: str) -> DataFrame:
        """Compute additive distinct counts by counting each id in only one department per location, and one overall."""
        id_window = Window.partitionBy(id_column, *base_keys).orderBy("location_id")
        row_num = F.row_number().over(id_window)
        count_flags = {
            "department": F.lit(True),
            "location": row_num == F.rank().over(id_window),
            "all": row_num == 1,
        }
        counts = [
            F.count_if(F.col(level) & F.isnotnull(id_column)).alias(f"{prefix}_{level}")
            for level in levels
        ]
        return (
            items.groupBy(*base_keys, *org_keys, id_column)
            .agg(F.sum("amount").alias("amount"))
            .withColumns(count_flags)
            .groupBy(*base_keys, *org_keys)
            .agg(F.sum("amount").alias("amount"), *counts)
        )

    def select_by_level(level_expr: Callable[[str], Column]) -> Column:
        subtotal = F.when(F.grouping("location_id") == 1, level_expr("all")).otherwise(
            level_expr("location")
        )
        return F.when(F.grouping("department_id") == 1, subtotal).otherwise(
            level_expr("department")
        )

    transaction_counts = aggregate_by_department("transactions", "transaction_id").drop(
        "amount"
    )
    return (
        null_safe_join(
            aggregate_by_department("providers", "billing_provider_id"),
            transaction_counts,
            levels["department"],
        )
        .groupingSets(list(levels.values()), *base_keys, *org_keys)
        .agg(
            select_by_level(F.lit).alias("rollup_level"),
            total("amount").alias("amount"),
            select_by_level(lambda level: F.sum(f"transactions_{level}")).alias(
                "transactions"
            ),
            select_by_level(lambda level: F.sum(f"providers_{level}")).alias(
                "providers"
            ),
        )
        .select(
            *base_keys, "rollup_level", *org_keys, "amount", "transactions", "providers"
        )
    )


def days_outstanding(ar_history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute days in AR: each department's month-end balance divided by its trailing 90-day average daily charges.

    This measures how many days of billing are still unpaid, which makes departments of any size comparable. Only
    active professional charges are included, by posting date. The ratio is null unless their sum is positive.
    """
    window_days = 90
    keys = ["month_end", "department_id"]
    balances = (
        get_month_end_items(ar_history)
        .groupBy(*keys)
        .agg(total("amount").alias("ar_amount"))
    )
    candidate_month_ends = F.array(
        *[month_end("post_date", offset) for offset in range(window_days // 28 + 1)]
    )
    charges = (
        get_professional_charges(transactions)
        .groupBy("department_id", "post_date")
        .agg(total("amount").alias("amount"))
        .withColumn("month_end", F.explode(candidate_month_ends))
        .filter(days_between("post_date", "month_end") < window_days)
        .groupBy(*keys)
        .agg(total("amount").alias("charged"))
    )
    return null_safe_join(balances, charges, keys, "left").select(
        *keys,
        "ar_amount",
        zero_if_null("charged").cast(TOTAL_TYPE).alias("charges_90_days"),
        safe_divide(F.col("ar_amount") * window_days, "charged").alias("days_in_ar"),
    )


def credit_balances(ar_history: DataFrame) -> DataFrame:
    """Build the refund worklist: charges in credit in the latest snapshot, with the start of their current streak.

    The aging metric excludes credits. A charge is in credit in a snapshot if its rows net to a negative amount.
    Any snapshot in which it is not in credit, or is missing, ends the streak.
    """
    latest_credits = snapshot(
        get_all_items(filter_latest_day(ar_history, "ar_history_date"))
        .groupBy("transaction_id", "snapshot_date")
        .agg(
            F.min("payer_id").alias("payer_id"), total("amount").alias("credit_amount")
        )
        .filter(F.col("credit_amount") < 0)
    )
    # Gaps and islands: the current streak holds while a charge's n-th latest credit is on the n-th latest snapshot date.
    credit_rank = F.row_number().over(
        Window.partitionBy("transaction_id").orderBy(F.desc("snapshot_date"))
    )
    snapshot_rank = F.array_position(
        F.reverse(collect_distinct_days(ar_history, "ar_history_date")),
        F.col("snapshot_date"),
    )
    credit_ids = broadcast_if_few_rows(
        latest_credits.select("transaction_id"), latest_credits.count()
    )
    streaks = (
        get_all_items(ar_history)
        .join(credit_ids, "transaction_id", "left_semi")
        .groupBy("transaction_id", "snapshot_date")
        .agg(F.sum("amount").alias("net"))
        .filter(F.col("net") < 0)
        .withColumns({"credits_back": credit_rank, "snapshots_back": snapshot_rank})
        .filter(F.col("credits_back") == F.col("snapshots_back"))
        .groupBy("transaction_id")
        .agg(
            F.min("snapshot_date").alias("credit_since"),
            F.count("*").alias("snapshots_in_credit"),
        )
    )
    worklist = latest_credits.join(streaks, "transaction_id")
    return worklist.withColumn(
        "days_in_credit", days_between("credit_since", "snapshot_date")
    )


def top_aged_providers(ar_history: DataFrame, per_payer: int = 10) -> DataFrame:
    """Return the top providers per payer by overdue receivables in the latest snapshot.

    Ties are broken by provider id. ``payer_share`` is relative to the payer's overdue total across all
    non-null providers, not only those returned.
    """
    provider_totals = (
        get_latest_open_items(ar_history)
        .filter(
            (F.col("age") > OVERDUE_AFTER_DAYS)
            & F.col("billing_provider_id").isNotNull()
        )
        .groupBy("payer_id", F.col("billing_provider_id").alias("provider_id"))
        .agg(
            total("amount").alias("aged_amount"),
            F.count_distinct("transaction_id").alias("transactions"),
        )
    )
    payer_totals = provider_totals.groupBy("payer_id").agg(
        F.sum("aged_amount").alias("payer_amount")
    )
    top_providers = top_k(
        provider_totals,
        ["payer_id"],
        [F.desc("aged_amount"), "provider_id"],
        per_payer,
        "provider_rank",
    )
    return null_safe_join(top_providers, payer_totals, ["payer_id"]).select(
        "payer_id",
        "provider_rank",
        "provider_id",
        "aged_amount",
        "transactions",
        safe_divide("aged_amount", "payer_amount").alias("payer_share"),
    )
