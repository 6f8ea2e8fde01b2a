"""Reports on denial rates, reasons, aging and financial exposure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.functions.aging import OVERDUE_AFTER_DAYS, bucketize
from opsmetrics.functions.amounts import safe_divide, total, sum_or_zero
from opsmetrics.functions.columns import is_true
from opsmetrics.functions.dates import (
    days_between,
    is_month_end,
    month_end,
    month_start,
)
from opsmetrics.functions.text import ci_in
from opsmetrics.operators.aggregates import collect_distinct_days, latest_day
from opsmetrics.operators.joins import null_safe_join
from opsmetrics.operators.ordered import (
    ALL_ROWS,
    CUMULATIVE_ROWS,
    Timeline,
    top_k,
    with_history,
)
from opsmetrics.plans.charges import get_professional_charges
from opsmetrics.plans.denials.fact import with_reason
from opsmetrics.plans.receivables.snapshots import get_open_items


def flag_denied_charges(transactions: DataFrame, denials: DataFrame) -> DataFrame:
    """Return professional charges with ``was_denied``, which is true if the charge has at least one denial."""
    denied_ids = denials.select(
        F.col("charge_transaction_id").alias("transaction_id"),
        F.lit(True).alias("was_denied"),
    )
    flagged = get_professional_charges(transactions).join(
        denied_ids.distinct(), "transaction_id", "left"
    )
    return flagged.withColumn("was_denied", is_true(F.col("was_denied")))


def rate_by_payer(transactions: DataFrame, denials: DataFrame) -> DataFrame:
    """Compute the denial rate of professional charges, by count and by amount, per posting month and payer.

    Month, payer and amount come from the charge, regardless of the dates or outcomes of its denials.
    """
    return (
        flag_denied_charges(transactions, denials)
        .groupBy(month_start("post_date").alias("post_month"), "payer_id")
        .agg(
            F.count("*").alias("charges"),
            F.count_if("was_denied").alias("denied_charges"),
            sum_or_zero("amount").alias("charge_amount"),
            sum_or_zero("amount", where=F.col("was_denied")).alias(
                "denied_charge_amount"
            ),
        )
        .withColumn("denial_rate", safe_divide("denied_charges", "charges"))
        .withColumn("amount_rate", safe_divide("denied_charge_amount", "charge_amount"))
    )


def reason_pareto(
    denials: DataFrame, lookups: DataFrame, threshold_percent: int = 80
) -> DataFrame:
    """Rank each payer's denial reasons by denied amount, and flag those needed to reach the Pareto threshold.

    ``is_vital`` is true if higher-ranked reasons total less than ``threshold_percent`` of the payer's positive
    denied amounts. Reason ids that share a code are merged, and those without a code are grouped as ``unknown``.
    """
    reason_totals = (
        with_reason(denials.filter(F.col("denied_amount") > 0), lookups)
        .groupBy(
            "payer_id", F.coalesce("reason_code", F.lit("unknown")).alias("reason_code")
        )
        .agg(
            F.count("*").alias("denials"), total("denied_amount").alias("denied_amount")
        )
    )
    # Each payer's window partition has at most one row per reason code in the lookups.
    rank_window = Window.partitionBy("payer_id").orderBy(
        F.desc("denied_amount"), "reason_code"
    )
    running_total = F.sum("denied_amount").over(
        rank_window.rowsBetween(*CUMULATIVE_ROWS)
    )
    payer_total = F.sum("denied_amount").over(rank_window.rowsBetween(*ALL_ROWS))
    return reason_totals.withColumns(
        {
            "reason_rank": F.row_number().over(rank_window),
            "cumulative_share": safe_divide(running_total, payer_total),
            "is_vital": (running_total - F.col("denied_amount")) * 100
            < payer_total * threshold_percent,
        }
    )


def recovery_summary(denials: DataFrame) -> DataFrame:
    """Summarize recoveries, write-offs and median days to close for completed denials, per quarter and category.

    A denial is completed if it has a completion date, regardless of status. Categories are lowercased.
    """
    group_cols = ["completion_quarter", "category"]
    amount_cols = ["denied_amount", "recovery_amount", "adjustment_amount"]
    # Compute the exact median from a histogram of days to close, to avoid collecting each group's rows.
    histogram = (
        denials.filter(F.col("denial_complete_date").isNotNull())
        .withColumn("completion_quarter", F.trunc("denial_complete_date", "quarter"))
        .withColumn("category", F.lower("denial_category"))
        .groupBy(*group_cols, "days_to_close")
        .agg(
            F.count("*").alias("closed"),
            F.count_if(F.col("recovery_amount") > 0).alias("recovered"),
            *[total(name).alias(name) for name in amount_cols],
        )
    )
    return histogram.groupBy(*group_cols).agg(
        F.sum("closed").alias("denials"),
        F.sum("recovered").alias("recovered_denials"),
        *[sum_or_zero(name).alias(name) for name in amount_cols],
        safe_divide(sum_or_zero("recovery_amount"), total("denied_amount")).alias(
            "recovery_rate"
        ),
        F.percentile("days_to_close", 0.5, F.col("closed")).alias(
            "median_days_to_close"
        ),
    )


def backlog_aging(denials: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate the denials open at each month end up to the latest post date, per payer and age bucket.

    The source stores only the current status, so the backlog is reconstructed from dates: a denial is open from
    its post date (inclusive) to its completion date (exclusive). Age is measured from the post date.
    """
    month_ends = collect_distinct_days(
        calendar.filter(is_month_end("calendar_date")), "calendar_date"
    )
    post_date = F.col("denial_post_date")
    close_month_end = F.col("gone_by")
    open_month_ends = F.filter(
        "month_ends",
        lambda day: (day >= post_date)
        & (close_month_end.isNull() | (day < close_month_end)),
    )
    # Pre-aggregate denials with the same post date and completion month before exploding by month end.
    return (
        denials.groupBy(
            "payer_id",
            "denial_post_date",
            month_end("denial_complete_date").alias("gone_by"),
        )
        .agg(F.count("*").alias("denials"), total("denied_amount").alias("amount"))
        .withColumn("month_ends", month_ends)
        .withColumn("month_end", F.explode(open_month_ends))
        .filter(F.col("month_end") <= latest_day(denials, "denial_post_date"))
        .withColumn("age", days_between(post_date, "month_end"))
        .groupBy("month_end", "payer_id", bucketize("age").alias("age_bucket"))
        .agg(
            F.sum("denials").alias("open_denials"),
            sum_or_zero("amount").alias("open_amount"),
            F.max("age").alias("oldest_age"),
        )
    )


def sequence_repeat_denials(denials: DataFrame) -> DataFrame:
    """Sequence each charge's denials by post date, and compare each with the previous one.

    ``same_reason`` flags a resubmission denied for the same reason as the previous attempt. ``flag_agrees`` is true
    if the source's first-denial flag matches the computed order. Null post dates sort last.
    """
    charge_key = "charge_transaction_id"
    denial_cols = ["bdc_id", "denial_post_date", "reason_code_id"]
    charge_denials = denials.filter(F.col(charge_key).isNotNull()).select(
        charge_key, *denial_cols, "first_denial_flag"
    )
    timeline = Timeline(
        charge_denials, [charge_key], [F.asc_nulls_last("denial_post_date"), "bdc_id"]
    )
    sequenced = with_history(charge_denials, timeline, F.struct(*denial_cols))
    is_first = F.col("position") == 1
    flag_agrees = F.when(is_first, ci_in("first_denial_flag", "Y")).otherwise(
        ci_in("first_denial_flag", "N")
    )
    return sequenced.select(
        "bdc_id",
        "charge_transaction_id",
        F.col("position").cast("int").alias("attempt"),
        F.col("group_size").alias("attempts"),
        F.col("previous.bdc_id").alias("previous_bdc_id"),
        days_between("previous.denial_post_date", "denial_post_date").alias(
            "days_since_previous"
        ),
        is_true(F.col("reason_code_id") == F.col("previous.reason_code_id")).alias(
            "same_reason"
        ),
        is_true(flag_agrees).alias("flag_agrees"),
    )


def receivables_exposure(ar_history: DataFrame, denials: DataFrame) -> DataFrame:
    """Aggregate receivables by snapshot, payer and denial state (open, closed or none) as of the snapshot date.

    This shows how much of the aged balance is pending appeal. Only denials posted on or before the snapshot date
    count, and an open denial takes precedence over any closed ones.
    """
    # Each post date starts a validity interval for its charge that runs until the next post date. Intervals do not
    # overlap, so the range join matches at most one per open item, even if the charge has multiple denials.
    charge_window = Window.partitionBy("charge_transaction_id").orderBy("posted")
    cumulative_window = charge_window.rowsBetween(*CUMULATIVE_ROWS)
    complete_date = F.col("denial_complete_date")
    intervals = (
        denials.filter(F.col("denial_post_date").isNotNull())
        .groupBy("charge_transaction_id", F.col("denial_post_date").alias("posted"))
        .agg(
            F.max(complete_date).alias("closed"),
            F.bool_or(complete_date.isNull()).alias("pending"),
        )
        .select(
            "charge_transaction_id",
            "posted",
            F.coalesce(
                F.date_sub(F.lead("posted").over(charge_window), 1), F.lit(date.max)
            ).alias("until"),
            F.max("closed").over(cumulative_window).alias("last_closed"),
            F.max("pending").over(cumulative_window).alias("any_pending"),
        )
    )
    balances = (
        get_open_items(ar_history)
        .groupBy("transaction_id", "snapshot_date", "payer_id")
        .agg(
            total("amount").alias("amount"),
            total(F.when(F.col("age") > OVERDUE_AFTER_DAYS, F.col("amount"))).alias(
                "overdue"
            ),
        )
    )
    in_interval = F.col("snapshot_date").between(F.col("posted"), F.col("until"))
    denial_state = (
        F.when(F.col("posted").isNull(), "none")
        .when(
            F.col("any_pending") | (F.col("last_closed") > F.col("snapshot_date")),
            "open",
        )
        .otherwise("closed")
    )
    return (
        balances.join(
            intervals,
            (F.col("transaction_id") == F.col("charge_transaction_id")) & in_interval,
            "left",
        )
        .groupBy("snapshot_date", "payer_id", denial_state.alias("denial_state"))
        .agg(
            total("amount").alias("amount"),
            sum_or_zero("overdue").alias("amount_over_90"),
            F.count("*").alias("transactions"),
        )
    )


def sample_denials_for_audit(
    denials: DataFrame, samples_per_payer: int = 25, seed: int = 0
) -> DataFrame:
    """Return a random sample of denials stratified by payer, with weights that scale it to the population.

    Sampling depends only on the ids and the seed, so reruns and task retries select the same denials.
    """
    stratum_sizes = denials.groupBy("payer_id").agg(F.count("*").alias("stratum_size"))
    sampled = top_k(
        denials,
        ["payer_id"],
        [F.xxhash64(F.lit(seed), "bdc_id"), "bdc_id"],
        samples_per_payer,
        "draw",
    )
    return null_safe_join(sampled, stratum_sizes, ["payer_id"]).select(
        "bdc_id",
        "payer_id",
        "denied_amount",
        "stratum_size",
        safe_divide(
            "stratum_size", F.least("stratum_size", F.lit(samples_per_payer))
        ).alias("sample_weight"),
    )
