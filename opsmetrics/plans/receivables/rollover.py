"""Month-over-month receivables roll rates, rollforward and runoff projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.functions.aging import AGE_BUCKETS, UNKNOWN_AGE, bucketize
from opsmetrics.functions.amounts import safe_divide, total, sum_or_zero
from opsmetrics.functions.columns import zero_if_null
from opsmetrics.functions.dates import is_month_end, month_end
from opsmetrics.operators.aggregates import collect_distinct_days
from opsmetrics.operators.rows import union_all
from opsmetrics.plans.receivables.snapshots import get_month_end_items
from opsmetrics.session import estimate_num_partitions

BUCKET_LABELS = [*(bucket.label for bucket in AGE_BUCKETS), UNKNOWN_AGE]
CLOSED = "closed"
# Number of hash slots in which rows are counted to detect skewed transaction IDs.
CHARGE_SLOTS = 4096


def roll_rates(ar_history: DataFrame) -> DataFrame:
    """Compute the share of each age bucket's month-end amount that is in each bucket, or closed, a month later.

    A balance is the sum of a charge's positive rows at a month end, bucketed by their maximum age. It is closed
    once no positive rows remain. Month ends without a snapshot at the following month end are excluded.
    """
    transitions = _bucket_transitions(ar_history, by=[]).filter(
        F.array_contains(_month_end_dates(ar_history), F.col("month_end"))
    )
    bucket_total = F.sum("opening").over(Window.partitionBy("month_end", "from_bucket"))
    return transitions.withColumn(
        "roll_rate", safe_divide("opening", bucket_total)
    ).select(
        month_end("month_end", -1).alias("month_end"),
        "from_bucket",
        "to_bucket",
        "balances",
        F.col("opening").alias("amount"),
        "roll_rate",
    )


def month_rollforward(ar_history: DataFrame) -> DataFrame:
    """Reconcile each payer's monthly opening balance to its closing balance.

    A balance that appears or disappears counts as moved if another payer holds the charge at the other month end;
    otherwise it is new or closed. Closing = opening + new + moved in + changed - moved out - closed.
    Only months with both an opening and a closing snapshot are included.
    """
    has_opening = F.col("opening").isNotNull()
    has_closing = F.col("closing").isNotNull()
    charge_window = Window.partitionBy("transaction_id", "month_end")
    existed = F.col("existed")
    remains = F.col("remains")
    payer_totals = (
        _monthly_balances(ar_history, by=["payer_id"])
        .withColumns(
            {
                "existed": F.max(has_opening).over(charge_window),
                "remains": F.max(has_closing).over(charge_window),
            }
        )
        .groupBy("month_end", "payer_id")
        .agg(
            sum_or_zero("opening").alias("opening_amount"),
            sum_or_zero("closing", where=~existed).alias("new_amount"),
            sum_or_zero("closing", where=existed & ~has_opening).alias(
                "moved_in_amount"
            ),
            sum_or_zero(F.col("closing") - F.col("opening")).alias("changed_amount"),
            sum_or_zero("opening", where=remains & ~has_closing).alias(
                "moved_out_amount"
            ),
            sum_or_zero("opening", where=~remains).alias("closed_amount"),
            sum_or_zero("closing").alias("closing_amount"),
        )
    )
    snapshot_dates = _month_end_dates(ar_history)
    return payer_totals.filter(
        F.array_contains(snapshot_dates, F.col("month_end"))
        & F.array_contains(snapshot_dates, month_end("month_end", -1))
    )


def runoff_projection(ar_history: DataFrame, months: int = 12) -> DataFrame:
    """Project each payer's latest month-end balances forward by month using its historical roll rates.

    Assumes no new charges. The history is aggregated into a 6x6 transition matrix per payer, which is
    then applied once per month within that payer's row.
    """
    snapshot_dates = _month_end_dates(ar_history)
    has_next_snapshot = F.col("was_followed")
    is_current = F.col("is_present")
    historical_amount = F.sum(F.when(has_next_snapshot, F.col("opening")))
    current_amount = F.sum(F.when(is_current, F.col("opening"))).cast("double")
    transition_rates = [
        zero_if_null(
            safe_divide(
                F.sum(F.when(F.col("to_bucket") == label, F.col("closing"))),
                historical_amount,
            )
        )
        for label in BUCKET_LABELS
    ]
    payer_matrices = (
        _bucket_transitions(ar_history, by=["payer_id"])
        .withColumn(
            "was_followed", F.array_contains(snapshot_dates, F.col("month_end"))
        )
        .withColumn(
            "is_present", F.array_max(snapshot_dates) == month_end("month_end", -1)
        )
        .groupBy("payer_id", "from_bucket")
        .agg(current_amount.alias("present"), F.array(*transition_rates).alias("carry"))
        .groupBy("payer_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("from_bucket", "present", "carry"))
            ).alias("buckets")
        )
        .filter(F.exists("buckets", lambda bucket: bucket["present"].isNotNull()))
    )
    labels = F.lit(BUCKET_LABELS)

    def project_next_month(amounts: Column) -> Column:
        def compute_inflow(_: Column, index: Column) -> Column:
            return F.aggregate(
                "buckets",
                F.lit(0.0),
                lambda acc, b: acc
                + zero_if_null(amounts[b["from_bucket"]]) * b["carry"][index],
            )

        return F.map_from_arrays(labels, F.transform(labels, compute_inflow))

    current_balances = F.map_from_arrays("buckets.from_bucket", "buckets.present")
    projections = F.aggregate(
        F.array_repeat(F.lit(0), months),
        F.array(current_balances),
        lambda acc, _: F.array_append(acc, project_next_month(F.element_at(acc, -1))),
    )
    return (
        payer_matrices.select(
            "payer_id", F.posexplode(projections).alias("months_ahead", "amounts")
        )
        .filter(F.col("months_ahead") > 0)
        .select(
            "payer_id",
            "months_ahead",
            F.explode("amounts").alias("age_bucket", "projected_amount"),
        )
    )


def _month_end_dates(ar_history: DataFrame) -> Column:
    """Return the distinct month-end snapshot dates as an array column."""
    return collect_distinct_days(
        ar_history.filter(is_month_end("ar_history_date")), "ar_history_date"
    )


def _partition_items_by_charge(ar_history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition month-end items by charge, keeping partition size bounded as the history grows.

    Most balances are a single row, so map-side aggregation would hold a whole input split in memory for no
    benefit. Only skewed hash slots, which exceed the average by over half a partition, are pre-aggregated.
    """
    keys = ["transaction_id", *by, "month_end"]
    items = get_month_end_items(ar_history).select(*keys, "amount", "age")
    slot = F.pmod(F.xxhash64("transaction_id"), CHARGE_SLOTS)
    slot_sizes = dict(items.groupBy(slot).count().collect())
    num_rows = sum(slot_sizes.values())
    num_partitions = estimate_num_partitions(ar_history.sparkSession, num_rows)
    if skewed_slots := [
        i
        for i, size in slot_sizes.items()
        if size > num_rows / CHARGE_SLOTS + num_rows / num_partitions / 2
    ]:
        skewed_groups = items.filter(slot.isin(skewed_slots)).groupBy(*keys)
        preaggregated = skewed_groups.agg(
            F.sum("amount").alias("amount"), F.max("age").alias("age")
        )
        items = union_all(items.filter(~slot.isin(skewed_slots)), preaggregated)
    return items.repartition(num_partitions, "transaction_id")


def _monthly_balances(ar_history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each charge's ``opening`` and ``closing`` amount and age per ``month_end``, or null where absent.

    Each item is exploded into a closing row for its month and an opening row for the next, which avoids a self-join.
    """
    month_entries = F.array(
        F.struct(F.col("month_end"), F.lit(False).alias("opens")),
        F.struct(
            month_end("month_end", 1).alias("month_end"), F.lit(True).alias("opens")
        ),
    )
    is_opening = F.col("opens")
    return (
        _partition_items_by_charge(ar_history, by)
        .select("transaction_id", *by, "amount", "age", F.inline(month_entries))
        .groupBy("transaction_id", *by, "month_end")
        .agg(
            total(F.when(is_opening, F.col("amount"))).alias("opening"),
            F.max(F.when(is_opening, F.col("age"))).alias("opening_age"),
            total(F.when(~is_opening, F.col("amount"))).alias("closing"),
            F.max(F.when(~is_opening, F.col("age"))).alias("closing_age"),
        )
    )


def _bucket_transitions(ar_history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate each month's opening balances by their opening and closing age buckets."""
    to_bucket = F.when(F.col("closing").isNull(), CLOSED).otherwise(
        bucketize("closing_age", otherwise=UNKNOWN_AGE)
    )
    from_bucket = bucketize("opening_age", otherwise=UNKNOWN_AGE)
    return (
        _monthly_balances(ar_history, by)
        .filter(F.col("opening").isNotNull())
        .groupBy(
            *by,
            "month_end",
            from_bucket.alias("from_bucket"),
            to_bucket.alias("to_bucket"),
        )
        .agg(
            F.count("*").alias("balances"),
            total("opening").alias("opening"),
            total("closing").alias("closing"),
        )
    )
