"""Approximate aggregations over the receivables history. Only fixed-size sketches are shuffled, never raw rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.plans.receivables.snapshots import get_open_items
from opsmetrics.sources.schemas import AMOUNT

PERCENTILES = (50, 90, 99)
# Sketches are first merged in this many buckets, so that no single task has to merge one sketch per input split.
MERGE_BUCKETS = 256


def estimate_balance_percentiles(
    ar_history: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate amount and age percentiles of open items, per snapshot and payer.

    Each estimate is an actual value from the group, with a rank error of at most ``rank_error`` times the group size.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    # Sketch integer cents, since doubles would round large amounts. A KLL sketch of size k has rank error below 4 / k.
    cents_sketch = F.kll_sketch_agg_bigint(
        (F.col("amount") * 100).cast("long"), math.ceil(4 / rank_error)
    )

    def get_amount_percentile(index: int) -> Column:
        return (F.col("cents")[index].cast("decimal(18,0)") / 100).cast(AMOUNT)

    return (
        get_open_items(ar_history)
        .filter(F.col("age") >= 0)
        .groupBy("snapshot_date", "payer_id")
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_get_quantile_bigint(cents_sketch, F.lit(quantiles)).alias(
                "cents"
            ),
            F.percentile_approx("age", quantiles, math.ceil(1 / rank_error)).alias(
                "ages"
            ),
        )
        .withColumns(
            {
                f"amount_p{p}": get_amount_percentile(index)
                for index, p in enumerate(PERCENTILES)
            }
        )
        .withColumns(
            {f"age_p{p}": F.col("ages")[index] for index, p in enumerate(PERCENTILES)}
        )
        .drop("cents", "ages")
    )


def find_frequent_provider_payer_pairs(
    ar_history: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Find the provider-payer pairs that account for at least ``min_share`` of the rows where both ids are non-null.

    There are no false negatives. The count error is less than ``min_share / 5`` of the rows, so pairs
    slightly below the threshold may also be returned.
    """
    # A frequent-items sketch that tracks m items has a count error of less than 3 / m of the rows.
    max_error = min_share / 5
    max_items_tracked = F.lit(math.ceil(3 / max_error))
    max_results = F.lit(math.ceil(2 / min_share))
    provider = F.col("billing_provider_id")
    payer = F.col("current_payer_id")
    # The sketch takes strings. Prefixing the provider id's length keeps the key unambiguous, whatever the ids contain.
    pair_key = F.concat(F.length(provider).cast("string"), F.lit(":"), provider, payer)
    length_prefix = F.substring_index("item", ":", 1)
    concatenated_ids = F.substr("item", F.length(length_prefix) + 2)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("pair"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        ar_history.filter(provider.isNotNull() & payer.isNotNull())
        .select(
            pair_key.alias("pair"),
            (F.spark_partition_id() % MERGE_BUCKETS).alias("lane"),
        )
        .groupBy("lane")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("n"))
        # Group by a constant so that empty input yields no rows rather than an unusable sketch.
        .groupBy(F.lit(True).alias("has_rows"))
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("total_rows"))
        .select(
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
            ),
            "total_rows",
        )
        .filter(F.col("count") >= (min_share - max_error) * F.col("total_rows"))
        .select(
            F.left(concatenated_ids, length_prefix.cast("int")).alias("provider_id"),
            F.substr(concatenated_ids, length_prefix.cast("int") + 1).alias("payer_id"),
            F.col("count").alias("approx_rows"),
            "total_rows",
        )
    )
