"""Segmentation of billing providers by aging profile, used to prioritize collections."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.aging import AGE_BUCKETS
from opsmetrics.functions.amounts import safe_divide, total, sum_or_zero
from opsmetrics.plans.receivables.snapshots import get_latest_open_items
from opsmetrics.session import snapshot

SHARE_COLUMNS = {f"share_{bucket.suffix}": bucket for bucket in AGE_BUCKETS}


def build_aging_profiles(ar_history: DataFrame) -> DataFrame:
    """Return each provider's total and age bucket shares for receivables of known age in the latest snapshot."""
    shares = [
        safe_divide(
            sum_or_zero("amount", where=bucket.holds("age")), total("amount")
        ).alias(name)
        for name, bucket in SHARE_COLUMNS.items()
    ]
    return (
        get_latest_open_items(ar_history)
        .filter((F.col("age") >= 0) & F.col("billing_provider_id").isNotNull())
        .groupBy(F.col("billing_provider_id").alias("provider_id"))
        .agg(total("amount").alias("total_amount"), *shares)
    )


def cluster_aging_profiles(
    ar_history: DataFrame, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each aging profile a ``segment`` using k-means, with the youngest receivables in segment 0.

    Returns fewer segments than requested if there are too few distinct profiles.
    """
    profiles = snapshot(build_aging_profiles(ar_history))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    # Spark's block solver fails when it finds fewer than k distinct centroids.
    model = KMeans(k=segments, seed=seed, maxIter=100, solver="row").fit(features_df)
    mean_bucket = [
        sum(index * share for index, share in enumerate(centroid))
        for centroid in model.clusterCenters()
    ]
    clusters_by_age = sorted(range(len(mean_bucket)), key=mean_bucket.__getitem__)
    segment = F.array_position(F.lit(clusters_by_age), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
