"""Provider identity resolution. Links are followed transitively, whereas the loads follow only the first hop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.amounts import total, sum_or_zero
from opsmetrics.operators.aggregates import filter_latest_day
from opsmetrics.operators.graph import connected_components, resolve_roots
from opsmetrics.operators.joins import null_safe_join


def resolve_root_providers(links: DataFrame) -> DataFrame:
    """Resolve each provider's root and depth, or set ``reaches_loop`` if its parent chain contains a cycle.

    If a provider has multiple parents, the smallest id is used. Self-links are ignored.
    """
    parent_edges = (
        links.filter(F.col("child_provider_id") != F.col("parent_provider_id"))
        .groupBy(F.col("child_provider_id").alias("node"))
        .agg(F.min("parent_provider_id").alias("parent"))
    )
    is_root = F.col("parent").isNull()
    return (
        _get_distinct_providers(links)
        .join(resolve_roots(parent_edges), "node", "left")
        .select(
            F.col("node").alias("provider_id"),
            F.col("parent").alias("parent_provider_id"),
            F.when(is_root, F.col("node"))
            .otherwise(F.col("root"))
            .alias("root_provider_id"),
            F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
            (~is_root & F.col("root").isNull()).alias("reaches_loop"),
        )
    )


def build_identity_clusters(links: DataFrame, ar_history: DataFrame) -> DataFrame:
    """Group linked provider ids into clusters, with each cluster's size and latest open receivables.

    A cluster is a connected component of the undirected link graph, identified by its smallest provider id.
    """
    edges = links.select(
        F.col("child_provider_id").alias("a"), F.col("parent_provider_id").alias("b")
    )
    members = (
        _get_distinct_providers(links)
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("provider_id"),
            F.coalesce("component", "node").alias("cluster_id"),
        )
    )
    open_receivables = (
        filter_latest_day(ar_history, "ar_history_date")
        .filter(F.col("ar_amount_active") > 0)
        .groupBy(F.col("billing_provider_id").alias("provider_id"))
        .agg(total("ar_amount_active").alias("amount"))
    )
    clusters = (
        members.join(open_receivables, "provider_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            sum_or_zero("amount").alias("cluster_ar_amount"),
        )
    )
    return null_safe_join(members, clusters, ["cluster_id"])


def _get_distinct_providers(links: DataFrame) -> DataFrame:
    ids = links.select(
        F.explode(F.array("child_provider_id", "parent_provider_id")).alias("node")
    )
    return ids.filter(F.col("node").isNotNull()).distinct()
