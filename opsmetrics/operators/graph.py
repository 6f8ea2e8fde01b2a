"""Root resolution and connected components for graphs stored as edge tables.

Both take a number of iterations logarithmic in the longest path, and neither imposes a depth limit.
Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.operators.joins import null_safe_join
from opsmetrics.operators.rows import union_all
from opsmetrics.session import snapshot


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each node's root by following parent pointers.

    ``pointers`` has one row per ``node`` with its ``parent``, which is a different node. A node without a
    row is a root. The result adds ``root`` and ``depth``; both are null if the path leads to a cycle.

    Uses pointer jumping: each iteration extends every unresolved path by its current ancestor's path,
    doubling its length. Nodes resolve in order of depth, so once an iteration resolves none, all
    remaining paths must lead to cycles.
    """
    unresolved = pointers.select("node", "parent").withColumns(
        {
            "reached": F.col("parent"),
            "steps": F.lit(1).cast("long"),
            "at_root": F.lit(False),
        }
    )
    resolved: list[DataFrame] = []
    while True:
        ancestor_paths = union_all(unresolved, *resolved).select(
            F.col("node").alias("reached"),
            F.struct("reached", "steps", "at_root").alias("onward"),
        )
        extended_paths = snapshot(
            null_safe_join(unresolved, ancestor_paths, ["reached"], "left").select(
                "node",
                "parent",
                F.coalesce("onward.reached", "reached").alias("reached"),
                (F.col("steps") + F.coalesce("onward.steps", F.lit(0))).alias("steps"),
                F.coalesce("onward.at_root", F.lit(True)).alias("at_root"),
            )
        )
        any_resolved, all_resolved = extended_paths.agg(
            F.bool_or("at_root"), F.bool_and("at_root")
        ).first()
        if all_resolved or not any_resolved:
            break
        resolved.append(extended_paths.filter("at_root"))
        unresolved = extended_paths.filter(~F.col("at_root"))
    return union_all(extended_paths, *resolved).select(
        "node",
        "parent",
        F.when(F.col("at_root"), F.col("reached")).alias("root"),
        F.when(F.col("at_root"), F.col("steps")).alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``: the smallest node reachable over undirected edges ``a``-``b``.

    The smallest node of each component is omitted. Each iteration points every node at its smallest
    neighbour, contracts the resulting trees into their roots, and continues with the edges between trees.
    """
    mappings: list[DataFrame] = []
    remaining = _normalize_edges(edges)
    while not mappings or not remaining.isEmpty():
        pointers = remaining.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        mapping = resolve_roots(pointers).select(
            "node", F.col("root").alias("component")
        )
        mappings.append(mapping)
        remaining = _normalize_edges(
            _relabel_nodes(_relabel_nodes(remaining, "a", mapping), "b", mapping)
        )
    components = mappings.pop()
    while mappings:
        components = snapshot(
            union_all(
                _relabel_nodes(mappings.pop(), "component", components), components
            )
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order endpoints so that ``a < b``, and deduplicate the edges."""
    ordered = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return snapshot(ordered.distinct())


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_merged_into")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, F.coalesce("_merged_into", column))
        .drop("_merged_into")
    )
