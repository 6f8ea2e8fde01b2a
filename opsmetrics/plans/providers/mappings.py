"""Point-in-time lookup of provider mappings as of each charge's post date.

The lookup has two hops: ``provider_links`` maps the billing provider to parent ids, and
``practice_providers`` lists the date spans in which a parent belonged to each practice. Neither mapping
has unique keys and charges are skewed toward a few providers, so a direct join could fan out the
largest table many times over. Instead, the lookup results are computed separately and joined to the
charges once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.functions.columns import is_true
from opsmetrics.operators.joins import (
    null_safe_join,
    lookup_join,
    lookup_distinct_keys,
    salted_join,
    skew_aware_lookup,
)
from opsmetrics.operators.rows import union_all
from opsmetrics.session import snapshot

PROVIDER = "billing_provider_id"
PARENT = "parent_provider_id"

# Providers linked to more spans than this are treated as skewed: they have too many intervals to scan per charge.
MAX_SPANS_PER_PROVIDER = 128


def get_provider_parents(links: DataFrame) -> DataFrame:
    """Return each distinct billing provider and parent pair, with its row count as ``links``."""
    pairs = links.select(F.col("child_provider_id").alias(PROVIDER), PARENT).filter(
        F.col(PROVIDER).isNotNull()
    )
    return pairs.groupBy(PROVIDER, PARENT).agg(F.count("*").alias("links"))


def join_as_of_post_date(
    charges: DataFrame,
    parents: DataFrame,
    spans: DataFrame,
    lookup_parent: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame, Sequence[str]], DataFrame],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Left-join each charge to the lookup result for its billing provider as of its ``post_date``.

    A result changes only when one of the provider's spans starts or ends, so it is computed once per
    validity interval from the mappings alone. Only skewed providers are instead evaluated for each day
    on which they have charges. All results form one lookup table, which is joined to the charges once.

    Args:
        charges: rows with a billing provider, a ``post_date`` and the ``extra_keys``.
        parents: output of ``get_provider_parents``, with a row for every possible value of the ``extra_keys``.
        spans: the ``practice_providers`` table.
        lookup_parent: adds the parent-level result to rows with a parent, a ``post_date`` and the ``extra_keys``.
        combine: aggregates parent-level results to provider level, grouping by the given key columns.
        extra_keys: additional charge columns that the result depends on.
    """
    keys = [PROVIDER, *extra_keys]
    post_date = F.col("post_date")
    skewed = snapshot(_find_skewed_providers(parents, spans))
    intervals = _build_validity_intervals(
        lookup_join(parents, skewed, PROVIDER, "left_anti"), spans, keys
    )
    results = lookup_parent(null_safe_join(intervals, parents, keys)).withColumn(
        "own_day", F.lit(None).cast("date")
    )
    # This check only avoids planning an empty branch. It does not affect the results for non-skewed providers.
    if not skewed.isEmpty():
        charge_days = lookup_join(charges, skewed, PROVIDER, "left_semi").select(
            *keys, post_date, post_date.alias("own_day")
        )
        parent_days = salted_join(parents, charge_days.distinct(), keys)
        results = union_all(
            results,
            lookup_distinct_keys(
                parent_days, [PARENT, "post_date", *extra_keys], lookup_parent
            ),
        )
    lookup = snapshot(
        combine(results, [*intervals.columns, "own_day"]).withColumnRenamed(
            "post_date", "since"
        )
    )

    keyed_charges = lookup_join(charges, skewed, PROVIDER).withColumn(
        "own_day", F.when(F.col("is_crowded"), post_date)
    )
    in_interval = (F.isnull("since") | (post_date >= F.col("since"))) & ~is_true(
        post_date >= F.col("until")
    )
    joined = skew_aware_lookup(
        keyed_charges.drop("is_crowded"),
        lookup,
        PROVIDER,
        [*extra_keys, "own_day"],
        also=in_interval,
    )
    return joined.drop("own_day", "since", "until")


def _find_skewed_providers(parents: DataFrame, spans: DataFrame) -> DataFrame:
    span_counts = spans.filter(F.isnotnull(PARENT)).groupBy(PARENT).count()
    return (
        null_safe_join(parents, span_counts, [PARENT])
        .groupBy(PROVIDER, PARENT)
        .agg(F.max("count").alias("spans"))
        .groupBy(PROVIDER)
        .agg((F.sum("spans") > MAX_SPANS_PER_PROVIDER).alias("is_crowded"))
        .filter("is_crowded")
    )


def _build_validity_intervals(
    parents: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the intervals from ``post_date`` to ``until`` (exclusive) in which a provider's active spans are constant.

    The first has a null start and the last a null end. No span covers the first, so undated charges also use it.
    """
    boundary_dates = F.array(F.lit(None), "effective_date", F.date_add("end_date", 1))
    parent_starts = spans.select(
        PARENT, F.explode(boundary_dates).alias("post_date")
    ).distinct()
    provider_starts = parents.join(parent_starts, PARENT, "left").select(
        *keys, "post_date"
    )
    next_start = F.lead("post_date").over(
        Window.partitionBy(*keys).orderBy("post_date")
    )
    # Each provider has few rows here, so the distinct and the window can share a single shuffle by provider.
    return provider_starts.repartition(*keys).distinct().withColumn("until", next_start)
