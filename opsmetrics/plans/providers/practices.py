"""Attribute charges to practices by department, falling back to the provider's practice as of the post date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.columns import zero_if_null
from opsmetrics.operators.intervals import flatten_intervals, find_overlapping_days
from opsmetrics.operators.joins import effective_date_join, lookup_join
from opsmetrics.plans.dimensions import get_dimension
from opsmetrics.plans.providers.mappings import (
    PARENT,
    PROVIDER,
    join_as_of_post_date,
    get_provider_parents,
)
from opsmetrics.sources.readers import Tables


def with_practice_shares(
    charges: DataFrame, tables: Tables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Add ``practice_id`` and ``copies``, the charge's join fan-out through the mappings for that practice.

    Each billing provider link counts once per parent span that covers ``post_date``, or once if no span
    matches. A charge without links counts once. A charge that matches spans in several practices gets one row
    per practice. ``claimed_practice`` is the department's practice, falling back to the span's.
    ``practice_id`` is the same value if it exists in the practice dimension, and null otherwise.
    """
    practice_dim = get_dimension(
        tables["lookups"],
        "practice",
        "id",
        claimed_practice="practice_id",
        practice_id="practice_id",
    )
    shares = _with_copies(charges, tables, site, split_by=["span_practice"])
    attributed = shares.withColumn(
        "claimed_practice", F.coalesce("department_practice", "span_practice")
    )
    validated = lookup_join(
        attributed, practice_dim.drop("id").distinct(), "claimed_practice"
    )
    return validated.select(
        *charges.columns, "claimed_practice", "practice_id", "copies"
    )


def with_total_copies(
    charges: DataFrame, tables: Tables, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Add ``copies`` as in ``with_practice_shares``, but summed across practices so that no row is duplicated."""
    return _with_copies(charges, tables, site, split_by=[]).select(
        *charges.columns, "copies"
    )


def _with_copies(
    charges: DataFrame, tables: Tables, site: SiteConfig, split_by: Sequence[str]
) -> DataFrame:
    # Multi-practice providers match only the spans of the department's practice or, if the
    # department has no practice, the spans recorded under their own provider id.
    multi_practice_ids = list(site.multi_practice_providers)
    is_multi_practice = F.col(PROVIDER).isin(multi_practice_ids)
    practice = F.col("department_practice")
    match_constraints = {
        "required_practice": F.when(is_multi_practice, practice),
        "required_provider": F.when(
            is_multi_practice & practice.isNull(), F.col(PROVIDER)
        ),
    }
    join_condition = (
        F.isnull("required_practice")
        | (F.col("required_practice") == F.col("span_practice"))
    ) & (
        F.isnull("required_provider")
        | (F.col("required_provider") == F.col("span_provider"))
    )

    departments = _get_department_practices(tables["lookups"])
    possible_practices = F.array_append(
        departments.agg(F.collect_set(practice)).scalar(), F.lit(None).cast("long")
    )
    parents = (
        get_provider_parents(tables["provider_links"])
        .withColumn(
            "department_practice",
            F.explode_outer(F.when(is_multi_practice, possible_practices)),
        )
        .withColumns(match_constraints)
        .drop("department_practice")
    )

    spans = tables["practice_providers"]
    span_provider = F.when(
        F.col("provider_id").isin(multi_practice_ids), F.col("provider_id")
    )
    keyed_spans = spans.withColumns(
        {"span_practice": F.col("practice_id"), "span_provider": span_provider}
    )
    intervals = flatten_intervals(
        keyed_spans,
        [PARENT, "span_practice", "span_provider"],
        "effective_date",
        "end_date",
    )

    def count_spans(lookup_keys: DataFrame) -> DataFrame:
        matches = effective_date_join(
            lookup_keys,
            intervals,
            PARENT,
            "post_date",
            ("first_date", "last_date"),
            also=join_condition,
        )
        return matches.groupBy(*lookup_keys.columns, *split_by).agg(
            F.sum(F.coalesce("depth", F.lit(1))).alias("spans")
        )

    def count_copies(span_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        return span_counts.groupBy(*keys, *split_by).agg(
            F.sum(F.col("links") * F.col("spans")).alias("copies")
        )

    keyed_charges = lookup_join(charges, departments, "department_id").withColumns(
        match_constraints
    )
    joined = join_as_of_post_date(
        keyed_charges,
        parents,
        spans,
        count_spans,
        count_copies,
        list(match_constraints),
    )
    return joined.withColumn("copies", F.coalesce("copies", F.lit(1)))


def assign_practices(tables: Tables) -> DataFrame:
    """Return exactly one practice assignment per billing transaction, so that totals by practice are additive."""
    assigned = with_assigned_practice(tables)
    return assigned.select(
        "transaction_id", "practice_id", "basis", "candidate_practices", "amount"
    )


def with_assigned_practice(tables: Tables) -> DataFrame:
    """Return the billing transactions with a single ``practice_id`` each and the ``basis`` of the assignment.

    The department's practice takes precedence. Otherwise, the provider's latest-starting span that covers
    ``post_date`` is used, with ties broken by the smallest practice id. ``candidate_practices`` is the
    number of distinct practices among the covering spans.
    """
    spans = tables["practice_providers"].filter(F.col("practice_id").isNotNull())
    # Keep only the longest span per parent, practice and start date, since it covers all the shorter ones.
    longest_spans = spans.groupBy(PARENT, "practice_id", "effective_date").agg(
        F.max("end_date").alias("end_date")
    )

    def find_candidates(lookup_keys: DataFrame) -> DataFrame:
        matches = effective_date_join(
            lookup_keys,
            longest_spans,
            PARENT,
            "post_date",
            ("effective_date", "end_date"),
        )
        return matches.groupBy(*lookup_keys.columns, "practice_id").agg(
            F.max("effective_date").alias("began")
        )

    def select_latest_practice(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        sort_key = F.when(
            F.col("began").isNotNull(), F.struct(-F.unix_date("began"), "practice_id")
        )
        return candidates.groupBy(*keys).agg(
            F.min(sort_key)["practice_id"].alias("provider_practice"),
            F.count_distinct("practice_id").alias("candidate_practices"),
        )

    parents = get_provider_parents(tables["provider_links"])
    transactions = join_as_of_post_date(
        tables["billing_transactions"],
        parents,
        spans,
        find_candidates,
        select_latest_practice,
    )
    basis = (
        F.when(F.col("department_practice").isNotNull(), "department")
        .when(F.col("provider_practice").isNotNull(), "provider")
        .otherwise("none")
    )
    return lookup_join(
        transactions, _get_department_practices(tables["lookups"]), "department_id"
    ).select(
        *tables["billing_transactions"].columns,
        F.coalesce("department_practice", "provider_practice").alias("practice_id"),
        basis.alias("basis"),
        zero_if_null("candidate_practices").alias("candidate_practices"),
    )


def find_span_overlaps(practice_providers: DataFrame) -> DataFrame:
    """Find the date ranges in which a parent provider has overlapping spans, which duplicate its charges."""
    spans = practice_providers.filter(F.col(PARENT).isNotNull())
    return find_overlapping_days(
        spans, [PARENT], "effective_date", "end_date"
    ).withColumnsRenamed(
        {
            "first_date": "overlap_start",
            "last_date": "overlap_end",
            "days": "overlap_days",
            "depth": "max_spans",
        }
    )


def _get_department_practices(lookups: DataFrame) -> DataFrame:
    return get_dimension(
        lookups, "department", "department_id", department_practice="practice_id"
    )
