"""Small dimension tables shared across subject areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.operators.joins import calendar_join, lookup_join


def get_dimension(lookups: DataFrame, kind: str, key: str, **columns: str) -> DataFrame:
    """Return the lookups of one kind, with the id aliased to ``key`` and each of ``columns`` aliased to its keyword."""
    aliased_cols = [F.col(column).alias(alias) for alias, column in columns.items()]
    return lookups.filter(F.col("kind") == kind).select(
        F.col("lookup_id").alias(key), *aliased_cols
    )


def get_practice_names(lookups: DataFrame) -> DataFrame:
    """Return one ``practice_name`` per ``practice_id``, keeping the first name in code point order for duplicates."""
    return (
        lookups.filter(F.col("kind") == "practice")
        .groupBy("practice_id")
        .agg(F.min("name").alias("practice_name"))
    )


def with_lookup_name(
    df: DataFrame, lookups: DataFrame, kind: str, key: str, output_col: str
) -> DataFrame:
    """Join the lookups of one kind on ``key`` and add their name as ``output_col``, or null if there is no match."""
    return lookup_join(
        df, get_dimension(lookups, kind, key, **{output_col: "name"}), key
    )


def with_care_names(accounts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``service_line`` (the registration type name) and ``level_of_care`` (the accommodation name)."""
    enriched = with_lookup_name(
        accounts, lookups, "registration_type", "registration_type_id", "service_line"
    )
    return with_lookup_name(
        enriched, lookups, "accommodation", "accommodation_id", "level_of_care"
    )


def with_pay_date(df: DataFrame, timestamp_col: str, calendar: DataFrame) -> DataFrame:
    """Add the ``pay_date`` for the date of ``timestamp_col``, dropping rows that have no pay date."""
    return calendar_join(
        df,
        timestamp_col,
        calendar.filter(F.col("pay_date").isNotNull()).select(
            "calendar_date", "pay_date"
        ),
    )
