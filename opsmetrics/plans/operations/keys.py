"""Audit of the source table keys that jobs assume are non-null and unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.columns import zero_if_null, row_hash
from opsmetrics.operators.rows import union_all
from opsmetrics.sources.readers import Tables
from opsmetrics.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS

# Feeds with at-least-once delivery, where exact duplicate rows are allowed.
AT_LEAST_ONCE_TABLES = ("adt_events",)


def audit_source_keys(tables: Tables) -> DataFrame:
    """Count null-key rows, duplicate keys and keys with conflicting rows in each keyed source table.

    If ``is_sound`` is false, joins to the table can fan out and inflate amounts or double-count events.
    """
    return union_all(*[_audit_table_keys(tables[name], name) for name in SOURCE_KEYS])


def _audit_table_keys(df: DataFrame, table: str) -> DataFrame:
    keys = SOURCE_KEYS[table]
    row_count = F.col("rows")
    has_key = F.least(F.lit(True), *map(F.isnotnull, keys))
    violation_col = (
        "conflicting_keys" if table in AT_LEAST_ONCE_TABLES else "repeated_keys"
    )
    return (
        df.select(*keys, row_hash(*SOURCE_SCHEMAS[table].names).alias("content"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            (F.min("content") != F.max("content")).alias("rows_differ"),
        )
        .agg(
            F.lit(table).alias("source_table"),
            zero_if_null(F.sum(row_count)).alias("row_count"),
            zero_if_null(F.sum(F.when(~has_key, row_count))).alias("keyless_rows"),
            F.count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            F.count_if(has_key & F.col("rows_differ")).alias("conflicting_keys"),
        )
        .withColumn(
            "is_sound", (F.col("keyless_rows") == 0) & (F.col(violation_col) == 0)
        )
    )
