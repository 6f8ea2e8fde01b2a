"""Schema alignment, deletes, updates and unions. Columns are always resolved by name, never by position."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from opsmetrics.functions.columns import is_true


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with typed nulls.

    Raises ``ValueError`` for columns that are not in the schema, since these are usually typos.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if extra_cols := source_types.keys() - schema.names:
        raise ValueError(
            f"Columns that the target does not have: {', '.join(sorted(extra_cols))}"
        )

    def align_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return field.name
        return (
            (F.col(field.name) if field.name in source_types else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
        )

    return df.select(*map(align_column, schema))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Apply ``updates`` to rows where ``condition`` is true. All expressions are evaluated against the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def sorted_distinct(
    df: DataFrame, order_by: Sequence[str], unless: Column | None = None
) -> DataFrame:
    """Deduplicate rows and sort within partitions by ``order_by``. Rows where ``unless`` is true are always kept.

    Intended for data already partitioned by ``order_by``. It then needs no extra shuffle and, unlike
    ``distinct()``, no hash table. A downstream join or sorted write on those columns reuses the sort.
    """
    dedup_window = Window.partitionBy(
        *order_by, *(name for name in df.columns if name not in order_by)
    ).orderBy(*order_by)
    should_keep = F.row_number().over(dedup_window) == 1
    if unless is not None:
        should_keep |= unless
    return df.withColumn("_is_kept", should_keep).filter("_is_kept").drop("_is_kept")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all conditions that are true for the row, in the given order."""
    return F.concat(
        *[
            F.array_repeat(F.lit(name), is_true(cond).cast("int"))
            for name, cond in conditions.items()
        ]
    )
