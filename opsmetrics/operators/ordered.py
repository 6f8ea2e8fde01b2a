"""Ordered window operations for groups that may be too large for a single task.

A standard window sends each group to one task, so these operators use one only for small groups. In the
same lazy plan, rows from large groups are sorted and split into contiguous blocks. Blocks are processed
in parallel, and only their boundary rows are brought together to propagate results between blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from opsmetrics.functions.columns import ColumnOrName, zero_if_null
from opsmetrics.operators.joins import null_safe_join

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
CUMULATIVE_ROWS = (Window.unboundedPreceding, Window.currentRow)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)

# Groups with more rows than this are split into blocks.
MAX_GROUP_ROWS = 20_000
# Caps the broadcast list of large groups. Any others stay unsplit; each holds only a tiny share of the rows.
MAX_SPLIT_GROUPS = 100_000


@dataclass(frozen=True, eq=False)
class Timeline:
    """Partition keys and a total row ordering for window operations.

    Attributes:
        source: the table the rows are derived from. Its group sizes affect only how work is distributed,
            never the result.
        keys: the grouping columns.
        order: the sort order within a group; it must have no ties.
    """

    source: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    def window(self, *extra_keys: ColumnOrName) -> WindowSpec:
        """Return an ordered window partitioned by the group keys and ``extra_keys``."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


def with_next(df: DataFrame, timeline: Timeline, columns: Sequence[str]) -> DataFrame:
    """Add ``next``, a struct of the given columns from the next row in the group, or null for the last row."""
    next_row = F.lead(F.struct(*columns))
    block_window = timeline.window("_block")
    boundary_window = _cross_block_window(timeline, F.col("_is_edge"))
    unsplit_df, split_df = _split_large_groups(df, timeline)
    return unsplit_df.withColumn("next", next_row.over(timeline.window())).unionByName(
        split_df.withColumns(
            {
                "next": next_row.over(block_window),
                "_number": F.row_number().over(block_window),
            }
        )
        .withColumn("_is_edge", (F.col("_number") == 1) | F.col("next").isNull())
        .withColumn("next", F.coalesce("next", next_row.over(boundary_window)))
        .drop("_block", "_number", "_is_edge")
    )


def with_history(
    df: DataFrame, timeline: Timeline, value: Column | None = None
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, the ``group_size``, and ``previous``.

    ``previous`` is the last non-null ``value`` among the preceding rows in the group.
    """
    value = F.lit(value)

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "position": F.row_number().over(window).cast("long"),
            "group_size": F.count("*").over(window.rowsBetween(*ALL_ROWS)),
            "previous": F.last(value, ignorenulls=True).over(
                window.rowsBetween(*PRECEDING_ROWS)
            ),
        }

    # Compute cross-block aggregates on each block's last row, then propagate them to the rest of the block.
    is_last = F.col("_is_last")
    block_window = timeline.window("_block")
    boundary_window = _cross_block_window(timeline, is_last)
    preceding_blocks = boundary_window.rowsBetween(*PRECEDING_ROWS)
    cross_block_aggs = {
        "_rows_before": F.sum("position").over(preceding_blocks),
        "_value_before": F.last(F.coalesce(value, "previous"), ignorenulls=True).over(
            preceding_blocks
        ),
        "group_size": F.sum("position").over(boundary_window.rowsBetween(*ALL_ROWS)),
    }
    unsplit_df, split_df = _split_large_groups(df, timeline)
    return unsplit_df.withColumns(build_history_columns(timeline.window())).unionByName(
        split_df.withColumns(build_history_columns(block_window))
        .withColumn("_is_last", F.col("position") == F.col("group_size"))
        .withColumns(
            {name: F.when(is_last, column) for name, column in cross_block_aggs.items()}
        )
        .withColumns(
            {
                name: F.last(name).over(block_window.rowsBetween(*ALL_ROWS))
                for name in cross_block_aggs
            }
        )
        .withColumn("position", F.col("position") + zero_if_null("_rows_before"))
        .withColumn("previous", F.coalesce("previous", "_value_before"))
        .drop("_block", "_is_last", "_rows_before", "_value_before")
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark also applies the limit
    before the shuffle, so a skewed group receives at most ``k`` rows from each task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def _split_large_groups(
    df: DataFrame, timeline: Timeline
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of unsplit groups, and the rows of large groups with a ``_block`` ID added.

    The global sort range-partitions by key and order, spreading a large group across tasks. A block size of
    sqrt(group size) keeps both block size and count small. If there are no large groups, Spark prunes that branch.
    """
    keys = timeline.keys
    sizes = (
        timeline.source.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > MAX_GROUP_ROWS)
    )
    large_groups = F.broadcast(
        sizes.orderBy(F.desc("_rows"), *keys).limit(MAX_SPLIT_GROUPS)
    )
    block_id = F.floor(F.monotonically_increasing_id() / F.floor(F.sqrt("_rows")))
    # Spark pushes semi and anti joins down towards the scans, so neither branch processes the other's rows.
    unsplit_df, large_df = (
        null_safe_join(df, large_groups, keys, how)
        for how in ("left_anti", "left_semi")
    )
    sorted_df = null_safe_join(large_df, large_groups, keys).orderBy(
        *keys, *timeline.order
    )
    return unsplit_df, sorted_df.withColumn("_block", block_id).drop("_rows")


def _cross_block_window(timeline: Timeline, is_boundary: Column) -> WindowSpec:
    """Return a window that puts a group's boundary rows in one partition and partitions other rows by block."""
    return timeline.window(F.when(~is_boundary, F.col("_block")))
