"""Time interval operators that use a sweep line over endpoints to avoid self-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.functions.columns import zero_if_null
from opsmetrics.functions.dates import day_start, hour_index, is_midnight, to_day
from opsmetrics.operators.ordered import PRECEDING_ROWS, CUMULATIVE_ROWS
from opsmetrics.operators.running import fill_missing_days


def compute_concurrency_deltas(
    df: DataFrame, keys: Sequence[str], start: Column, stop: Column
) -> DataFrame:
    """Compute the net ``change`` in the number of open intervals for each group and time ``at``.

    Intervals are half-open, ``[start, stop)``. A null ``stop`` means the interval never closes.
    """
    endpoints = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(stop.alias("at"), F.lit(-1).alias("change")),
    )
    events = df.select(*keys, F.inline(endpoints)).filter(F.col("at").isNotNull())
    return events.groupBy(*keys, "at").agg(F.sum("change").alias("change"))


def compute_peak_concurrency(
    deltas: DataFrame, keys: Sequence[str], days: DataFrame
) -> DataFrame:
    """Compute each group's opening and peak concurrency for every ``calendar_date`` in ``days``.

    ``deltas`` is the output of ``compute_concurrency_deltas``. Returns ``opening_count`` at the start of the
    day, ``peak_count``, and ``peak_at``, the earliest time the peak is reached. The running sum is computed
    within each hour and then across hourly totals, so a skewed group's deltas are never sorted in one task.
    """
    net_change = F.col("net")
    increase = F.col("rise")
    concurrency = F.col("level")

    def concurrency_before(period: str) -> Column:
        return zero_if_null(
            F.sum(net_change).over(
                Window.partitionBy(*keys).orderBy(period).rowsBetween(*PRECEDING_ROWS)
            )
        )

    def earliest_peak_time(metric: Column) -> Column:
        return F.min_by("at", F.struct(-metric, "at")).alias("at")

    hourly_stats = (
        deltas.withColumn("hour", hour_index("at"))
        .withColumn(
            "rise",
            F.sum("change").over(Window.partitionBy(*keys, "hour").orderBy("at")),
        )
        .groupBy(*keys, "hour")
        .agg(
            F.sum("change").alias("net"),
            F.sum(F.when(is_midnight("at"), F.col("change"))).alias("at_midnight"),
            F.max(increase).alias("rise"),
            earliest_peak_time(increase),
        )
    )
    daily_stats = (
        hourly_stats.withColumn("level", concurrency_before("hour") + increase)
        .groupBy(*keys, to_day("at").alias("calendar_date"))
        .agg(
            F.sum(net_change).alias("net"),
            F.sum("at_midnight").alias("at_midnight"),
            F.max(concurrency).alias("level"),
            earliest_peak_time(concurrency),
        )
    )
    opening_count = F.col("opening_count")
    return (
        fill_missing_days(daily_stats, keys, days)
        .withColumn(
            "opening_count",
            concurrency_before("calendar_date") + zero_if_null("at_midnight"),
        )
        .filter("is_shown")
        .select(
            *keys,
            "calendar_date",
            opening_count,
            F.greatest(opening_count, concurrency).alias("peak_count"),
            F.when(concurrency > opening_count, F.col("at"))
            .otherwise(day_start("calendar_date"))
            .alias("peak_at"),
        )
    )


def flatten_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Flatten each group's intervals into disjoint segments with ``first_date``, ``last_date`` and ``depth``.

    ``depth`` is the number of intervals covering the segment. Both bounds are inclusive, and intervals
    with null or reversed bounds are ignored. A group has at most one segment per distinct date,
    regardless of how many intervals it has.
    """
    valid_intervals = df.filter(F.col(start_col) <= F.col(end_col))
    date_window = Window.partitionBy(*keys).orderBy("at")
    segments = compute_concurrency_deltas(
        valid_intervals, keys, F.col(start_col), F.date_add(end_col, 1)
    ).select(
        *keys,
        F.col("at").alias("first_date"),
        F.date_sub(F.lead("at").over(date_window), 1).alias("last_date"),
        F.sum("change").over(date_window.rowsBetween(*CUMULATIVE_ROWS)).alias("depth"),
    )
    return segments.filter(F.col("depth") > 0)


def find_overlapping_days(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Find the maximal date ranges covered by two or more of a group's intervals.

    Returns ``first_date``, ``last_date``, ``days`` and ``depth``, the most intervals on any day in the range.
    """
    date_window = Window.partitionBy(*keys).orderBy("first_date")
    follows_gap = F.datediff("first_date", F.lag("last_date").over(date_window)) > 1
    return (
        flatten_intervals(df, keys, start_col, end_col)
        .filter(F.col("depth") >= 2)
        .withColumn("follows_gap", follows_gap)
        .withColumn(
            "run",
            F.count_if("follows_gap").over(date_window.rowsBetween(*CUMULATIVE_ROWS)),
        )
        .groupBy(*keys, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max("depth").alias("depth"),
        )
        .select(
            *keys,
            "first_date",
            "last_date",
            (F.datediff("last_date", "first_date") + 1).alias("days"),
            "depth",
        )
    )


def find_consecutive_days(
    df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Find each group's runs of consecutive days (gaps and islands): ``first_date``, ``last_date``, ``days``.

    Rows are deduplicated first, so each window partition holds one row per distinct date.
    """
    day_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.select(*keys, date_col)
        .distinct()
        .withColumn("run", F.date_sub(date_col, day_rank))
        .groupBy(*keys, "run")
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.count("*").cast("int").alias("days"),
        )
        .drop("run")
    )
