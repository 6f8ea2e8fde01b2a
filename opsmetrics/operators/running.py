"""Running totals over a calendar dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmetrics.functions.amounts import TOTAL_TYPE, total
from opsmetrics.functions.dates import to_day
from opsmetrics.operators.aggregates import collect_distinct_days, latest_day
from opsmetrics.operators.joins import lookup_join
from opsmetrics.operators.ordered import CUMULATIVE_ROWS
from opsmetrics.operators.rows import union_all

CALENDAR_PERIODS = ("week", "month", "quarter", "year")
GRAINS = ("day", *CALENDAR_PERIODS, "pay_date", "all")


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_spine: DataFrame
) -> DataFrame:
    """Ensure each group has a row for every ``calendar_date`` in ``date_spine``, and flag those rows ``is_shown``.

    ``daily_df`` must have at most one row per group and ``calendar_date``. Rows outside the spine are kept,
    and added rows have null values. With no keys there is a single group, even if ``daily_df`` is empty.
    """
    value_cols = [
        name for name in daily_df.columns if name not in (*keys, "calendar_date")
    ]
    if keys:
        # Explode the date spine from each group's first row to avoid a second scan for the distinct groups.
        is_first = (
            F.row_number().over(Window.partitionBy(*keys).orderBy("calendar_date")) == 1
        )
        spine_with_null = F.array_prepend(
            collect_distinct_days(date_spine, "calendar_date"), F.lit(None).cast("date")
        )
        flagged = daily_df.withColumn("_is_first", is_first)
        with_spine = flagged.withColumn(
            "_days", F.when(F.col("_is_first"), spine_with_null)
        )
        expanded = with_spine.withColumn("_day", F.explode_outer("_days"))
    else:
        expanded = union_all(
            daily_df, date_spine.select(F.col("calendar_date").alias("_day"))
        )
    is_added = F.isnotnull("_day")
    return expanded.groupBy(
        *keys, F.coalesce("_day", "calendar_date").alias("calendar_date")
    ).agg(
        *[F.max(F.when(~is_added, F.col(name))).alias(name) for name in value_cols],
        F.bool_or(is_added).alias("is_shown"),
    )


def cumulative_total(
    fact: DataFrame,
    calendar: DataFrame,
    time_col: str,
    value_col: str,
    *,
    by: Sequence[str] = (),
    grains: Sequence[str] = ("day",),
    where: Column | None = None,
    visible: Column | None = None,
) -> DataFrame:
    """Compute the running total of ``value_col`` from the start of the calendar to the end of each period.

    Filters follow dashboard semantics:

    * ``where`` selects the fact rows to sum;
    * ``visible`` selects the calendar rows to show. Hidden days still count towards later totals, and a
      period is bounded by its first and last visible day;
    * neither affects ``last_fact_date``, the latest date in the unfiltered fact table. Periods that start
      after it have a null running total, so charts end where the data ends.

    Fact rows dated outside the calendar are excluded from all totals. Returns one row per ``by`` group with
    included facts (a single group if ``by`` is empty), grain, and period with a visible day. The columns
    are ``grain``, ``period_start``, ``period_end``, ``period_total`` (visible days only),
    ``running_total`` and ``last_fact_date``. A sum with no non-null values is null.

    Facts are pre-aggregated to one row per group and day, so window size is bounded by the calendar length.
    """
    if unknown := [grain for grain in grains if grain not in GRAINS]:
        raise ValueError(f"Unknown grains {unknown}; choose from {GRAINS}.")
    filtered_df = fact if where is None else fact.filter(where)
    daily_df = filtered_df.groupBy(*by, to_day(time_col).alias("calendar_date")).agg(
        F.sum(value_col).alias("_value")
    )
    daily_df = lookup_join(
        daily_df, calendar.select("calendar_date"), "calendar_date", "left_semi"
    )

    running_window = (
        Window.partitionBy(*by, "grain")
        .orderBy("calendar_date")
        .rowsBetween(*CUMULATIVE_ROWS)
    )
    visible_df = (
        fill_missing_days(
            daily_df, by, calendar if visible is None else calendar.filter(visible)
        )
        .withColumn("grain", F.explode(F.lit(list(dict.fromkeys(grains)))))
        .withColumn("_so_far", F.sum("_value").over(running_window))
        .filter("is_shown")
    )
    if "pay_date" in grains:
        visible_df = lookup_join(
            visible_df, calendar.select("calendar_date", "pay_date"), "calendar_date"
        )
    periods = visible_df.groupBy(
        *by, "grain", period_key(F.col("grain"), grains).alias("_period")
    ).agg(
        F.min("calendar_date").alias("period_start"),
        F.max("calendar_date").alias("period_end"),
        total("_value").alias("period_total"),
        F.max_by("_so_far", "calendar_date").cast(TOTAL_TYPE).alias("running_total"),
    )
    has_started = F.col("period_start") <= F.col("last_fact_date")
    return (
        periods.drop("_period")
        .withColumn("last_fact_date", latest_day(fact, time_col))
        .withColumn("running_total", F.when(has_started, F.col("running_total")))
    )


def period_key(grain: Column, grains: Sequence[str] = GRAINS) -> Column:
    """Return the date that identifies a calendar row's period at the given grain.

    The key is null for the "all" grain, and for days with no pay date at the "pay_date" grain.
    """
    key_by_grain = {name: F.trunc("calendar_date", name) for name in CALENDAR_PERIODS}
    key_by_grain |= {
        "day": F.col("calendar_date"),
        "pay_date": F.col("pay_date"),
        "all": F.lit(None).cast("date"),
    }
    return F.coalesce(*[F.when(grain == name, key_by_grain[name]) for name in grains])
