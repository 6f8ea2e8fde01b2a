"""Running totals for all saved dashboard selections, computed in a single pass over the transactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from opsmetrics.functions.amounts import TOTAL_TYPE, total
from opsmetrics.operators.aggregates import latest_day
from opsmetrics.operators.joins import calendar_join
from opsmetrics.operators.ordered import CUMULATIVE_ROWS
from opsmetrics.operators.rows import union_all
from opsmetrics.operators.running import GRAINS, period_key
from opsmetrics.plans.units.running_units import (
    DIMENSION_ATTRIBUTES,
    Selection,
    with_attributes,
)
from opsmetrics.session import snapshot
from opsmetrics.sources.readers import Tables

# Columns that a saved selection can filter and group by.
ATTRIBUTES = (
    "department_id",
    "billing_provider_id",
    "payer_id",
    "procedure_id",
    "billing_type",
    "transaction_type",
    "status",
    *DIMENSION_ATTRIBUTES,
)
# Capped because each selection adds expressions to the query plan.
MAX_SELECTIONS = 1_000


def load_saved_selections(report_selections: DataFrame) -> dict[int, Selection]:
    """Load selections keyed by ID. Unknown attributes and null dates are ignored; unknown grains default to day."""
    rows = report_selections.take(MAX_SELECTIONS + 1)
    if len(rows) > MAX_SELECTIONS:
        raise ValueError(f"Serve at most {MAX_SELECTIONS} selections at a time.")
    return {row.selection_id: _parse_selection(row) for row in rows}


def compute_running_units_by_selection(
    tables: Tables, selections: Mapping[int, Selection]
) -> DataFrame:
    """Return the ``compute_running_units`` totals for each selection at its first grain, by ``selection_id``.

    The output has a column for every attribute, which is null where the selection does not group by it.
    """
    keys = ["selection_id", *ATTRIBUTES]
    transactions = tables["billing_transactions"]
    calendar = tables["calendar_days"]
    id_col = F.col("selection_id")

    def build_group_key(name: str) -> Column:
        selection_ids = [
            sel_id
            for sel_id, selection in selections.items()
            if name in selection.group_by
        ]
        return F.when(id_col.isin(selection_ids), F.col(name)).alias(name)

    daily_units = snapshot(
        calendar_join(
            with_attributes(transactions, tables["lookups"], ATTRIBUTES),
            "date_of_service",
            calendar,
            "left_semi",
        )
        .transform(
            _explode_by_selection,
            {sel_id: selection.keeps() for sel_id, selection in selections.items()},
        )
        .groupBy("selection_id", *map(build_group_key, ATTRIBUTES), "calendar_date")
        .agg(total("units").alias("units"))
    )

    grains = (
        F.when(id_col == sel_id, selection.grains[0])
        for sel_id, selection in selections.items()
    )
    period_window = Window.partitionBy(
        "selection_id", period_key(F.coalesce(*grains, F.lit("day")))
    )
    visible_days = _explode_by_selection(
        calendar,
        {sel_id: selection.shows() for sel_id, selection in selections.items()},
    ).select(
        "selection_id",
        "calendar_date",
        F.min("calendar_date").over(period_window).alias("period_start"),
        F.max("calendar_date").over(period_window).alias("period_end"),
    )
    # Assign each period's row and visible units to its end date, where the running total is evaluated.
    end_date = F.col("period_end").alias("calendar_date")
    periods = (
        daily_units.select(*keys)
        .distinct()
        .join(visible_days.filter("calendar_date = period_end"), "selection_id")
    )
    visible_units = daily_units.join(
        visible_days, ["selection_id", "calendar_date"]
    ).withColumnRenamed("units", "shown_units")
    running_total = F.sum("units").over(
        Window.partitionBy(*keys).orderBy("period_end").rowsBetween(*CUMULATIVE_ROWS)
    )
    has_started = F.col("period_start") <= latest_day(transactions, "date_of_service")
    return (
        union_all(
            daily_units,
            periods.drop("period_end"),
            visible_units.select(*keys, end_date, "shown_units"),
        )
        .groupBy(*keys, F.col("calendar_date").alias("period_end"))
        .agg(
            F.max("period_start").alias("period_start"),
            total("units").alias("units"),
            total("shown_units").alias("units_total"),
        )
        .withColumn("units_cumulative", running_total.cast(TOTAL_TYPE))
        .filter(F.isnotnull("period_start"))
        .withColumn("units_cumulative", F.when(has_started, F.col("units_cumulative")))
        .select(*keys, "period_start", "period_end", "units_total", "units_cumulative")
    )


def _explode_by_selection(df: DataFrame, conditions: Mapping[int, Column]) -> DataFrame:
    """Explode each row into one row per ``selection_id`` whose condition it matches."""
    matching_ids = F.array(
        *(F.when(condition, sel_id) for sel_id, condition in conditions.items())
    ).cast("array<long>")
    return df.withColumn("selection_id", F.explode(matching_ids)).filter(
        F.isnotnull("selection_id")
    )


def _parse_selection(row: Row) -> Selection:
    filters: dict[str, list] = {}
    for entry in row.filters or ():
        if entry and entry.attribute in ATTRIBUTES:
            filters.setdefault(entry.attribute, []).append(entry.value)
    return Selection(
        filters,
        group_by=[name for name in ATTRIBUTES if name in (row.group_by or ())],
        dates=(
            None
            if row.picked_dates is None
            else [day for day in row.picked_dates if day]
        ),
        grains=[row.grain if row.grain in GRAINS else "day"],
    )
