"""Forecast of daily imaging units for staff planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.amounts import TOTAL_TYPE, safe_divide, total
from opsmetrics.functions.columns import zero_if_null
from opsmetrics.functions.dates import to_day
from opsmetrics.plans.charges import get_imaging_charges

WEEKDAYS = range(7)
# Number of units at which a department's own weekly seasonality gets the same weight as the global seasonality.
SEASONALITY_PRIOR_UNITS = 1000.0


def forecast_imaging_units(
    transactions: DataFrame,
    train_from: date,
    train_through: date,
    horizon_days: int = 30,
    half_life_days: int = 90,
) -> DataFrame:
    """Return daily ``forecast_units`` and ``actual_units`` per department for the days after the training period.

    The forecast is a level times a weekday factor. The level is the exponentially weighted mean of the department's
    daily units, with a half-life of ``half_life_days``. The factor shrinks the department's weekly seasonality
    toward that of all departments, with less shrinkage for higher-volume departments.
    """
    forecast_start = train_through + timedelta(days=1)
    forecast_end = train_through + timedelta(days=horizon_days)
    day = F.col("service_date")
    units = F.col("units").cast("double")
    daily_units = (
        get_imaging_charges(transactions)
        .withColumn("service_date", to_day("date_of_service"))
        .filter(
            F.col("department_id").isNotNull() & day.between(train_from, forecast_end)
        )
        .groupBy("department_id", "service_date")
        .agg(total("units").alias("units"))
    )

    # Days without charges have no row; dividing by the total weight of all training days treats them as 0.
    decay = 0.5 ** (1 / half_life_days)
    total_weight = (1 - decay ** ((train_through - train_from).days + 1)) / (1 - decay)
    level = (
        F.sum(units * F.pow(decay, F.datediff(F.lit(train_through), day)))
        / total_weight
    )
    weekday_totals = F.array(
        *[
            _clip_at_zero(F.sum(F.when(F.weekday(day) == weekday, units)))
            for weekday in WEEKDAYS
        ]
    )
    department_stats = (
        daily_units.filter(day <= train_through)
        .groupBy("department_id")
        .agg(_clip_at_zero(level).alias("level"), weekday_totals.alias("week"))
    )
    global_weekday_totals = department_stats.agg(
        F.array(*[F.sum(F.col("week")[weekday]) for weekday in WEEKDAYS])
    ).scalar()

    global_share = zero_if_null(
        safe_divide(F.col("common_week")[F.weekday(day)], _array_sum("common_week"))
    )
    smoothed_share = (
        F.col("week")[F.weekday(day)] + SEASONALITY_PRIOR_UNITS * global_share
    ) / (_array_sum("week") + SEASONALITY_PRIOR_UNITS)
    return (
        department_stats.withColumn("common_week", global_weekday_totals)
        .withColumn(
            "service_date",
            F.explode(F.sequence(F.lit(forecast_start), F.lit(forecast_end))),
        )
        .join(
            daily_units.filter(day >= forecast_start),
            ["department_id", "service_date"],
            "left",
        )
        .select(
            "department_id",
            "service_date",
            zero_if_null("units").cast(TOTAL_TYPE).alias("actual_units"),
            (F.col("level") * len(WEEKDAYS) * smoothed_share).alias("forecast_units"),
        )
    )


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))


def _array_sum(array_col: str) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)
