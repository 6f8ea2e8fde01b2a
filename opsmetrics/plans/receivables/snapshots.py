"""Receivables history snapshots with columns renamed for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.dates import is_month_end, to_day
from opsmetrics.operators.aggregates import filter_latest_day


def get_all_items(ar_history: DataFrame) -> DataFrame:
    """Return all rows, including duplicates, with ``snapshot_date``, ``payer_id``, ``age`` and ``amount``."""
    column_mapping = {
        "current_payer_id": "payer_id",
        "service_date_age": "age",
        "ar_amount_active": "amount",
    }
    return ar_history.withColumnsRenamed(column_mapping).withColumn(
        "snapshot_date", to_day("ar_history_date")
    )


def get_open_items(ar_history: DataFrame) -> DataFrame:
    """Return rows with a positive amount; credits and settled charges are not receivables."""
    return get_all_items(ar_history).filter(F.col("amount") > 0)


def get_latest_open_items(ar_history: DataFrame) -> DataFrame:
    """Return the open items for the latest snapshot date."""
    return get_open_items(filter_latest_day(ar_history, "ar_history_date"))


def get_month_end_items(ar_history: DataFrame) -> DataFrame:
    """Return the open items in month-end snapshots, with ``snapshot_date`` renamed to ``month_end``."""
    items = get_open_items(ar_history).filter(is_month_end("snapshot_date"))
    return items.withColumnRenamed("snapshot_date", "month_end")
