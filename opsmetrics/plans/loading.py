"""Shared load utilities: error logging and the standard output table for all metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.dates import timestamp_literal
from opsmetrics.operators.rows import align_to_schema
from opsmetrics.sources.schemas import (
    AMOUNT_TOTAL,
    BIGINT,
    TIMESTAMP_NTZ,
    DATE,
    INT,
    TEXT,
    columns,
)
from opsmetrics.sources.warehouse import TableSpec, Version, Warehouse

log = logging.getLogger(__name__)

METRIC_VALUES = TableSpec(
    "metric_values",
    columns(
        metric_id=INT,
        metric_value_date=DATE,
        data_source=INT,
        location_id=TEXT,
        department_id=TEXT,
        provider_id=TEXT,
        practice_id=BIGINT,
        payer_id=TEXT,
        service_line=TEXT,
        **{f"report_group{index}": TEXT for index in range(1, 8)},
        metric_value_numerator=AMOUNT_TOTAL,
        metric_value_denominator=AMOUNT_TOTAL,
        metric_value=AMOUNT_TOTAL,
        update_datetime=TIMESTAMP_NTZ,
    ),
    partition_by=("metric_id", "metric_value_date"),
)


class LoadFailed(RuntimeError):
    """Raised when a load fails. The target table remains consistent, so the load is safe to retry."""


@contextmanager
def reporting_failure(load: str) -> Iterator[None]:
    """Log any exception in the block and re-raise it as ``LoadFailed``."""
    try:
        yield
    except Exception as error:
        message = f"{load} failed: {str(error).strip().partition(chr(10))[0]}"
        log.error(message)
        raise LoadFailed(message) from error


def make_run_tag(job: str, run_time: datetime) -> str:
    """Build the tag that identifies which job run wrote a table version."""
    return f"{job}@{run_time.isoformat()}"


def to_metric_rows(df: DataFrame, metric_id: int, run_time: datetime) -> DataFrame:
    """Add the metric id and run time, and align ``df`` to the metric table schema. Unused columns are null."""
    with_metadata = df.withColumns(
        {"metric_id": F.lit(metric_id), "update_datetime": timestamp_literal(run_time)}
    )
    return align_to_schema(with_metadata, METRIC_VALUES.schema)


def replace_metric(
    warehouse: Warehouse,
    metric_id: int,
    df: DataFrame,
    since: date | None = None,
    tag: str | None = None,
) -> Version:
    """Overwrite a metric's rows dated on or after ``since`` (all rows by default) without reading other metrics."""
    predicate = F.col("metric_id") == metric_id
    if since:
        predicate &= F.col("metric_value_date") >= since
    return warehouse.table(METRIC_VALUES).replace_where(predicate, df, tag=tag)
