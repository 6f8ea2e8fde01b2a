"""Streaming jobs for charges, receivables and denials."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.aging import bucketize
from opsmetrics.functions.amounts import total
from opsmetrics.operators.joins import calendar_join
from opsmetrics.operators.ordered import CUMULATIVE_ROWS
from opsmetrics.operators.rows import union_all
from opsmetrics.plans.denials.fact import conform_denials
from opsmetrics.plans.labor.labels import with_hours, with_label
from opsmetrics.plans.labor.workload import imaging_work
from opsmetrics.plans.receivables.snapshots import get_open_items
from opsmetrics.sources.schemas import (
    AMOUNT,
    AMOUNT_TOTAL,
    BIGINT,
    DATE,
    HOURS,
    INT,
    TEXT,
    columns,
)
from opsmetrics.sources.warehouse import TableSpec, Warehouse
from opsmetrics.streaming.sinks import start_append_sink, start_upsert_sink

AGING_TOTALS = TableSpec(
    "aging_totals",
    columns(
        snapshot_date=DATE,
        data_source=INT,
        payer_id=TEXT,
        age_bucket=TEXT,
        metric_value_date=DATE,
        row_count=BIGINT,
        metric_value=AMOUNT_TOTAL,
    ),
)
IMAGING_HOURS = TableSpec(
    "imaging_hours",
    columns(
        activity=TEXT,
        label=TEXT,
        pay_date=DATE,
        charges=BIGINT,
        units=AMOUNT_TOTAL,
        stats_hours=HOURS,
    ),
)
MONTHLY_UNITS = TableSpec(
    "monthly_units",
    columns(
        department_id=TEXT,
        sale_month=DATE,
        units_total=AMOUNT_TOTAL,
        units_cumulative=AMOUNT_TOTAL,
    ),
)
DENIAL_WORKLIST = TableSpec(
    "denial_worklist",
    columns(
        denial_id=BIGINT,
        denial_payer_id=TEXT,
        denial_department_id=TEXT,
        denial_billing_provider_id=TEXT,
        denial_reason_code=TEXT,
        denial_reason_description=TEXT,
        denial_posting_date=DATE,
        denial_amount=AMOUNT,
    ),
)


def start_aging_totals(
    ar_history: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain open receivables totals per snapshot, source, payer and age bucket, including late-arriving rows.

    Duplicate source rows are counted each time, as in the batch load.
    """
    keys = ["snapshot_date", "data_source", "payer_id", "age_bucket"]
    month_lookup = calendar.select(
        "calendar_date", F.col("first_day_of_month").alias("metric_value_date")
    )
    totals = (
        get_open_items(ar_history)
        .withColumn("age_bucket", bucketize("age"))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), total("amount").alias("metric_value"))
    )
    totals_with_month = calendar_join(totals, "snapshot_date", month_lookup).drop(
        "calendar_date"
    )
    return start_upsert_sink(
        totals_with_month, warehouse, AGING_TOTALS, keys, trigger_interval
    )


def start_imaging_hours(
    transactions: DataFrame,
    calendar: DataFrame,
    lookups: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> StreamingQuery:
    """Maintain expected imaging hours per activity, label and pay date as charges are posted.

    Departments that share a label are aggregated together; unlabeled departments form a single group.
    """
    keys = ["activity", "label", "pay_date"]
    totals = (
        with_label(imaging_work(transactions, calendar, site), lookups)
        .groupBy(*keys)
        .agg(F.count("*").alias("charges"), total("units").alias("units"))
    )
    return start_upsert_sink(
        with_hours(totals, lookups, "units"),
        warehouse,
        IMAGING_HOURS,
        keys,
        trigger_interval,
    )


def start_monthly_units(
    transactions: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain monthly units and their running total per department. A backdated sale updates all later months."""
    keys = ["department_id", "sale_month"]
    monthly_totals = (
        calendar_join(
            transactions.filter(F.col("units").isNotNull()), "date_of_service", calendar
        )
        .groupBy("department_id", F.col("first_day_of_month").alias("sale_month"))
        .agg(total("units").alias("units_total"))
    )

    def recompute_running_totals(updates: DataFrame) -> DataFrame:
        existing = warehouse.table(MONTHLY_UNITS).read()
        window = (
            Window.partitionBy("department_id")
            .orderBy("sale_month")
            .rowsBetween(*CUMULATIVE_ROWS)
        )
        return (
            union_all(
                existing.withColumn("is_new", F.lit(False)),
                updates.withColumn("is_new", F.lit(True)),
            )
            .groupBy(*keys)
            .agg(
                F.max_by("units_total", "is_new").alias("units_total"),
                F.max("is_new").alias("is_new"),
            )
            .withColumns(
                {
                    "units_cumulative": F.sum("units_total").over(window),
                    "moved": F.max("is_new").over(window),
                }
            )
            .filter("moved")
            .select(*MONTHLY_UNITS.schema.names)
        )

    return start_upsert_sink(
        monthly_totals,
        warehouse,
        MONTHLY_UNITS,
        keys,
        trigger_interval,
        prepare=recompute_running_totals,
    )


def start_denial_worklist(
    denials: DataFrame,
    lookups: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    site: SiteConfig = DEFAULT_SITE,
) -> StreamingQuery:
    """Append denials that are unresolved on arrival to the worklist, with their warehouse keys and reason."""
    unresolved = conform_denials(
        denials.filter(F.col("denial_complete_date").isNull()), lookups, site
    )
    return start_append_sink(
        unresolved.select(*DENIAL_WORKLIST.schema.names),
        warehouse,
        DENIAL_WORKLIST,
        trigger_interval,
    )
