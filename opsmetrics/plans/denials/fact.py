"""Build and load the denial fact table and denial metric, mapping billing system IDs to warehouse keys."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.amounts import sum_or_zero
from opsmetrics.functions.dates import timestamp_literal
from opsmetrics.functions.text import source_key
from opsmetrics.operators.joins import calendar_join, lookup_join
from opsmetrics.plans.dimensions import get_dimension
from opsmetrics.plans.loading import (
    to_metric_rows,
    replace_metric,
    reporting_failure,
    make_run_tag,
)
from opsmetrics.sources.readers import Tables
from opsmetrics.sources.schemas import (
    AMOUNT,
    BIGINT,
    TIMESTAMP_NTZ,
    DATE,
    INT,
    TEXT,
    columns,
)
from opsmetrics.sources.warehouse import TableSpec, Version, Warehouse

log = logging.getLogger(__name__)

DENIALS_JOB = "denials"

# Column mapping for the denial fact table: target name, data type, source column, and whether the source
# column is a billing system ID to convert to a warehouse key.
DENIAL_COLUMNS = (
    ("denial_id", BIGINT, "bdc_id", False),
    ("denial_transaction_id", TEXT, "payment_transaction_id", True),
    ("denial_transaction_charge_id", TEXT, "charge_transaction_id", True),
    ("charge_posting_date", DATE, "charge_post_date", False),
    ("charge_service_date", DATE, "charge_service_date", False),
    ("denial_procedure_id", TEXT, "charge_procedure_id", True),
    ("denial_patient_id", TEXT, "patient_id", True),
    ("denial_location_id", TEXT, "location_id", True),
    ("denial_department_id", TEXT, "department_id", True),
    ("denial_billing_provider_id", TEXT, "billing_provider_id", True),
    ("denial_service_provider_id", TEXT, "service_provider_id", True),
    ("denial_payer_id", TEXT, "payer_id", True),
    ("denial_payer_plan_id", TEXT, "benefit_plan_id", True),
    ("denial_procedure_code", TEXT, "charge_procedure_id", False),
    ("denial_diagnosis_id", TEXT, "primary_diagnosis_id", False),
    ("denial_invoice_number", TEXT, "invoice_number", False),
    ("denial_reason_code", TEXT, "reason_code", False),
    ("denial_reason_description", TEXT, "reason_name", False),
    ("denial_category", TEXT, "denial_category", False),
    ("denial_cause", TEXT, "denial_cause", False),
    ("denial_root_cause", TEXT, "root_cause", False),
    ("denial_reason_group", TEXT, "reason_code_group", False),
    ("denial_resolution_category", TEXT, "resolution_category", False),
    ("denial_status", TEXT, "denial_status", False),
    ("denial_is_primary", TEXT, "primary_denial_flag", False),
    ("denial_is_first", TEXT, "first_denial_flag", False),
    ("denial_posting_date", DATE, "denial_post_date", False),
    ("denial_completion_date", DATE, "denial_complete_date", False),
    ("denial_days_to_close", INT, "days_to_close", False),
    ("denial_amount", AMOUNT, "denied_amount", False),
    ("denial_recovery_amount", AMOUNT, "recovery_amount", False),
    ("denial_adjustment_amount", AMOUNT, "adjustment_amount", False),
    ("denial_billing_amount", AMOUNT, "billed_amount", False),
)
DENIAL_FACT = TableSpec(
    "denials",
    columns(
        **{name: data_type for name, data_type, _, _ in DENIAL_COLUMNS},
        denial_update_date=TIMESTAMP_NTZ,
    ),
    # Denials close within months of posting, so a merge does not need to rewrite older quarters.
    slice_by="trunc(denial_posting_date, 'quarter')",
)


def with_reason(denials: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``reason_code`` and ``reason_name``, which are null if the reason ID has no match in the lookup table."""
    reasons = get_dimension(
        lookups, "reason", "reason_code_id", reason_code="code", reason_name="name"
    )
    return lookup_join(denials, reasons, "reason_code_id")


def conform_denials(
    denials: DataFrame, lookups: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Map batch or streaming source denials to the fact table's column names and warehouse keys."""
    to_key = partial(source_key, site.billing_source)
    fact_columns = [
        (to_key(source) if is_id else F.col(source)).alias(name)
        for name, _, source, is_id in DENIAL_COLUMNS
    ]
    return with_reason(denials, lookups).select(*fact_columns)


def build_denial_fact_rows(
    denials: DataFrame,
    lookups: DataFrame,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Build fact rows from source denials, setting ``denial_update_date`` to the run time."""
    return conform_denials(denials, lookups, site).withColumn(
        "denial_update_date", timestamp_literal(run_time)
    )


def refresh_denials(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE,
) -> Version:
    """Atomically overwrite the entire denial fact table with the current source data."""
    with reporting_failure("The denial refresh"):
        rows = build_denial_fact_rows(
            tables["denials_source"], tables["lookups"], run_time, site
        )
        version = warehouse.table(DENIAL_FACT).full_refresh(
            rows, make_run_tag(DENIALS_JOB, run_time)
        )
    log.info("Denial refresh: deleted %d rows", version.deleted)
    log.info("Denial refresh: inserted %d rows", version.inserted)
    return version


def merge_denials(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime,
    loaded_through: date,
    site: SiteConfig = DEFAULT_SITE,
) -> Version:
    """Atomically upsert denials posted or completed after the ``loaded_through`` high-water mark.

    Denials with a null posting date are always included, since there is no way to tell whether they
    changed. Other source changes require ``refresh_denials``.
    """
    post_date = F.col("denial_post_date")
    complete_date = F.col("denial_complete_date")
    has_changed = (
        post_date.isNull()
        | (post_date > loaded_through)
        | (complete_date > loaded_through)
    )
    with reporting_failure(f"The merge of denials after {loaded_through}"):
        rows = build_denial_fact_rows(
            tables["denials_source"].filter(has_changed),
            tables["lookups"],
            run_time,
            site,
        )
        version = warehouse.table(DENIAL_FACT).upsert(
            rows, ["denial_id"], rows_can_move=True
        )
    log.info(
        "Denial merge after %s: updated %d rows, inserted %d",
        loaded_through,
        version.updated,
        version.inserted,
    )
    return version


def get_merge_result(
    warehouse: Warehouse, version: Version, run_time: datetime
) -> DataFrame:
    """Return the fact table as of the merge at ``run_time``, with each row's ``merge_action``: inserted, updated or kept."""
    fact = warehouse.table(DENIAL_FACT)
    prior_ids = fact.read(version.number - 1).select(
        "denial_id", F.lit(True).alias("was_known")
    )
    action = (
        F.when(F.col("denial_update_date") != timestamp_literal(run_time), "kept")
        .when(F.col("was_known"), "updated")
        .otherwise("inserted")
    )
    return (
        fact.read(version.number)
        .join(prior_ids, "denial_id", "left")
        .withColumn("merge_action", action)
        .drop("was_known")
    )


def build_denial_metric_rows(
    denials: DataFrame,
    calendar: DataFrame,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Build monthly metric rows per denial category.

    The numerator is the recovered amount, the denominator is the denied amount, and the value is the
    unrecovered amount.
    """
    to_key = partial(source_key, site.billing_source)
    recovered = sum_or_zero("recovery_amount")
    denied = sum_or_zero("denied_amount")
    totals = (
        calendar_join(denials, "denial_post_date", calendar)
        .groupBy(
            F.col("first_day_of_month").alias("metric_value_date"),
            to_key("location_id").alias("location_id"),
            to_key("department_id").alias("department_id"),
            to_key("billing_provider_id").alias("provider_id"),
            to_key("payer_id").alias("payer_id"),
            F.lower("denial_category").alias("report_group1"),
        )
        .agg(
            recovered.alias("metric_value_numerator"),
            denied.alias("metric_value_denominator"),
            (denied - recovered).alias("metric_value"),
        )
    )
    return to_metric_rows(
        totals.withColumn("data_source", F.lit(site.billing_source)),
        site.denial_metric_id,
        run_time,
    )


def load_denial_metric(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE,
) -> Version:
    """Atomically replace the denial metric's rows in the metric table."""
    with reporting_failure("The denial metric load"):
        rows = build_denial_metric_rows(
            tables["denials_source"], tables["calendar_days"], run_time, site
        )
        version = replace_metric(warehouse, site.denial_metric_id, rows)
    log.info(
        "Denial metric: deleted %d rows, inserted %d", version.deleted, version.inserted
    )
    return version
