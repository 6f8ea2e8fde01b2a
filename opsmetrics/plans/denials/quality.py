"""Data quality checks on billing system denials before they are loaded into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.amounts import sum_or_zero
from opsmetrics.functions.dates import days_between
from opsmetrics.functions.text import source_key
from opsmetrics.operators.joins import lookup_join
from opsmetrics.operators.rows import matching_condition_names, union_all
from opsmetrics.plans.dimensions import get_dimension
from opsmetrics.plans.loading import reporting_failure
from opsmetrics.sources.readers import Tables
from opsmetrics.sources.schemas import SOURCE_SCHEMAS, TEXT, check_schema, columns
from opsmetrics.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

ACCEPTED = TableSpec("denials_accepted", SOURCE_SCHEMAS["denials_source"])
QUARANTINE_TABLE = TableSpec(
    "denials_quarantine",
    StructType([*ACCEPTED.schema, *columns(failed_rules=ArrayType(TEXT))]),
)

# If any of these ids is null, the corresponding warehouse key would contain only the source prefix.
REQUIRED_IDS = (
    "charge_transaction_id",
    "patient_id",
    "department_id",
    "billing_provider_id",
    "payer_id",
)


def with_failed_rules(denials: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``failed_rules``, the names of the validation rules each denial fails. Null comparisons count as passing."""
    denied_amount = F.col("denied_amount")
    post_date = F.col("denial_post_date")
    complete_date = F.col("denial_complete_date")
    rules = {
        "missing_key": F.greatest(*map(F.isnull, REQUIRED_IDS)),
        "unknown_reason": F.col("listed_reason").isNull(),
        "bad_amount": denied_amount.isNull() | (denied_amount < 0),
        "over_billed": denied_amount > F.col("billed_amount"),
        "bad_dates": post_date.isNull() | (complete_date < post_date),
        "days_mismatch": F.col("days_to_close")
        != days_between(post_date, complete_date),
    }
    reasons = get_dimension(
        lookups, "reason", "reason_code_id", listed_reason="lookup_id"
    )
    joined = lookup_join(denials, reasons, "reason_code_id")
    return joined.select(
        *denials.columns, matching_condition_names(rules).alias("failed_rules")
    )


def validate_denials(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Split source denials into the accepted and quarantine tables, and return one row per denial and failed rule."""
    quarantine = warehouse.table(QUARANTINE_TABLE)
    failed_rule_count = F.size("failed_rules")
    with reporting_failure("The denial validation"):
        denials = tables["denials_source"]
        check_schema("denials_source", denials.schema)
        validated = with_failed_rules(
            denials.select(*ACCEPTED.schema.names), tables["lookups"]
        )
        quarantine_result = quarantine.full_refresh(
            validated.filter(failed_rule_count > 0)
        )
        accepted_result = warehouse.table(ACCEPTED).full_refresh(
            validated.filter(failed_rule_count == 0).drop("failed_rules")
        )
    log.info(
        "Denial validation: accepted %d rows, quarantined %d",
        accepted_result.inserted,
        quarantine_result.inserted,
    )
    return quarantine.read().select(
        "bdc_id",
        F.explode("failed_rules").alias("failed_rule"),
        failed_rule_count.alias("rules_failed"),
        "denied_amount",
    )


def find_orphan_keys(tables: Tables, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Return the location, department, provider and charge foreign keys of denials with no match in the warehouse.

    Reports that join on an orphan key drop its denials. Each key is returned with its denial count, denied
    amount and earliest post date. A null id appears as the source prefix alone.
    """
    denials = tables["denials_source"]
    aggregations = [
        F.count("*").alias("denials"),
        sum_or_zero("denied_amount").alias("denied_amount"),
        F.min("denial_post_date").alias("first_post_date"),
    ]

    def build_key(kind: str, column: str) -> Column:
        return F.struct(
            F.lit(kind).alias("key_kind"),
            source_key(site.billing_source, column).alias("warehouse_key"),
        )

    key_cols = ["key_kind", "warehouse_key"]
    dimension_keys = union_all(
        tables["lookups"]
        .filter(F.col("kind").isin("location", "department"))
        .select("kind", "lookup_id")
        .toDF(*key_cols),
        tables["provider_links"]
        .select(F.lit("provider"), "child_provider_id")
        .toDF(*key_cols),
    )
    foreign_keys = F.array(
        build_key("location", "location_id"),
        build_key("department", "department_id"),
        build_key("provider", "billing_provider_id"),
    )
    orphan_dimension_keys = (
        denials.select("*", F.inline(foreign_keys))
        .groupBy(*key_cols)
        .agg(*aggregations)
        .join(dimension_keys.distinct(), key_cols, "left_anti")
    )
    # Join on the numeric charge id to avoid casting ids in the much larger billing table to strings.
    orphan_charge_keys = (
        denials.groupBy(F.col("charge_transaction_id").alias("transaction_id"))
        .agg(*aggregations)
        .join(
            tables["billing_transactions"].select("transaction_id"),
            "transaction_id",
            "left_anti",
        )
        .select("*", F.inline(F.array(build_key("charge", "transaction_id"))))
        .drop("transaction_id")
    )
    return union_all(orphan_dimension_keys, orphan_charge_keys)
