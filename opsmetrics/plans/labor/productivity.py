"""Staff hours per patient day (HPPD), the metric used to compare staffing across hospitals of different sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.functions.amounts import safe_divide
from opsmetrics.functions.columns import zero_if_null
from opsmetrics.operators.aggregates import collect_distinct_days
from opsmetrics.operators.joins import lookup_join
from opsmetrics.operators.rows import union_all
from opsmetrics.plans.dimensions import with_pay_date
from opsmetrics.plans.labor.labels import unit_lookup_kind
from opsmetrics.plans.labor.reports import compute_all_activity_hours
from opsmetrics.sources.readers import Tables

# Source tables used to compute staff hours.
STAFFING_TABLES = (
    "visit_cases",
    "adt_events",
    "reg_accounts",
    "billing_transactions",
    "calendar_days",
    "lookups",
)


def hours_per_patient_day(
    tables: Tables, census_history: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Compute expected hours, patient days and their ratio per hospital and pay date.

    Workload and beds are assigned to the hospital whose name appears in their location or department name;
    otherwise ``site`` is null. ``ward_hours`` are the hours from transfers in. A patient day is one visit occupying
    any of the hospital's beds on a census date, excluding discharges. The ratio is null if the census history is
    missing a day of the pay period, since it would divide a full period's hours by a partial count of patient days.
    """
    lookups = tables["lookups"]
    calendar = tables["calendar_days"]
    history = census_history.filter(F.col("data_source") == site.census_source)
    hospital_matches = (
        F.when(F.lower("name").contains(name.lower()), name)
        for name in site.hospital_names
    )
    units = lookups.select(
        "kind",
        F.col("lookup_id").alias("unit_id"),
        F.coalesce(*hospital_matches).alias("site"),
    )

    activity_hours = (
        compute_all_activity_hours(tables, site=site)
        .filter(F.isnotnull("stats_hours"))
        .withColumn("kind", unit_lookup_kind("activity"))
    )
    site_hours = lookup_join(activity_hours, units, ["kind", "unit_id"]).select(
        "site", "pay_date", "activity", "stats_hours"
    )
    occupancy = history.filter(
        (F.col("is_discharge") == 0) & F.isnotnull("visit_id")
    ).select(
        F.lit("location").alias("kind"),
        F.col("location_id").alias("unit_id"),
        "census_date",
        "visit_id",
    )
    patient_days = (
        lookup_join(
            with_pay_date(occupancy, "census_date", calendar),
            units,
            ["kind", "unit_id"],
        )
        .groupBy("site", "pay_date")
        .agg(F.count_distinct("census_date", "visit_id").alias("patient_days"))
    )
    has_census = F.array_contains(
        collect_distinct_days(history, "census_date"), F.col("calendar_date")
    )
    census_coverage = calendar.withColumn("is_recorded", has_census)
    pay_periods = census_coverage.groupBy("pay_date").agg(
        F.bool_and("is_recorded").alias("is_complete")
    )
    totals = (
        union_all(site_hours, patient_days)
        .groupBy("site", "pay_date")
        .agg(
            F.sum("stats_hours").alias("stats_hours"),
            F.sum(F.when(F.col("activity") == "transfer", F.col("stats_hours"))).alias(
                "ward_hours"
            ),
            zero_if_null(F.sum("patient_days")).alias("patient_days"),
        )
    )
    ratio = F.when(
        F.col("is_complete"), safe_divide("stats_hours", "patient_days")
    ).alias("hours_per_patient_day")
    return lookup_join(totals, pay_periods, "pay_date").select(
        *totals.columns, "is_complete", ratio
    )
