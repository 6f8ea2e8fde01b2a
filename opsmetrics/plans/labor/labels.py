"""Staffing labels and targets.

Staff are budgeted per label, such as "CT Alder". Each activity has ordered rules in the lookups that
assign a label to the locations or departments whose name matches a pattern. Each label can have a
target: the expected staff hours per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.functions.amounts import TOTAL_TYPE
from opsmetrics.functions.columns import ColumnOrName, as_column
from opsmetrics.functions.text import ci_like
from opsmetrics.operators.joins import lookup_join
from opsmetrics.plans.dimensions import get_dimension
from opsmetrics.sources.schemas import HOURS

RULE_PREFIX = "label_"
# These activities are counted per location; all others per department.
CASE_ACTIVITIES = ("surgical", "recovery", "sterile")


def unit_lookup_kind(activity: ColumnOrName) -> Column:
    """Return the lookup kind (location or department) for an activity's units."""
    return F.when(as_column(activity).isin(*CASE_ACTIVITIES), "location").otherwise(
        "department"
    )


def match_label_rules(lookups: DataFrame) -> DataFrame:
    """Return ``activity``, ``unit_id``, ``rule_id`` and ``label`` for every rule that matches a unit's name.

    Patterns are evaluated only against the lookups, which do not grow with the fact tables. Fact rows are then
    joined to their label by id.
    """
    activity = F.substr("kind", F.lit(len(RULE_PREFIX) + 1))
    rules = lookups.filter(F.col("kind").startswith(RULE_PREFIX)).select(
        activity.alias("activity"),
        unit_lookup_kind(activity).alias("kind"),
        F.col("lookup_id").alias("rule_id"),
        F.col("code").alias("pattern"),
        F.col("name").alias("label"),
    )
    units = lookups.select("kind", F.col("lookup_id").alias("unit_id"), "name")
    matches = lookup_join(units, rules, "kind", "inner").filter(
        ci_like("name", F.col("pattern"))
    )
    return matches.select("activity", "unit_id", "rule_id", "label")


def with_label(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``rule_id`` and ``label`` from the first rule that matches the row's ``activity`` and ``unit_id``."""
    first_matches = (
        match_label_rules(lookups)
        .groupBy("activity", "unit_id")
        .agg(
            F.min("rule_id").alias("rule_id"),
            F.min_by("label", "rule_id").alias("label"),
        )
    )
    return lookup_join(df, first_matches, ["activity", "unit_id"])


def with_hours(df: DataFrame, lookups: DataFrame, events_col: str) -> DataFrame:
    """Add ``stats_hours``: ``events_col`` multiplied by the target for the row's label, or null if there is none."""
    targets = get_dimension(lookups, "labor_target", "label", target="target_variable")
    hours = (F.col(events_col).cast(TOTAL_TYPE) * F.col("target")).cast(HOURS)
    return lookup_join(df, targets, "label").select(
        *df.columns, hours.alias("stats_hours")
    )
