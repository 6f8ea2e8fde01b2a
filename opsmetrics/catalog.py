"""The loads, ready-made queries and target tables by name, for the command line and for schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from opsmetrics.plans.census import history
from opsmetrics.plans.census import queries as census
from opsmetrics.plans.denials import fact, quality
from opsmetrics.plans.denials import queries as denials
from opsmetrics.plans.labor import queries as labor
from opsmetrics.plans.loading import METRIC_VALUES
from opsmetrics.plans.movements import queries as movements
from opsmetrics.plans.operations import landing, nightly
from opsmetrics.plans.operations import queries as operations
from opsmetrics.plans.providers import queries as providers
from opsmetrics.plans.receivables import aging_metric
from opsmetrics.plans.receivables import queries as receivables
from opsmetrics.plans.units import queries as units
from opsmetrics.streaming import queries as streaming
from opsmetrics.streaming.billing import AGING_TOTALS, IMAGING_HOURS, MONTHLY_UNITS
from opsmetrics.streaming.movements import (
    BED_STATES,
    EMERGENCY_ARRIVALS,
    VISIT_EVENT_COUNTS,
)

# Each load takes the source tables and a warehouse.
LOADS: dict[str, Callable[..., object]] = {
    "nightly": nightly.run_nightly,
    "aging": aging_metric.load_aging_metric,
    "aging-backfill": aging_metric.backfill_aging_metric,
    "denials": fact.refresh_denials,
    "denials-merge": fact.merge_denials,
    "denials-validate": quality.validate_denials,
    "denial-metric": fact.load_denial_metric,
    "census": history.load_census,
    "census-late": history.reload_late_days,
    "census-backfill": history.backfill_census,
}

# Each query takes a session and the folder of the source tables.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        receivables,
        denials,
        labor,
        census,
        movements,
        units,
        providers,
        operations,
        streaming,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

# The tables that are published in versions, and so leave replaced folders behind.
TARGET_TABLES = (
    METRIC_VALUES,
    fact.DENIAL_FACT,
    quality.ACCEPTED,
    quality.QUARANTINE_TABLE,
    history.CENSUS_HISTORY,
    nightly.LOAD_AUDIT,
    *landing.LANDED_TABLES.values(),
    AGING_TOTALS,
    IMAGING_HOURS,
    MONTHLY_UNITS,
    BED_STATES,
    EMERGENCY_ARRIVALS,
    VISIT_EVENT_COUNTS,
)
