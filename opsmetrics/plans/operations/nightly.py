"""Nightly orchestration: runs the aging, denial and census loads in order, with an audit trail."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.config import DEFAULT_SITE, SiteConfig
from opsmetrics.plans.census.history import CENSUS_HISTORY, CENSUS_JOB, load_census
from opsmetrics.plans.denials.fact import DENIAL_FACT, DENIALS_JOB, refresh_denials
from opsmetrics.plans.loading import METRIC_VALUES, make_run_tag
from opsmetrics.plans.receivables.aging_metric import (
    AGING_JOB,
    load_aging_metric,
    get_load_window,
)
from opsmetrics.sources.readers import Tables
from opsmetrics.sources.schemas import BIGINT, DATE, TEXT, columns
from opsmetrics.sources.warehouse import TableSpec, Version, Warehouse

log = logging.getLogger(__name__)

LOAD_AUDIT = TableSpec(
    "load_audit",
    columns(run_date=DATE, job=TEXT, step=TEXT, scope_start=DATE, row_count=BIGINT),
)

# Step name, first affected date (None for the whole table) and affected row count.
Step = tuple[str, date | None, int]


@dataclass(frozen=True)
class _Job:
    name: str
    target: TableSpec
    load: Callable[..., Version]
    steps: Callable[[date, Version], list[Step]]


def _aging_steps(day: date, done: Version) -> list[Step]:
    start = get_load_window(day).start
    return [("delete", start, done.deleted), ("insert", start, done.inserted)]


def _denial_steps(_: date, done: Version) -> list[Step]:
    return [("delete", None, done.deleted), ("insert", None, done.inserted)]


def _census_steps(day: date, done: Version) -> list[Step]:
    yesterday = day - timedelta(days=1)
    return [
        ("delete", day, done.deleted),
        ("deactivate", yesterday, done.updated),
        ("insert", day, done.inserted),
    ]


_JOBS = (
    _Job(AGING_JOB, METRIC_VALUES, load_aging_metric, _aging_steps),
    _Job(DENIALS_JOB, DENIAL_FACT, refresh_denials, _denial_steps),
    _Job(CENSUS_JOB, CENSUS_HISTORY, load_census, _census_steps),
)


def run_nightly(
    tables: Tables,
    warehouse: Warehouse,
    run_time: datetime,
    site: SiteConfig = DEFAULT_SITE,
    stop_after: str | None = None,
) -> None:
    """Run the loads that have no audit record for the run date, up to and including ``stop_after`` if given.

    After a failure, rerun with the same run time to resume from the first incomplete load. A load that was
    committed but not audited is detected by its run tag, and is only registered in the catalog and audited.
    """
    if stop_after not in (None, *(job.name for job in _JOBS)):
        raise ValueError(f"There is no nightly load called {stop_after}.")
    run_date = run_time.date()
    audit = warehouse.table(LOAD_AUDIT)
    completed_jobs = {
        row.job
        for row in audit.read()
        .filter(F.col("run_date") == run_date)
        .select("job")
        .collect()
    }
    for job in _JOBS:
        if job.name in completed_jobs:
            log.info("Nightly run of %s: %s has already finished", run_date, job.name)
        else:
            target = warehouse.table(job.target)
            version = target.version()
            if version.tag == make_run_tag(job.name, run_time):
                target.show_in_catalog(version)
            else:
                version = job.load(tables, warehouse, run_time, site=site)
            audit.append(
                _build_audit_rows(
                    warehouse.spark, run_date, job.name, job.steps(run_date, version)
                )
            )
        if job.name == stop_after:
            break


def _build_audit_rows(
    spark: SparkSession, day: date, job: str, steps: list[Step]
) -> DataFrame:
    rows = [F.struct(*map(F.lit, (day, job, *step))) for step in steps]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .toDF(*LOAD_AUDIT.schema.names)
    )
