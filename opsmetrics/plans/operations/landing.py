"""Ingestion of external tables into warehouse landing tables.

A live database table can change while it is read, and every stage or task retry that re-reads it adds
load on the server. Landing reads it once, so downstream loads work from a stable snapshot.
"""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.functions.columns import row_hash
from opsmetrics.operators.rows import union_all
from opsmetrics.plans.loading import reporting_failure
from opsmetrics.sources.readers import Source, Tables
from opsmetrics.sources.schemas import SOURCE_SCHEMAS
from opsmetrics.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

# Tables owned by the billing and registration systems, mapped to their freshness columns.
REMOTE_TABLES = {
    "denials_source": "denial_post_date",
    "adt_events": "recorded_datetime",
    "reg_accounts": "admit_datetime",
    "room_census": "census_datetime",
}
LANDED_TABLES = {
    name: TableSpec(f"landed_{name}", schema) for name, schema in SOURCE_SCHEMAS.items()
}


@dataclass(frozen=True)
class LandedSource:
    """A source that is landed on first use in a run and then read from the landed copy."""

    origin: Source
    warehouse: Warehouse

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return _land_table(self.origin.read(spark, table), table, self.warehouse)


def land_sources(
    tables: Tables, warehouse: Warehouse, names: Sequence[str] = tuple(REMOTE_TABLES)
) -> Tables:
    """Land each named table atomically and return ``tables`` with the landed copies substituted.

    Tables are copied concurrently. This keeps their snapshots close in time, and a single table's few
    connections would leave most of the cluster idle.
    """

    def land(name: str) -> DataFrame:
        return _land_table(tables[name], name, warehouse)

    with ThreadPoolExecutor() as pool:
        # Each thread inherits its own copy of the caller's job group and other local properties.
        futures = {
            name: pool.submit(inheritable_thread_target(warehouse.spark)(land), name)
            for name in names
        }
    return ChainMap({name: future.result() for name, future in futures.items()}, tables)


def build_landing_report(tables: Tables) -> DataFrame:
    """Return the ``row_count``, ``latest_activity`` and content ``fingerprint`` of each remote table.

    The fingerprint is an order-independent checksum, so a copy matches its source and a stalled feed
    keeps the previous day's value.
    """

    def summarize_table(name: str, freshness_col: str) -> DataFrame:
        hashes = row_hash(*SOURCE_SCHEMAS[name].names).cast("decimal(20,0)")
        return tables[name].agg(
            F.lit(name).alias("source_table"),
            F.count("*").alias("row_count"),
            F.max(freshness_col).cast("timestamp_ntz").alias("latest_activity"),
            F.hex(F.xxhash64(F.sum(hashes))).alias("fingerprint"),
        )

    return union_all(
        *[
            summarize_table(name, freshness_col)
            for name, freshness_col in REMOTE_TABLES.items()
        ]
    )


def _land_table(df: DataFrame, table: str, warehouse: Warehouse) -> DataFrame:
    target = warehouse.table(LANDED_TABLES[table])
    with reporting_failure(f"Landing {table}"):
        version = target.full_refresh(df)
    log.info("Landed %d rows of %s", version.inserted, table)
    return target.read(version.number)
