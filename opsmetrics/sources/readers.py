"""Parquet, catalog and JDBC readers that apply each source table's declared schema."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.operators.rows import align_to_schema
from opsmetrics.session import new_scratch_path
from opsmetrics.sources.files import HadoopFileSystem
from opsmetrics.sources.schemas import SOURCE_SCHEMAS, check_schema
from opsmetrics.sources.warehouse import create_database

# Source tables by name. Jobs accept any such mapping, including a ``Sources`` or a plain dict.
Tables = Mapping[str, DataFrame]
# Input to the built-in queries: a table mapping, or a directory containing ``<table>.parquet`` for each table.
FolderOrTables = str | Tables


class Source(Protocol):
    """Interface for reading a source table."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the data with the schema declared for ``table``."""


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory.

    Spark reads a missing Parquet column as null. With ``strict``, the file schema is first validated against
    the declared schema, so a renamed column or changed type fails the job instead.
    """

    path: str
    strict: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.strict:
            check_schema(table, spark.read.parquet(self.path).schema)
        return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(self.path)


@dataclass(frozen=True)
class CatalogSource:
    """A catalog table or view, identified as ``[catalog.][database.]table``."""

    name: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return _apply_source_schema(spark.table(self.name), table)


@dataclass(frozen=True)
class JdbcSource:
    """A table or view read over JDBC, with predicate pushdown and column pruning.

    Each partition runs its own query, so reads are not consistent under concurrent writes: a row whose
    ``split_column`` is updated can be missed or duplicated. Use a snapshot or an idle replica where that matters.

    Attributes:
        url: the JDBC URL of the database.
        name: the table name in the database.
        split_column: a numeric, date or timestamp column, ideally indexed, used to partition the table
            for parallel reads.
        connections: the maximum number of concurrent connections.
        options: additional Spark JDBC reader options, such as ``user`` and ``password``.
        bounds: partition boundaries. Defaults to quantiles, which require the server to sort the whole column.
            Unlike equal-width ranges, quantiles stay balanced when a few rows hold a sentinel such as 1900-01-01.
    """

    url: str = field(repr=False)
    name: str
    split_column: str
    connections: int = 16
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    bounds: Sequence = ()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        predicates = _build_partition_predicates(
            self.split_column,
            sorted(set(self.bounds) or self._quantiles(spark, options)),
        )
        df = spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=options
        )
        return _apply_source_schema(df.coalesce(self.connections), table)

    def _quantiles(self, spark: SparkSession, options: dict[str, str]) -> set:
        column = self.split_column
        ntile_sql = f"SELECT {column} AS split, NTILE({self.connections}) OVER (ORDER BY {column}) AS tile FROM {self.name}"
        bounds_sql = f"(SELECT MIN(split) AS bound FROM ({ntile_sql}) tiled WHERE tile > 1 GROUP BY tile) quantiles"
        return {
            row[0]
            for row in spark.read.jdbc(
                self.url, bounds_sql, properties=options
            ).collect()
        } - {None}


def source_from_settings(settings: Mapping[str, Any]) -> Source:
    """Build a source from parsed settings: JDBC if ``url`` is set, Parquet if ``path`` is set, otherwise catalog.

    ``password_variable`` names the environment variable that holds the database password.
    """
    settings = dict(settings)
    if env_var := settings.pop("password_variable", None):
        settings["options"] = {
            **settings.get("options", {}),
            "password": os.environ[env_var],
        }
    if "url" in settings:
        return JdbcSource(**settings)
    return (
        ParquetSource(**settings) if "path" in settings else CatalogSource(**settings)
    )


class Sources(Tables):
    """Source tables for one run, read from ``<folder>/<table>.parquet`` unless listed in ``overrides``.

    Each table is opened once, which pins its file listing so every step sees the same data even as new
    files arrive. Database tables can still change during a run; stage them first for consistent reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, Source] | None = None,
        strict: bool = False,
    ):
        if unknown := set(overrides or ()) - SOURCE_SCHEMAS.keys():
            raise ValueError(
                f"There are no source tables called {', '.join(sorted(unknown))}."
            )
        self._spark = spark
        self._places = {
            name: ParquetSource(f"{folder}/{name}.parquet", strict)
            for name in SOURCE_SCHEMAS
        }
        self._places.update(overrides or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._places[table].read(self._spark, table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self._places)

    def __len__(self) -> int:
        return len(self._places)


def open_tables(
    spark: SparkSession, sources: FolderOrTables, strict: bool = False
) -> Tables:
    """Open the source tables in a directory, or return ``sources`` unchanged if it is already a mapping."""
    return (
        sources
        if isinstance(sources, Mapping)
        else Sources(spark, sources, strict=strict)
    )


def read_table(spark: SparkSession, sources: FolderOrTables, table: str) -> DataFrame:
    """Read a single source table."""
    return open_tables(spark, sources)[table]


def read_tables(
    spark: SparkSession, sources: FolderOrTables, *tables: str
) -> list[DataFrame]:
    """Read multiple source tables in the given order."""
    return [read_table(spark, sources, table) for table in tables]


def register_sources(
    spark: SparkSession, folder: str, database: str, tables: Sequence[str]
) -> Sources:
    """Register ``tables`` from ``folder`` as ``<database>.<table>`` and read them through the catalog.

    They are external tables: no data is copied, and dropping them does not delete the files.
    """
    create_database(spark, database, new_scratch_path(spark))
    for table in tables:
        path = HadoopFileSystem(spark).qualified(f"{folder}/{table}.parquet")
        spark.catalog.createTable(
            f"{database}.{table}", path, "parquet", SOURCE_SCHEMAS[table]
        )
    return Sources(
        spark, folder, {table: CatalogSource(f"{database}.{table}") for table in tables}
    )


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a source table as a file stream, splitting a large backlog into multiple micro-batches."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A file stream requires a directory or glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{folder}/{{{table}.parquet}}")


def _build_partition_predicates(column: str, bounds: Sequence) -> list[str]:
    """Build SQL range predicates from ascending bounds so that every row matches exactly one."""
    if not bounds:
        return ["1 = 1"]
    literals = [_jdbc_literal(bound) for bound in bounds]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(literals)
    ]
    return [
        f"{column} IS NULL OR {column} < {literals[0]}",
        *inner_ranges,
        f"{column} >= {literals[-1]}",
    ]


def _jdbc_literal(value: object) -> str:
    """Format a number, date or timestamp as a portable SQL literal, using JDBC escape syntax where needed."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ', 'seconds')}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)


def _apply_source_schema(df: DataFrame, table: str) -> DataFrame:
    schema = SOURCE_SCHEMAS[table]
    return align_to_schema(df.select(*schema.names).toDF(*schema.names), schema)
