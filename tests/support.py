"""Helpers for building test tables and comparing Spark results with expected rows or DuckDB results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from opsmetrics.sources.schemas import SOURCE_SCHEMAS

_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}
_DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from records. Missing columns are null; dates, timestamps and decimals may be strings."""

    def parse_value(name: str, value):
        parser = _PARSERS.get(type(schema[name].dataType))
        return parser(str(value)) if parser and value is not None else value

    parsed_rows = [
        {name: parse_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(parsed_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, ddl: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written with no rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*SOURCE_SCHEMAS, *tables}:
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS[name], tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with dates and timestamps converted to strings."""
    rows = (df.select(*columns) if columns else df).collect()
    return _sort_rows(
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    )


def make_records(column_names: str, *rows: Sequence, **defaults) -> list[dict]:
    """Build records keyed by the space-separated ``column_names``, adding ``defaults`` to each record."""
    return [
        {**defaults, **dict(zip(column_names.split(), row, strict=True))}
        for row in rows
    ]


def with_failing_row(df: DataFrame) -> DataFrame:
    """Append a row to ``df`` that raises an error when a task evaluates any of its columns."""
    error_columns = [
        F.raise_error("made-up fault").cast(field.dataType) for field in df.schema
    ]
    return df.union(df.sparkSession.range(1, numPartitions=1).select(*error_columns))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_shuffle_partitions(spark: SparkSession, num_partitions: int):
    """Return a context manager that sets the shuffle partition count and disables AQE partition coalescing."""
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(sql: str, folder: str):
    """Run a DuckDB query against the source tables in ``folder``."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that ``df`` matches the columns, types and rows of the SQL result, and return the row count."""
    result = run_sql(sql, folder)
    duckdb_types = [str(dtype).lower() for dtype in result.types]
    assert df.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype))
        for name, dtype in zip(result.columns, duckdb_types)
    ]
    actual = _sort_rows(map(tuple, df.collect()))
    expected = _sort_rows(result.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
