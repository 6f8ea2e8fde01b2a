"""Tests for warehouse table load modes and their atomicity on failure."""

from __future__ import annotations

import json
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from opsmetrics.sources.files import HadoopFileSystem
from opsmetrics.sources.schemas import INT, TEXT, columns
from opsmetrics.sources.warehouse import TableSpec, Update, Warehouse
from tests.support import with_failing_row, make_df, collect_sorted_rows

NOTES_SCHEMA = "part int, id int, note string"
NOTES_SPEC = TableSpec(
    "notes", columns(part=INT, id=INT, note=TEXT), partition_by=["part"]
)
EXISTING_ROWS = [(None, 4, "old"), (1, 1, "old"), (1, 2, "old"), (2, 3, "old")]


@pytest.fixture
def table(spark, warehouse):
    notes_table = warehouse.table(NOTES_SPEC)
    notes_table.append(make_df(spark, NOTES_SCHEMA, *EXISTING_ROWS))
    return notes_table


def test_table_is_empty_before_first_load(warehouse):
    empty_df = warehouse.table(NOTES_SPEC).read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("part", "int"), ("id", "int"), ("note", "string")],
        0,
    )


def test_full_refresh_replaces_all_rows(spark, table):
    version = table.full_refresh(make_df(spark, "note string, part int", ("new", 9)))
    assert (version.deleted, version.inserted) == (4, 1)
    assert collect_sorted_rows(table.read()) == [(9, None, "new")]


def test_replace_where_deletes_matching_rows_when_input_is_empty(spark, table):
    version = table.replace_where(F.col("part") >= 1, make_df(spark, NOTES_SCHEMA))
    assert (version.deleted, version.inserted) == (3, 0)
    assert collect_sorted_rows(table.read()) == [(None, 4, "old")]


def test_replace_where_rewrites_only_affected_partitions(spark, table):
    initial_folders = table.version().folders
    update = Update(F.col("id") <= 2, {"note": F.lit("updated")})
    version = table.replace_where(
        F.col("id") == 1, make_df(spark, NOTES_SCHEMA, (3, 1, "new")), update
    )
    assert (version.deleted, version.updated, version.inserted) == (1, 1, 1)
    assert collect_sorted_rows(table.read()) == [
        (None, 4, "old"),
        (1, 2, "updated"),
        (2, 3, "old"),
        (3, 1, "new"),
    ]
    assert [
        Path(folder).name for folder in initial_folders if folder not in version.folders
    ] == ["part=1"]


def test_partition_predicate_replaces_partitions_without_reading_them(
    spark, warehouse, table
):
    # Add a corrupt file so that any attempt to read this partition fails.
    next(Path(warehouse.root).rglob("part=2")).joinpath("broken.parquet").write_text(
        "not Parquet"
    )
    update = Update(F.col("part") <= 2, {"note": F.lit("updated")})
    version = table.replace_where(
        F.col("part") == 2, make_df(spark, NOTES_SCHEMA, (3, 1, "new")), update
    )
    assert (version.deleted, version.updated, version.inserted) == (1, 2, 1)
    assert collect_sorted_rows(table.read()) == [
        (None, 4, "old"),
        (1, 1, "updated"),
        (1, 2, "updated"),
        (3, 1, "new"),
    ]


@given(
    rows=st.lists(
        st.tuples(*[st.none() | st.integers(-1, 2)] * 2), min_size=4, max_size=12
    )
)
def test_replace_where_is_idempotent(spark, rows):
    old_rows = [(*row, "old") for row in rows]
    new_rows = [(part, row_id, "new") for part, row_id in rows if row_id == 1]
    table = Warehouse.scratch(spark).table(NOTES_SPEC)
    table.append(make_df(spark, NOTES_SCHEMA, *old_rows))
    for _ in range(2):
        table.replace_where(F.col("id") > 0, make_df(spark, NOTES_SCHEMA, *new_rows))
    retained_rows = [row for row in old_rows if row[1] is None or row[1] <= 0]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        make_df(spark, NOTES_SCHEMA, *retained_rows, *new_rows)
    )


def test_upsert_updates_existing_keys_and_inserts_new_keys(spark, table):
    version = table.upsert(
        make_df(spark, NOTES_SCHEMA, (1, 2, "new"), (1, 5, "new"), (None, 4, "new")),
        ["part", "id"],
    )
    assert (version.updated, version.inserted) == (2, 1)
    assert collect_sorted_rows(table.read(), "id", "note") == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
        (4, "new"),
        (5, "new"),
    ]


def test_upsert_moves_row_across_partitions(spark, table):
    table.upsert(
        make_df(spark, NOTES_SCHEMA, (2, 1, "moved")), ["id"], rows_can_move=True
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 4, "old"),
        (1, 2, "old"),
        (2, 1, "moved"),
        (2, 3, "old"),
    ]


@pytest.mark.parametrize(
    "load",
    [
        pytest.param(lambda table, df: table.append(df), id="append"),
        pytest.param(lambda table, df: table.full_refresh(df), id="full_refresh"),
        pytest.param(
            lambda table, df: table.replace_where(F.col("id") == 1, df),
            id="replace_where",
        ),
        pytest.param(lambda table, df: table.upsert(df, ["id"]), id="upsert"),
    ],
)
def test_failed_load_is_atomic_and_retryable_without_cleanup(spark, table, load):
    df = make_df(spark, NOTES_SCHEMA, (1, 1, "new"))
    with pytest.raises(Exception, match="made-up fault"):
        load(table, with_failing_row(df))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS
    load(table, df)
    assert collect_sorted_rows(table.read().filter("note = 'new'")) == [(1, 1, "new")]


def test_retried_tasks_write_each_row_exactly_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up fault")

    df = spark.range(1000, numPartitions=2).withColumn("part", F.col("id") % 3)
    table = warehouse.table(TableSpec("unpartitioned", NOTES_SPEC.schema))
    assert (
        table.append(df.mapInArrow(fail_on_first_attempt, df.schema)).inserted == 1000
    )
    assert collect_sorted_rows(table.read(), "id") == collect_sorted_rows(df, "id")


def test_stale_writer_cannot_overwrite_concurrent_commit(
    spark, warehouse, table, monkeypatch
):
    stale_version = table.version()
    warehouse.table(NOTES_SPEC).append(make_df(spark, NOTES_SCHEMA, (7, 7, "first")))
    monkeypatch.setattr(table, "version", lambda: stale_version)
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, NOTES_SCHEMA, (8, 8, "second")))
    assert collect_sorted_rows(warehouse.table(NOTES_SPEC).read()) == [
        *EXISTING_ROWS,
        (7, 7, "first"),
    ]


def test_reads_are_snapshot_isolated_when_table_is_refreshed_from_itself(table):
    original_df = table.read()
    table.full_refresh(original_df.withColumn("note", F.lit("new")))
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(table.read(version=1))
        == EXISTING_ROWS
    )
    assert collect_sorted_rows(table.read().select("note").distinct()) == [("new",)]


def test_finds_latest_version_for_any_history_length(warehouse):
    versions_dir = Path(warehouse.root, NOTES_SPEC.name, "versions")
    versions_dir.mkdir(parents=True)
    for version_number in range(1, 35):
        (versions_dir / f"{version_number:010d}.json").write_text(
            json.dumps({"number": version_number})
        )
        assert warehouse.table(NOTES_SPEC).version().number == version_number


def test_replaced_folders_are_listed_as_unused_but_not_deleted(spark, table):
    table.replace_where(F.col("part") == 1, make_df(spark, NOTES_SCHEMA, (1, 1, "new")))
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=1"]
    table.full_refresh(make_df(spark, NOTES_SCHEMA, (1, 1, "newer")))
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]


def test_unused_folders_excludes_retained_versions(spark, table):
    table.replace_where(F.col("part") == 1, make_df(spark, NOTES_SCHEMA, (1, 1, "new")))
    table.full_refresh(make_df(spark, NOTES_SCHEMA, (1, 1, "newer")))
    [unused_folder] = table.unused_folders(keep_versions=2)
    assert [
        any(unused_folder in unquote(file) for file in table.read(n).inputFiles())
        for n in (1, 2, 3)
    ] == [1, 0, 0]
    assert table.unused_folders(keep_versions=3) == []


def test_writes_one_file_per_small_partition_regardless_of_task_count(spark, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.append(spark.range(400, numPartitions=8).selectExpr("id", "id % 2 AS part"))
    assert len(table.read().inputFiles()) == 2


def test_sort_by_orders_rows_across_files(spark, warehouse):
    table = warehouse.table(
        TableSpec("sorted", NOTES_SPEC.schema, slice_by="id DIV 1000", sort_by=["id"])
    )
    table.append(spark.range(500).select((F.col("id") * 37 % 500).alias("id")))
    files = sorted(Path(warehouse.root).rglob("*.parquet"))
    assert [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ] == list(range(500))
    assert table.read().columns == NOTES_SPEC.schema.names


def test_catalog_table_reflects_current_version(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), "reporting").table(NOTES_SPEC)
    table.append(make_df(spark, NOTES_SCHEMA, *EXISTING_ROWS))
    assert collect_sorted_rows(spark.table("reporting.notes")) == EXISTING_ROWS
    table.replace_where(F.col("id") > 1, make_df(spark, NOTES_SCHEMA, (2, 9, "new")))
    assert collect_sorted_rows(spark.table("spark_catalog.reporting.notes")) == [
        (1, 1, "old"),
        (2, 9, "new"),
    ]
    table.full_refresh(make_df(spark, NOTES_SCHEMA))
    assert spark.table("reporting.notes").dtypes == table.read().dtypes
    assert spark.table("reporting.notes").isEmpty()


def test_catalog_table_excludes_files_from_replaced_loads(spark, warehouse):
    table = Warehouse(spark, warehouse.root, "refreshed").table(NOTES_SPEC)
    table.append(make_df(spark, NOTES_SCHEMA, *EXISTING_ROWS))
    table.full_refresh(make_df(spark, NOTES_SCHEMA, (1, 8, "new")))
    table.append(make_df(spark, NOTES_SCHEMA, (None, 9, "new")))
    catalog_df = spark.table("refreshed.notes")
    assert collect_sorted_rows(catalog_df) == [(None, 9, "new"), (1, 8, "new")]
    assert sorted(catalog_df.inputFiles()) == sorted(table.read().inputFiles())


def test_file_system_create_does_not_overwrite_existing_file(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = str(tmp_path / "folder" / "note.json")
    fs.create(path, "é".encode())
    with pytest.raises(FileExistsError):
        fs.create(path, b"other")
    assert (fs.read_text(path), fs.names_in(str(tmp_path / "folder"))) == (
        "é",
        ["note.json"],
    )
