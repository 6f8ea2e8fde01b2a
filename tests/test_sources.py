"""Tests for the file, catalog and JDBC source readers and the session's shared directory."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from opsmetrics.functions.dates import to_day
from opsmetrics.operators.rows import union_all
from opsmetrics.session import (
    CHECKPOINT_DIR,
    new_scratch_path,
    get_shared_dir,
    snapshot,
)
from opsmetrics.sources.readers import (
    CatalogSource,
    JdbcSource,
    ParquetSource,
    Sources,
    source_from_settings,
)
from opsmetrics.sources.schemas import SchemaMismatch
from tests.support import make_df, get_physical_plan, make_records, collect_sorted_rows

LINKS_SCHEMA = "child_provider_id string, parent_provider_id string"
# Dummy URL and password; the tests never open a connection.
URL = "jdbc:sqlserver://billing.example.org"
PASSWORD = "not-a-real-password"


class FakeJdbcReader:
    """Fake Spark JDBC reader that runs the generated SQL against the session's temp views."""

    def __init__(self, spark):
        self.spark, self.slices = spark, []

    def jdbc(self, url, table, predicates=("true",), properties=None):
        assert (url, properties["user"]) == (URL, "etl")
        conditions = [
            re.sub(r"\{(?:ts|d) ('.*?')\}", r"TIMESTAMP_NTZ \1", predicate)
            for predicate in predicates
        ]
        self.slices = [
            self.spark.sql(f"SELECT * FROM {table} WHERE {condition}")
            for condition in conditions
        ]
        return union_all(*self.slices)


@pytest.fixture
def read_remotely(spark):
    """Read ADT events through the fake JDBC reader, assert each row is read once, and return the partition sizes."""

    def read(events_df, split_column: str, **settings) -> list[int]:
        events_df.createOrReplaceTempView("remote_events")
        reader = FakeJdbcReader(spark)
        source = JdbcSource(
            URL,
            "remote_events",
            split_column,
            connections=4,
            options={"user": "etl"},
            **settings,
        )
        assert collect_sorted_rows(
            source.read(SimpleNamespace(read=reader), "adt_events")
        ) == collect_sorted_rows(events_df.drop("day"))
        return [partition_df.count() for partition_df in reader.slices]

    return read


def test_strict_mode_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    make_df(spark, "child_provider_id int", (1,)).write.parquet(
        str(tmp_path / "provider_links.parquet")
    )
    with pytest.raises(
        SchemaMismatch, match="child_provider_id is int.*parent_provider_id is missing"
    ):
        Sources(spark, str(tmp_path), strict=True)["provider_links"]


def test_rejects_unknown_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="romos"):
        Sources(spark, str(tmp_path), {"romos": CatalogSource("facilities.rooms")})


def test_sources_ignore_files_added_after_first_read(spark, tmp_path):
    writer = make_df(spark, LINKS_SCHEMA, ("a", "b")).write.mode("append")
    writer.parquet(str(tmp_path / "provider_links.parquet"))
    tables = Sources(spark, str(tmp_path))
    assert tables["provider_links"].count() == 1
    writer.parquet(str(tmp_path / "provider_links.parquet"))
    assert tables["provider_links"].count() == 1
    assert Sources(spark, str(tmp_path))["provider_links"].count() == 2


def test_catalog_source_conforms_to_declared_schema(spark, tmp_path):
    make_df(
        spark,
        "extra int, PARENT_PROVIDER_ID int, Child_Provider_Id string",
        (0, 7, "a"),
    ).createTempView("links")
    links_df = Sources(
        spark, str(tmp_path), {"provider_links": CatalogSource("links")}
    )["provider_links"]
    assert (links_df.columns, collect_sorted_rows(links_df)) == (
        ["child_provider_id", "parent_provider_id"],
        [("a", "7")],
    )


@pytest.mark.parametrize("split_column", ["event_id", "day", "event_datetime"])
def test_jdbc_partitions_are_balanced_despite_outliers(
    sources, read_remotely, split_column
):
    typical_rows = [(day, f"2024-03-{day:02} 02:30:00.997") for day in range(1, 31)]
    tables = sources(
        adt_events=make_records(
            "event_id event_datetime",
            (None, None),
            (-(10**15), "1900-01-01"),
            *typical_rows,
        )
    )
    events_df = tables["adt_events"].withColumn("day", to_day("event_datetime"))
    assert read_remotely(events_df, split_column) == [8, 8, 8, 8]


@pytest.mark.parametrize(
    "ids", [[], [None] * 5, [7] * 5], ids=["empty", "all null", "all equal"]
)
def test_jdbc_reads_all_rows_when_table_cannot_be_partitioned(
    sources, read_remotely, ids
):
    assert max(
        read_remotely(
            sources(adt_events=make_records("event_id", *zip(ids)))["adt_events"],
            "event_id",
        )
    ) == len(ids)


def test_explicit_jdbc_bounds_skip_quantile_query(sources, read_remotely, monkeypatch):
    monkeypatch.delattr(JdbcSource, "_quantiles")
    events_df = sources(adt_events=make_records("event_id", *zip([None, *range(10)])))[
        "adt_events"
    ]
    assert read_remotely(events_df, "event_id", bounds=[8, 2]) == [3, 6, 2]


def test_source_from_settings_selects_type_and_omits_password_from_repr(monkeypatch):
    monkeypatch.setenv("BILLING_PASSWORD", PASSWORD)
    assert source_from_settings({"path": "/data/links"}) == ParquetSource("/data/links")
    assert source_from_settings({"name": "maps.links"}) == CatalogSource("maps.links")
    jdbc_settings = {"url": URL, "name": "dbo.links", "split_column": "link_id"}
    jdbc_source = source_from_settings(
        {**jdbc_settings, "password_variable": "BILLING_PASSWORD"}
    )
    assert jdbc_source.options == {"password": PASSWORD}
    assert PASSWORD not in repr(jdbc_source)


def test_scratch_paths_and_snapshots_use_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get(CHECKPOINT_DIR))
    snapshot_df = snapshot(spark.range(3))
    assert "Range" not in get_physical_plan(snapshot_df)
    assert {
        spark.conf.get(CHECKPOINT_DIR) in path for path in snapshot_df.inputFiles()
    } == {True}
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,), (2,)]


def test_small_snapshot_is_broadcast_based_on_actual_size(spark):
    large_df = spark.range(10**8)
    small_df = snapshot(large_df.filter("id < 3").join(large_df.filter("id < 2"), "id"))
    assert "BroadcastHashJoin" in get_physical_plan(large_df.join(small_df, "id"))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
