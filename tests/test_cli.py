"""Tests for the CLI, run in-process with the shared Spark session."""

from __future__ import annotations

from pathlib import Path

import pytest

from opsmetrics.catalog import LOADS, QUERIES, TARGET_TABLES
from opsmetrics.cli import main
from opsmetrics.plans.census.history import CENSUS_HISTORY
from opsmetrics.plans.denials.fact import DENIAL_FACT
from opsmetrics.plans.loading import METRIC_VALUES
from opsmetrics.sources.readers import JdbcSource, Sources, read_table
from tests.odd_tables import generate_edge_case_records
from tests.support import make_df, collect_sorted_rows, write_sources


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("odd") / "raw tables",
        **generate_edge_case_records(seed=8),
    )


@pytest.fixture
def load(folder, warehouse):
    """Return a function that runs the ``load`` command with a fixed run time and returns its exit code."""
    common_args = [
        "--sources",
        folder,
        "--warehouse",
        warehouse.root,
        "--run-time",
        "2024-06-11T23:50",
    ]
    return lambda *args: main(["load", *common_args, *args])


def test_list_describes_every_load_and_query(capsys):
    assert main(["list"]) == 0
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == [*LOADS, *QUERIES]


@pytest.mark.parametrize("name", [name for name in LOADS if name != "census-late"])
def test_every_load_populates_a_target_table(load, warehouse, name):
    assert (
        load(
            name,
            *(["--loaded-through", "2024-03-31"] if name == "denials-merge" else []),
        )
        == 0
    )
    assert any(warehouse.table(spec).version().inserted for spec in TARGET_TABLES)


def test_census_late_load_replaces_subset_of_existing_history(load, warehouse):
    assert load("census-backfill") == load("census-late") == 0
    backfill_version, reload_version = (
        warehouse.table(CENSUS_HISTORY).version(number) for number in (1, 2)
    )
    assert (
        0
        < reload_version.deleted
        == reload_version.inserted
        < backfill_version.inserted
    )


def test_load_applies_run_time_and_lookback_options(load, warehouse):
    assert load("aging", "--lookback-months", "0") == 0
    months_df = (
        warehouse.table(METRIC_VALUES).read().select("metric_value_date").distinct()
    )
    assert collect_sorted_rows(months_df) == [("2024-05-01",), ("2024-06-01",)]


def test_load_reads_site_and_sources_from_config(spark, load, tmp_path):
    override_folder = write_sources(
        tmp_path / "elsewhere", denials_source=[{"bdc_id": 1, "payer_id": "9"}]
    )
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        f"site.billing_source = 3\nsources.denials_source.path = '{override_folder}/denials_source.parquet'"
    )
    assert load("denials", "--config", str(config_path), "--database", "finance") == 0
    assert collect_sorted_rows(spark.table("finance.denials"), "denial_payer_id") == [
        ("3~9",)
    ]


def test_load_ingests_only_required_jdbc_tables(
    load, folder, warehouse, tmp_path, monkeypatch
):
    # The JDBC server does not exist; stub the reader to load its tables from files.
    monkeypatch.setattr(
        JdbcSource, "read", lambda _, spark, table: read_table(spark, folder, table)
    )
    jdbc_config = (
        "{ url = 'jdbc:example://nowhere', name = 'remote', split_column = 'id' }"
    )
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        f"sources.denials_source = {jdbc_config}\nsources.adt_events = {jdbc_config}"
    )
    assert load("denials", "--config", str(config_path)) == 0
    assert sorted(path.name for path in Path(warehouse.root).iterdir()) == [
        "denials",
        "landed_denials_source",
    ]


def test_failed_load_returns_exit_code_one(spark, warehouse, tmp_path, caplog):
    make_df(spark, "bdc_id string", ("1",)).write.parquet(
        str(tmp_path / "denials_source.parquet")
    )
    assert (
        main(
            [
                "load",
                "denials",
                "--sources",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 1
    )
    assert "bdc_id is string, declared as bigint" in caplog.text
    assert "Run again with --run-time 2" in caplog.text


def test_load_rejects_missing_or_unsupported_options(load):
    with pytest.raises(SystemExit, match="loaded_through"):
        load("denials-merge")
    with pytest.raises(SystemExit, match="lookback_months"):
        load("census", "--lookback-months", "3")


def test_unused_lists_folder_of_overwritten_load(load, warehouse, capsys):
    assert (
        load("denials")
        == load("denials")
        == main(["unused", "--warehouse", warehouse.root])
        == 0
    )
    assert (
        capsys.readouterr().out.splitlines()
        == warehouse.table(DENIAL_FACT).unused_folders()
        != []
    )


def test_query_writes_result_to_output_path(spark, folder, tmp_path):
    assert (
        main(
            [
                "query",
                "ar_aging_by_payer",
                "--sources",
                folder,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report"))
    ) == collect_sorted_rows(QUERIES["ar_aging_by_payer"](spark, folder))


def test_report_reads_sources_from_config(spark, folder, tmp_path):
    cases_df = read_table(spark, folder, "visit_cases").filter("location_id = '5~100'")
    cases_df.createOrReplaceTempView("alder_cases")
    config_path = tmp_path / "site.toml"
    output_path = str(tmp_path / "report")
    config_path.write_text("sources.visit_cases.name = 'alder_cases'")
    assert (
        main(
            [
                "query",
                "labor_stats_report",
                "--sources",
                folder,
                "--config",
                str(config_path),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    run_report = QUERIES["labor_stats_report"]
    filtered_sources = {**Sources(spark, folder), "visit_cases": cases_df}
    assert (
        collect_sorted_rows(spark.read.parquet(output_path))
        == collect_sorted_rows(run_report(spark, filtered_sources))
        != collect_sorted_rows(run_report(spark, folder))
    )


@pytest.mark.parametrize(
    ("name", "day", "first_day"),
    [
        ("census_daily_summary", "census_date", "2024-06-11"),
        ("ar_aging_by_practice", "snapshot_date", "2024-04-01"),
    ],
)
def test_report_reads_loaded_warehouse_tables(
    spark, load, folder, warehouse, tmp_path, name, day, first_day
):
    assert load("census" if name.startswith("census") else "aging") == 0
    output_path = str(tmp_path / "report")
    assert (
        main(
            [
                "query",
                name,
                "--sources",
                folder,
                "--warehouse",
                warehouse.root,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), day)[0] == (first_day,)


def test_streaming_query_writes_checkpoint_to_specified_folder(
    spark, folder, tmp_path, capsys
):
    assert (
        main(
            ["query", "stream_bed_board", "--sources", folder, "--into", str(tmp_path)]
        )
        == 0
    )
    assert "occupied" in capsys.readouterr().out
    assert (tmp_path / "bed_states" / "checkpoint").is_dir()


def test_running_total_query_reads_selection_from_file(spark, folder, tmp_path):
    selection_path = tmp_path / "selection.toml"
    output_path = str(tmp_path / "totals")
    selection_path.write_text(
        "grains = ['month']\ndate_ranges = [[2024-01-30, 2024-02-02]]\nfilters.status = ['Active']"
    )
    options = [
        "--sources",
        folder,
        "--selection",
        str(selection_path),
        "--output",
        output_path,
    ]
    assert main(["query", "cumulative_units_any_filter", *options]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path), "period_end") == [
        ("2024-01-31",),
        ("2024-02-02",),
    ]
