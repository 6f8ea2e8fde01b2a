"""Tests that streaming results are unaffected by arrival order, batching, restarts and failures."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from opsmetrics.catalog import QUERIES
from opsmetrics.sources.readers import stream_table
from opsmetrics.sources.schemas import SOURCE_SCHEMAS
from opsmetrics.sources.warehouse import Table
from opsmetrics.specs import load_spec_sql
from opsmetrics.streaming import movements
from opsmetrics.streaming.sinks import start_append_sink, read_appended
from tests.odd_tables import generate_edge_case_records
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_records,
    collect_sorted_rows,
    force_shuffle_partitions,
)

STREAMED_TABLES = {
    "stream_adt_visit_tallies": "adt_events",
    "stream_bed_board": "adt_events",
    "stream_admit_discharge_pairs": "adt_events",
    "stream_emergency_arrivals": "adt_events",
    "stream_imaging_hours": "billing_transactions",
    "stream_cumulative_units": "billing_transactions",
    "stream_denials_worklist": "denials_source",
    "stream_ar_aging_totals": "ar_history",
}
EVENT_COLUMNS = "event_id event_subtype event_datetime"


def append_source_file(folder: Path, table_name: str, records) -> None:
    """Append the records to a source table as a new Parquet file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(SOURCE_SCHEMAS[table_name], records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_edge_case_tables_except(folder: Path, streamed_table: str) -> list[dict]:
    """Write every edge-case table except the streamed one, and return that table's records."""
    tables = generate_edge_case_records(seed=5)
    for table_name in tables.keys() - {streamed_table}:
        append_source_file(folder, table_name, tables[table_name])
    return tables[streamed_table]


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_matches_sql_after_each_restart(spark, tmp_path, warehouse, name, table):
    records = write_edge_case_tables_except(tmp_path, table)
    for batch in (records[2::3], records[0::3], [], records[1::3]):
        append_source_file(tmp_path, table, batch)
        assert_matches_sql(
            QUERIES[name](spark, str(tmp_path), into=warehouse),
            load_spec_sql(name),
            str(tmp_path),
        )


@pytest.mark.parametrize(
    "name", ["stream_adt_visit_tallies", "stream_cumulative_units"]
)
def test_batch_replay_is_idempotent_after_crash_before_checkpoint_commit(
    spark, tmp_path, warehouse, monkeypatch, name
):
    table_name = STREAMED_TABLES[name]
    original_upsert = Table.upsert
    records = write_edge_case_tables_except(tmp_path, table_name)
    append_source_file(tmp_path, table_name, records[0::2])
    QUERIES[name](spark, str(tmp_path), into=warehouse)
    append_source_file(tmp_path, table_name, records[1::2])

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise RuntimeError("made-up fault")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up fault"
    ):
        patch.setattr(Table, "upsert", upsert_and_crash)
        QUERIES[name](spark, str(tmp_path), into=warehouse)
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path), into=warehouse),
        load_spec_sql(name),
        str(tmp_path),
    )


def test_unmatched_admission_is_paired_when_discharge_arrives(
    spark, tmp_path, warehouse
):
    def ingest_and_get_pairs(*events) -> list[tuple]:
        append_source_file(
            tmp_path, "adt_events", make_records(EVENT_COLUMNS, *events, visit_id="V")
        )
        pairs_df = QUERIES["stream_admit_discharge_pairs"](
            spark, str(tmp_path), into=warehouse
        )
        return collect_sorted_rows(pairs_df, "admit_event_id", "discharge_event_id")

    admission = (1, "Admit", "2024-03-01 12:00")
    assert ingest_and_get_pairs(
        admission, admission, (2, "Discharge", "2024-03-31 12:00:01")
    ) == [(1, None)]
    assert ingest_and_get_pairs(admission, (3, "Discharge", "2024-03-31 12:00")) == [
        (1, 3)
    ]
    assert collect_sorted_rows(
        read_appended(warehouse, movements.ADMISSION_PAIRS), "discharge_event_id"
    ) == [(None,), (3,)]


def test_pairs_for_skewed_visit_and_day_are_distributed_across_tasks(
    spark, tmp_path, warehouse
):
    events = [
        (n, "Admit" if n < 40 else "Discharge", "2024-03-01 12:00") for n in range(80)
    ]
    append_source_file(
        tmp_path, "adt_events", make_records(EVENT_COLUMNS, *events, visit_id="V")
    )
    with force_shuffle_partitions(spark, 8):
        pairs_df = QUERIES["stream_admit_discharge_pairs"](
            spark, str(tmp_path), into=warehouse
        )
    stored_df = read_appended(warehouse, movements.ADMISSION_PAIRS)
    assert pairs_df.count() == 40 * 40
    assert (
        max(
            row["count"]
            for row in stored_df.groupBy("_metadata.file_name").count().collect()
        )
        < 40 * 40 / 3
    )


def test_pairing_deduplicates_events_without_state_store(spark, tmp_path, warehouse):
    stay_events = [
        (1, "Admit", "2024-03-01 12:00"),
        (2, "Discharge", "2024-03-02 12:00"),
    ]
    for _ in range(2):
        append_source_file(
            tmp_path,
            "adt_events",
            make_records(EVENT_COLUMNS, *stay_events, *stay_events, visit_id="V"),
        )
    events_df = stream_table(spark, str(tmp_path), "adt_events", files_per_batch=1)
    query = movements.start_admission_pairs(events_df, warehouse)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[], []]
    assert collect_sorted_rows(
        warehouse.table(movements.STAY_EVENTS).read(), "event_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        movements.admission_pairs(warehouse), "admit_event_id", "discharge_event_id"
    ) == [(1, 2)]


@pytest.mark.parametrize("last_written", ["stay_events", "admission_pairs"])
def test_pairing_recovers_without_duplicates_from_crash_after_either_write(
    spark, tmp_path, warehouse, monkeypatch, last_written
):
    run_pairs_query = QUERIES["stream_admit_discharge_pairs"]
    original_append = Table.append
    first_batch = [
        (1, "Admit", "2023-01-31 12:00"),
        (4, "Discharge", "9999-12-31 12:00"),
    ]
    second_batch = [
        (2, "Discharge", "2023-03-02 12:00"),
        (3, "Admit", "9999-12-01 12:00"),
    ]
    append_source_file(
        tmp_path, "adt_events", make_records(EVENT_COLUMNS, *first_batch, visit_id="V")
    )
    run_pairs_query(spark, str(tmp_path), into=warehouse)
    append_source_file(
        tmp_path, "adt_events", make_records(EVENT_COLUMNS, *second_batch, visit_id="V")
    )

    def append_and_crash(table, rows, tag=None):
        version = original_append(table, rows, tag)
        if table.spec.name == last_written:
            raise RuntimeError("made-up fault")
        return version

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up fault"
    ):
        patch.setattr(Table, "append", append_and_crash)
        run_pairs_query(spark, str(tmp_path), into=warehouse)
    recovered_df = run_pairs_query(spark, str(tmp_path), into=warehouse)
    assert collect_sorted_rows(
        recovered_df, "admit_event_id", "discharge_event_id"
    ) == [(1, 2), (3, 4)]


def test_pairing_rejects_warehouse_with_pairs_but_no_stay_events(
    spark, tmp_path, warehouse
):
    append_source_file(tmp_path, "adt_events", [])
    events_df = stream_table(spark, str(tmp_path), "adt_events")
    start_append_sink(
        events_df.select("visit_id"), warehouse, movements.ADMISSION_PAIRS, None
    ).awaitTermination()
    with pytest.raises(ValueError, match="new warehouse"):
        movements.start_admission_pairs(events_df, warehouse)


def test_events_are_deduplicated_within_partitions_before_shuffle(spark, monkeypatch):
    duplicates_df = spark.range(6000, numPartitions=2).selectExpr("id % 3 AS event_id")
    monkeypatch.setattr(type(duplicates_df), "dropDuplicates", lambda df, keys: df)
    assert collect_sorted_rows(
        movements.first_deliveries(duplicates_df, "event_id")
    ) == [(0,), (0,), (1,), (1,), (2,), (2,)]


def test_single_room_update_rewrites_one_partition(spark, tmp_path, warehouse):
    def ingest_and_get_folders(*rooms: int, event_datetime: str) -> set[str]:
        events = [(room, f"R{room}", "Admit", event_datetime) for room in rooms]
        append_source_file(
            tmp_path,
            "adt_events",
            make_records("event_id room_id event_subtype event_datetime", *events),
        )
        movements.start_bed_states(
            stream_table(spark, str(tmp_path), "adt_events"), warehouse
        ).awaitTermination()
        return set(warehouse.table(movements.BED_STATES).version().folders)

    initial_folders = ingest_and_get_folders(
        *range(200), event_datetime="2024-06-10 10:00"
    )
    assert (
        len(initial_folders) == 16
        and len(
            initial_folders
            - ingest_and_get_folders(7, event_datetime="2024-06-11 10:00")
        )
        == 1
    )


def test_running_bed_state_stream_ignores_late_older_event(spark, tmp_path, warehouse):
    append_source_file(
        tmp_path,
        "adt_events",
        make_records(EVENT_COLUMNS, (1, "Discharge", "2024-06-11 10:00"), room_id="R"),
    )
    original_conf = spark.conf.getAll
    query = movements.start_bed_states(
        stream_table(spark, str(tmp_path), "adt_events"), warehouse, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_source_file(
            tmp_path,
            "adt_events",
            make_records(EVENT_COLUMNS, (2, "Admit", "2024-01-01 10:00"), room_id="R"),
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse.table(movements.BED_STATES).read(), "bed_state", "last_event_id"
    ) == [("empty", 1)]
    assert spark.conf.getAll == original_conf
