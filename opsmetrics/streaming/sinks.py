"""Streaming sinks that write to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from opsmetrics.operators.rows import align_to_schema
from opsmetrics.sources.files import HadoopFileSystem
from opsmetrics.sources.warehouse import Table, TableSpec, Warehouse


def start_upsert_sink(
    df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    keys: Sequence[str],
    trigger_interval: str | None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation in each micro-batch.

    Spark keeps the totals in its state store and emits full values rather than deltas, so replaying a batch
    after a failure is idempotent.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.table(spec).upsert(prepare(batch), keys)

    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(write_batch),
        warehouse,
        spec,
        trigger_interval,
    )


def start_append_sink(
    df: DataFrame, warehouse: Warehouse, spec: TableSpec, trigger_interval: str | None
) -> StreamingQuery:
    """Append rows using Spark's file sink, whose metadata log commits each batch exactly once."""
    writer = (
        align_to_schema(df, spec.schema)
        .writeStream.format("parquet")
        .option("path", _rows_folder(warehouse, spec))
    )
    return _start_query(writer, warehouse, spec, trigger_interval)


def start_derived_append_sink(
    df: DataFrame,
    warehouse: Warehouse,
    history_spec: TableSpec,
    get_new_rows: Callable[[DataFrame, Table], DataFrame],
    spec: TableSpec,
    derive: Callable[[DataFrame, DataFrame], DataFrame],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Store a stream's history in a table instead of Spark's state store, and append derived rows to the target.

    ``get_new_rows`` selects the batch rows not yet in the history table, which makes replays idempotent. ``derive``
    builds target rows from the new and the previously processed history rows. Each target commit is tagged with the
    history version, so after a failure between the two writes the unprocessed rows are picked up on retry.
    """
    if HadoopFileSystem(warehouse.spark).exists(_rows_folder(warehouse, spec)):
        raise ValueError(
            f"{spec.name} was written without {history_spec.name}; start its stream in a new warehouse."
        )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        history = warehouse.table(history_spec)
        target = warehouse.table(spec)
        processed_version = int(target.version().tag or 0)
        latest = history.append(get_new_rows(batch, history))
        target.append(
            derive(
                history.appended_since(processed_version),
                history.read(processed_version),
            ),
            tag=str(latest.number),
        )

    return _start_query(
        df.writeStream.foreachBatch(write_batch), warehouse, spec, trigger_interval
    )


def read_appended(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read the rows committed so far by ``start_append_sink`` or ``start_derived_append_sink``."""
    folder = _rows_folder(warehouse, spec)
    if not HadoopFileSystem(warehouse.spark).exists(folder):
        return warehouse.table(spec).read()
    return warehouse.spark.read.schema(spec.schema).parquet(folder)


def _rows_folder(warehouse: Warehouse, spec: TableSpec) -> str:
    return f"{warehouse.root}/{spec.name}/rows"


def _start_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    spec: TableSpec,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query with a trigger interval such as ``"1 minute"``; without one, process available data and stop."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/{spec.name}/checkpoint"
    ).start()
