"""Helpers for running Arrow and NumPy code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsmetrics.llm.arrays import batch_by_size
from opsmetrics.session import get_shared_dir
from opsmetrics.sources.files import HadoopFileSystem

SLICE_BYTES = 1 << 20

# The columns of one output batch in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it so that executors can import it without installing it."""
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    fs = HadoopFileSystem(spark)
    temp_dir = fs.qualified(fs.temporary_folder(get_shared_dir(spark)))
    zip_path = f"{temp_dir}/{temp_dir.rpartition('/')[2]}.zip"
    fs.create(zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. ``func`` yields the columns of each output batch."""
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(list(columns), schema=schema) for columns in func(batches)
        ),
        ddl,
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    size_column: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded slices of each partition (see ``slices``)."""
    return map_partitions(
        df, lambda batches: map(func, slices(batches, size_column, max_bytes)), ddl
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must ensure that groups fit in memory."""
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(pa.Table.from_batches(batches)):
            yield pa.record_batch(list(columns), schema=schema)

    return df.groupBy(*keys).applyInArrow(process_group, ddl)


def slices(
    batches: Iterable[pa.RecordBatch], size_column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in the string or binary column ``size_column``.

    A row that exceeds the limit is yielded intact as its own slice.
    """
    for batch in batches:
        for row_slice in batch_by_size(
            pc.binary_length(batch[size_column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
