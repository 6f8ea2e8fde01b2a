"""Spark session configuration and the shared directory for intermediate data."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from opsmetrics.sources.files import HadoopFileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
_STATE_STORE = "spark.sql.streaming.stateStore"
# Sorting or grouping this many narrow rows uses only a small fraction of a task's memory.
ROWS_PER_TASK = 400_000

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default codegen cache holds, so repeated loads would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs to its session, and a single class loader lets all tasks share the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Use RocksDB to keep streaming state that never expires off the JVM heap.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would require a read before every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "opsmetrics", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count targeting ``ROWS_PER_TASK`` rows each, at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(rows / ROWS_PER_TASK),
    )


def repartition_by_range(
    df: DataFrame, order_by: Sequence[str], expected_rows: int
) -> DataFrame:
    """Range-partition ``df`` on ``order_by``, with at least one partition per ``ROWS_PER_TASK`` rows.

    Only small inputs are left for AQE to coalesce, because it sizes partitions by compressed bytes, not task memory.
    """
    if expected_rows <= ROWS_PER_TASK:
        return df.repartitionByRange(*order_by)
    return df.repartitionByRange(
        estimate_num_partitions(df.sparkSession, expected_rows), *order_by
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors of the cluster share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="opsmetrics-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/opsmetrics-{uuid.uuid4().hex}"


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory. The copy survives executor loss and is deleted on application exit.

    Writes Parquet because ``checkpoint()`` would retain the plan's size estimate. Every self-join
    squares that estimate, and after about thirty iterations the multiplication alone takes minutes.
    """
    spark = df.sparkSession
    path = f"{HadoopFileSystem(spark).temporary_folder(get_shared_dir(spark))}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
