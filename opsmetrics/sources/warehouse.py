"""Versioned Parquet target tables with atomic loads.

Plain Parquet has no transactions, and overwriting a folder deletes the old rows before the new ones
are committed. Loads therefore use copy-on-write: each writes its new or changed partitions to its own
folder, then commits a small version manifest that lists the active partition folders::

    metric_values/data/load=<id>/metric_id=11/metric_value_date=2024-04-01/part-....parquet
    metric_values/versions/0000000007.json

Readers use the latest version. A failed load commits nothing, so no rollback is needed.
Each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsmetrics.functions.columns import is_true
from opsmetrics.operators.joins import null_safe_join
from opsmetrics.operators.rows import align_to_schema, delete_where, update_where
from opsmetrics.session import new_scratch_path
from opsmetrics.sources.files import HadoopFileSystem
from opsmetrics.sources.schemas import TEXT, columns

# Maps each partition folder, relative to the table's data folder, to its row count.
PartitionFolders = Mapping[str, int]


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a target table.

    Attributes:
        name: the table's folder in the warehouse, and its name in the catalog.
        schema: the table schema.
        partition_by: date or integer partition columns.
        slice_by: SQL expression for an additional date or integer partition column, hidden from readers.
        sort_by: the sort columns within each partition.
    """

    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    slice_by: str | None = None
    sort_by: Sequence[str] = ()


@dataclass(frozen=True, eq=False)
class Update:
    """Column assignments for the existing rows that match a condition."""

    where: Column
    values: Mapping[str, Column]


@dataclass(frozen=True)
class Version:
    """A committed table snapshot, with the tag and row counts of the load that created it."""

    number: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    deleted: int = 0
    updated: int = 0
    inserted: int = 0
    tag: str | None = None


@dataclass(frozen=True)
class Warehouse:
    """A folder of target tables. If ``database`` is set, each can also be queried as ``<database>.<name>``."""

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, database: str | None = None) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark), database)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``; it is empty until its first load."""
        return Table(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows, using the catalog view ``<database>.<name>`` if it is registered."""
        name = f"{self.database}.{spec.name}"
        is_registered = self.database and self.spark.catalog.tableExists(name)
        return self.spark.table(name) if is_registered else self.table(spec).read()


class Table:
    """A partitioned Parquet table. A load rewrites only the partitions that contain changed rows."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._files = HadoopFileSystem(warehouse.spark)
        self._data = f"{warehouse.root}/{spec.name}/data"
        self._versions = f"{warehouse.root}/{spec.name}/versions"
        self._partitions = [*spec.partition_by, *(["slice"] if spec.slice_by else [])]

    def version(self, number: int | None = None) -> Version:
        """Return a committed version, by default the latest. Version 0 is the empty table."""
        if number is None:
            number = self._latest_number()
        return (
            Version(**json.loads(self._files.read_text(self._version_file(number))))
            if number
            else Version()
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, by default the latest. Later loads do not affect the result."""
        return self._rows(self.version(version).folders)

    def appended_since(self, version: int) -> DataFrame:
        """Read the rows added after ``version``. Only valid for append-only tables."""
        return self._rows(
            _exclude_folders(self.version().folders, self.version(version).folders)
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List uncommitted or superseded load and partition folders that no retained version references.

        No job deletes them. They are safe to delete when no load is running and no reader uses an older version.
        """
        if keep_versions < 1:
            raise ValueError("The current version has to be kept.")
        retained_versions = range(self._latest_number(), 0, -1)[:keep_versions]
        referenced = {
            PurePosixPath(name)
            for number in retained_versions
            for name in self.version(number).folders
        }
        ancestors = {
            PurePosixPath(),
            *(parent for folder in referenced for parent in folder.parents),
        }
        listed = {
            parent / name
            for parent in ancestors
            for name in self._files.names_in(f"{self._data}/{parent}")
        }
        return [
            f"{self._data}/{folder}"
            for folder in sorted(listed - ancestors - referenced)
            if "=" in folder.name
        ]

    def append(self, df: DataFrame, tag: str | None = None) -> Version:
        """Append ``df`` to the table."""
        base, added = self.version(), self._stage(df)
        return self._publish(
            base, {**base.folders, **added}, tag, inserted=_size(added)
        )

    def full_refresh(self, df: DataFrame, tag: str | None = None) -> Version:
        """Overwrite the whole table with ``df``."""
        base, added = self.version(), self._stage(df)
        return self._publish(
            base, added, tag, deleted=_size(base.folders), inserted=_size(added)
        )

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        update: Update | None = None,
        tag: str | None = None,
    ) -> Version:
        """Delete the rows matching ``condition``, apply ``update`` to the remaining rows, and insert ``df``.

        Matching rows are deleted even if ``df`` has no replacements for them. Conditions that use only
        ``partition_by`` columns are evaluated without scanning any data files.
        """
        base = self.version()
        deleted = self._count(base.folders, condition)
        updated = (
            self._count(base.folders, update.where & ~is_true(condition))
            if update
            else {}
        )
        folders = _exclude_folders(base.folders, deleted | updated)
        if folders_to_rewrite := [
            name
            for name in deleted | updated
            if deleted.get(name, 0) < base.folders[name]
        ]:
            retained = delete_where(self._rows(folders_to_rewrite), condition)
            folders |= self._stage(
                update_where(retained, update.where, update.values)
                if update
                else retained
            )
        added = self._stage(df)
        counts = {
            "deleted": _size(deleted),
            "updated": _size(updated),
            "inserted": _size(added),
        }
        return self._publish(base, folders | added, tag, **counts)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], rows_can_move: bool = False
    ) -> Version:
        """Update the rows that match ``df`` on ``keys`` and insert the rest. Keys must be unique in ``df``.

        Only the partitions present in ``df`` are searched for matches. Set ``rows_can_move`` to search
        all partitions when an update can move a key to another partition.
        """
        base, added = self.version(), self._stage(df)
        affected_partitions = {_get_partition_name(name) for name in added}
        candidates = [
            name
            for name in base.folders
            if rows_can_move or _get_partition_name(name) in affected_partitions
        ]
        replaced, rewritten = {}, {}
        if added and candidates:
            new_keys = self._rows(added).select(*keys)
            replaced = self._rows_per_folder(
                null_safe_join(self._scan(candidates), new_keys, keys, "left_semi")
            )
            if folders_to_rewrite := [
                name
                for name, row_count in replaced.items()
                if row_count < base.folders[name]
            ]:
                rewritten = self._stage(
                    null_safe_join(
                        self._rows(folders_to_rewrite), new_keys, keys, "left_anti"
                    )
                )
        folders = _exclude_folders(base.folders, replaced) | rewritten | added
        return self._publish(
            base,
            folders,
            None,
            updated=_size(replaced),
            inserted=_size(added) - _size(replaced),
        )

    def show_in_catalog(self, version: Version) -> None:
        """Create or update the view ``<database>.<name>`` to read ``version``, in a single catalog operation."""
        if not self._warehouse.database:
            return
        database = self._warehouse.database
        root = self._files.qualified(self._warehouse.root)
        name = f"{database}.{self.spec.name}"
        select_list = ", ".join(
            f"CAST({column.name if version.folders else 'NULL'} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.spec.schema
        )
        # Glob only the referenced loads so that readers avoid listing superseded or uncommitted ones.
        data_path = f"{root}/{self.spec.name}/data"
        loads = sorted({folder.partition("/")[0] for folder in version.folders})
        relation = f"parquet.`{data_path}/{{{','.join(loads)}}}` WITH ('basePath' = {_quote_sql_string(data_path)})"
        from_clause = f"FROM {relation} WHERE {self._folder_of_row()} IN ({', '.join(map(_quote_sql_string, version.folders))})"
        query = (
            f"SELECT {select_list} {from_clause if version.folders else 'WHERE false'}"
        )
        if self._spark.catalog.tableExists(name):
            self._spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            create_database(self._spark, database, root)
            self._spark.sql(f"CREATE VIEW {name} AS {query}")

    def _rows(self, folders: Collection[str]) -> DataFrame:
        return self._scan(folders).select(*self.spec.schema.names)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, including the hidden partition columns."""
        hidden_fields = (
            columns(load=TEXT, slice=TEXT) if self.spec.slice_by else columns(load=TEXT)
        )
        schema = StructType([*self.spec.schema, *hidden_fields])
        if not folders:
            return align_to_schema(self._spark.range(0).select(), schema).limit(0)
        paths = [f"{self._data}/{name}" for name in folders]
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
        )

    def _stage(self, df: DataFrame) -> dict[str, int]:
        """Write ``df`` to an uncommitted load folder and return the row count per partition folder."""
        load_folder = f"load=x{uuid.uuid4().hex}"
        df = align_to_schema(df, self.spec.schema)
        if self.spec.slice_by:
            df = df.withColumn("slice", F.expr(self.spec.slice_by))
        if self.spec.sort_by:
            df = df.orderBy(*self._partitions, *self.spec.sort_by)
        elif self._partitions:
            # Rebalance so that the file count depends on partition size rather than on the number of tasks.
            df = df.hint("rebalance", *self._partitions)
        df.write.partitionBy(*self._partitions).parquet(f"{self._data}/{load_folder}")
        return self._rows_per_folder(self._scan([load_folder]))

    def _count(self, folders: PartitionFolders, condition: Column) -> dict[str, int]:
        """Count the rows matching ``condition`` per folder, omitting folders with no matches."""
        if not folders:
            return {}
        try:
            matching = self._partition_values(folders).filter(condition)
        except AnalysisException:
            # The condition references non-partition columns, so fall back to a scan.
            return self._rows_per_folder(self._scan(folders).filter(condition))
        return {row["_folder"]: folders[row["_folder"]] for row in matching.collect()}

    def _partition_values(self, folders: PartitionFolders) -> DataFrame:
        """Return one row per ``_folder`` with the partition values parsed from its path."""
        folders_df = self._spark.sql(
            "SELECT explode(split(?, ' ')) AS _folder", [" ".join(folders)]
        )
        parsed = F.str_to_map("_folder", F.lit("/"), F.lit("="))
        values = {
            name: parsed[name].try_cast(self.spec.schema[name].dataType)
            for name in self.spec.partition_by
        }
        return folders_df.withColumns(values)

    def _rows_per_folder(self, df: DataFrame) -> dict[str, int]:
        counts = df.groupBy("load", *self._partitions).count()
        return dict(counts.select(F.expr(self._folder_of_row()), "count").collect())

    def _folder_of_row(self) -> str:
        """Build a SQL expression for a row's partition folder, in the format that Spark's writer uses."""
        segments = [
            f"'{name}=' || coalesce(CAST(`{name}` AS STRING), '__HIVE_DEFAULT_PARTITION__')"
            for name in ["load", *self._partitions]
        ]
        return f"concat_ws('/', {', '.join(segments)})"

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; numbers are contiguous and a stream can create many."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _version_file(self, number: int) -> str:
        return f"{self._versions}/{number:010d}.json"

    def _publish(
        self,
        base: Version,
        folders: PartitionFolders,
        tag: str | None,
        **row_counts: int,
    ) -> Version:
        """Commit a new version. Raise ``FileExistsError`` if another load has committed since ``base``."""
        version = Version(base.number + 1, folders, tag=tag, **row_counts)
        self._files.create(
            self._version_file(version.number),
            json.dumps(asdict(version), sort_keys=True).encode(),
        )
        self.show_in_catalog(version)
        return version


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database located at ``folder`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(HadoopFileSystem(spark).qualified(folder))}"
    )


def new_scratch_database_name() -> str:
    """Generate a unique database name."""
    return f"opsmetrics_{uuid.uuid4().hex}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"


def _size(folders: PartitionFolders) -> int:
    return sum(folders.values())


def _exclude_folders(
    folders: PartitionFolders, excluded: Collection[str]
) -> dict[str, int]:
    return {
        name: row_count for name, row_count in folders.items() if name not in excluded
    }


def _get_partition_name(folder: str) -> str:
    """Strip the ``load=<id>`` prefix from a partition folder."""
    return folder.partition("/")[2]
