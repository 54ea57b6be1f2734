"""Versioned Parquet tables with atomic commits.

Spark cannot merge into a Parquet table or overwrite one that it is reading. Each save therefore writes to a new folder,
commits a small numbered manifest listing the table's current folders, and finally updates the catalog::

    <inventory>/<table>/data-<id>/[part=<n>/]...   data from one save: the full table or the affected partitions
    <inventory>/<table>/_versions/<n>.json         manifest: current folders, schema and committed steps

The manifests are the source of truth. A write that fails before its manifest exists is never visible, and a session
with an empty catalog can recover every table from storage. Each table must have one writer at a time.
"""

from __future__ import annotations

import json
import re
import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesounder.functions.columns import coalesce_zero
from lakesounder.inventory.partitioning import Partitioning, choose_partition_count
from lakesounder.scaling.frames import create_local_df
from lakesounder.scaling.scratch import PARQUET_CODEC, scratch_folder
from lakesounder.sources.catalog import quoted
from lakesounder.sources.storage import ManagedFolder, StoragePath

DEFAULT_DATABASE = "dataops"
DEFAULT_RETENTION = timedelta(days=7)

# Once a partition has this many folders, the next append compacts it.
MAX_FOLDERS_PER_PARTITION = 8

_OWNER_PROPERTY = "lakesounder.folder"
_PARTITION_COLUMN = "part"
_BYTES_PER_ROW = 32

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class Step(NamedTuple):
    """Idempotency key for a unit of work, such as a streaming micro-batch. A table applies each step at most once."""

    writer: str
    number: int


class ConcurrentSaveError(RuntimeError):
    """Raised when a save is not applied because another writer committed to the table first."""


class _DataFolder(NamedTuple):
    """Output of a single save for one partition, or for an entire unpartitioned table."""

    save: str
    partition: int | None = None
    bytes: int = 0

    @property
    def path(self) -> str:
        return (
            self.save
            if self.partition is None
            else f"{self.save}/{_PARTITION_COLUMN}={self.partition}"
        )


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    saved_at: float = 0.0
    # None if the table does not exist.
    schema: dict | None = None
    folders: Sequence[_DataFolder] = ()
    # Partition count passed to the table's ``Partitioning``; 0 if unpartitioned.
    partitions: int = 0
    steps: dict[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> _TableVersion:
        fields = json.loads(text)
        # Legacy manifests reference a single folder.
        legacy_folder = fields.pop("data_folder", None)
        folders = fields.pop("folders", [[legacy_folder]] if legacy_folder else [])
        return cls(folders=[_DataFolder(*folder) for folder in folders], **fields)

    @property
    def saves(self) -> set[str]:
        return {folder.save for folder in self.folders}


class Inventory:
    """A folder of versioned tables, registered in the session catalog under ``database``.

    Superseded data is kept for ``retention`` so that in-flight queries can still read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str = DEFAULT_DATABASE,
        retention: timedelta = DEFAULT_RETENTION,
    ) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, folder).qualified()
        self.database = database
        self.retention = retention
        self._tables: dict[str, SavedTable] = {}
        self._lock = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Inventory:
        """Create an empty inventory for a one-off report, on shared scratch storage with a unique database name."""
        return cls(
            spark,
            scratch_folder(spark, "inventory").uri,
            f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}",
        )

    def reopened(self) -> Inventory:
        """Return a new instance of this inventory with no cached state, as a new process would see it."""
        return Inventory(self.spark, self.folder, self.database, self.retention)

    def table(self, name: str) -> SavedTable:
        """Return a handle to the named table, which may not exist yet."""
        with self._lock:
            if name not in self._tables:
                self._tables[name] = SavedTable(self, name)
            return self._tables[name]

    def expired_folders(self) -> list[str]:
        """List the expired folders of all tables. See ``SavedTable.expired_folders``."""
        table_names = sorted(StoragePath(self.spark, self.folder).child_names())
        return [
            folder
            for name in table_names
            for folder in self.table(name).expired_folders()
        ]


class SavedTable:
    """A versioned table in an inventory. The first save creates the table and, if needed, the inventory's database.

    Once a table is saved with a ``Partitioning``, later calls must pass one that assigns rows to the same partitions.
    """

    def __init__(self, inventory: Inventory, name: str) -> None:
        self.inventory = inventory
        self.name = name
        self.sql_name = quoted(inventory.database, name)
        self._spark = inventory.spark
        self._folder = StoragePath(inventory.spark, f"{inventory.folder}/{name}")
        self._known = _TableVersion()
        self._written: dict[str, ManagedFolder] = {}
        self._superseded_at: dict[str, float] = {}

    def exists(self) -> bool:
        return self._current().schema is not None

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later saves do not affect it within the retention period."""
        version = self._current()
        if version.schema is None:
            raise LookupError(
                f"The inventory at {self.inventory.folder} has no table {self.name}"
            )
        return self._rows_of(version, version.folders)

    def read_near(self, rows: DataFrame, partitioning: Partitioning) -> DataFrame:
        """Read only the partitions that a merge of ``rows`` would read."""
        version = self._current()
        if not version.partitions:
            return self.read()
        row_counts = _count_rows_per_partition(rows, partitioning, version.partitions)
        return self._rows_of(
            version, _get_affected_folders(version, partitioning, row_counts)
        )

    def last_step(self, writer: str) -> int | None:
        """Return the writer's last committed step number, or None if it has none."""
        return self._current().steps.get(writer)

    def includes(self, step: Step) -> bool:
        last_committed = self.last_step(step.writer)
        return last_committed is not None and step.number <= last_committed

    def create_if_absent(self, rows: DataFrame) -> bool:
        """Create the table from ``rows`` if it does not exist. Return whether it was created."""
        if self.exists():
            self.register()
            return False
        self.replace(rows)
        return True

    def replace(
        self,
        rows: DataFrame,
        step: Step | None = None,
        partitioning: Partitioning | None = None,
    ) -> None:
        """Overwrite the table's data and schema with those of ``rows``."""
        base = self._current()
        self._save(
            _TableVersion(base.number, steps=base.steps), rows, None, step, partitioning
        )

    def rebuild(self, rows: DataFrame) -> None:
        """Atomically ``drop`` and ``replace`` the table. The old table is unchanged until the new rows are written."""
        self._save(_TableVersion(self._current().number), rows, None, None, None)

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: MergeFunction,
        step: Step | None = None,
        partitioning: Partitioning | None = None,
        near: DataFrame | None = None,
    ) -> None:
        """Save ``merge_fn(existing rows, source_df)``. A missing table is treated as empty, with the source schema.

        With a partitioning, only the partitions affected by ``source_df`` (or by ``near``, if given) are merged and
        rewritten. If ``step`` is already committed nothing is written, so even an additive merge is safe
        to retry.
        """
        self._save(self._current(), source_df, merge_fn, step, partitioning, near)

    def extend(
        self,
        rows: DataFrame,
        merge_fn: MergeFunction,
        step: Step,
        partitioning: Partitioning,
    ) -> None:
        """Append rows as new folders, compacting with a ``merge`` once a partition has too many folders."""
        self._save(self._current(), rows, merge_fn, step, partitioning, may_add=True)

    def append(self, rows: DataFrame) -> None:
        """Append rows in place to an unpartitioned table. Not atomic: retries must handle a partial write."""
        if not self.create_if_absent(rows):
            (folder,) = self._current().folders
            rows.to(self.read().schema).write.mode("append").parquet(
                f"{self._folder.uri}/{folder.path}"
            )
            self._spark.catalog.refreshTable(self.sql_name)

    def drop(self) -> None:
        """Drop the table and its committed steps so that the next save starts fresh. Data files are not deleted."""
        base = self._current()
        if base.schema is None:
            self.register()
        else:
            self._commit(_TableVersion(base.number + 1))

    def expired_folders(self) -> list[str]:
        """List the data folders that no retained version references. They are safe to delete while no save is running.

        A process only cleans up folders that it wrote. The inventory's owner is responsible for deleting the rest.
        """
        version = self._current()
        cutoff = time.time() - self.inventory.retention.total_seconds()
        retained = version.saves
        while version.number > 1 and version.saved_at > cutoff:
            version = _TableVersion.parse(
                self._version_file(version.number - 1).read_text()
            )
            retained |= version.saves
        names = sorted(self._folder.child_names())
        return [
            f"{self._folder.uri}/{name}"
            for name in names
            if name.startswith("data-") and name not in retained
        ]

    def register(self) -> None:
        """Sync the catalog with storage. Every save does this; a read-only session should call it once.

        A partitioned table is registered as a view, the only catalog object that can switch many folders atomically.
        """
        version = self._current()
        existing_type = self._catalog_entry()
        table_type = version.schema and ("VIEW" if version.partitions else "TABLE")
        schema = version.schema and StructType.fromJson(version.schema)
        location = table_type == "TABLE" and _quote_sql_string(
            f"{self._folder.uri}/{version.folders[0].path}"
        )
        if (
            existing_type == table_type == "TABLE"
            and self._spark.table(self.sql_name).schema.toDDL() == schema.toDDL()
        ):
            self._spark.sql(f"ALTER TABLE {self.sql_name} SET LOCATION {location}")
            return
        if existing_type and not existing_type == table_type == "VIEW":
            self._spark.sql(f"DROP {existing_type} {self.sql_name}")
        if not table_type:
            return
        if not existing_type:
            database = quoted(self.inventory.database)
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(self.inventory.folder)}"
            )
        properties = f"TBLPROPERTIES ({_quote_sql_string(_OWNER_PROPERTY)} = {_quote_sql_string(self._folder.uri)})"
        if table_type == "VIEW":
            self._spark.sql(
                f"CREATE OR REPLACE VIEW {self.sql_name} {properties} AS {self._select(version, schema)}"
            )
        else:
            columns = schema.toDDL()
            self._spark.sql(
                f"CREATE TABLE {self.sql_name} ({columns}) USING parquet LOCATION {location} {properties}"
            )

    def _select(self, version: _TableVersion, schema: StructType) -> str:
        if not version.folders:
            nulls = (
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
                for column in schema
            )
            return f"SELECT {', '.join(nulls)} LIMIT 0"
        folder_glob = "{" + ",".join(folder.path for folder in version.folders) + "}"
        return f"SELECT * FROM {quoted('parquet', f'{_escape_glob(self._folder.uri)}/{folder_glob}')}"

    def _save(
        self,
        base: _TableVersion,
        source_df: DataFrame,
        merge_fn: MergeFunction | None,
        step: Step | None,
        partitioning: Partitioning | None,
        near: DataFrame | None = None,
        may_add: bool = False,
    ) -> None:
        if step and self.includes(step):
            self.register()
            return
        self._catalog_entry()
        num_partitions, affected_folders = self._affected(
            base, source_df if near is None else near, partitioning
        )
        max_folders = max(
            Counter(folder.partition for folder in affected_folders).values(), default=0
        )
        if merge_fn is None or (
            may_add
            and num_partitions == base.partitions
            and max_folders < MAX_FOLDERS_PER_PARTITION
        ):
            rows, affected_folders = source_df, []
        else:
            rows = merge_fn(
                (
                    self._rows_of(base, affected_folders)
                    if base.schema
                    else source_df.limit(0)
                ),
                source_df,
            )
        if base.schema:
            rows = rows.to(StructType.fromJson(base.schema))

        folders = [
            *(set(base.folders) - set(affected_folders)),
            *self._write(rows, partitioning, num_partitions),
        ]
        steps = base.steps | {step.writer: step.number} if step else base.steps
        schema = rows.schema.toNullable().jsonValue()
        self._commit(
            _TableVersion(
                base.number + 1, 0.0, schema, sorted(folders), num_partitions, steps
            )
        )

    def _affected(
        self, base: _TableVersion, rows: DataFrame, partitioning: Partitioning | None
    ) -> tuple[int, Sequence[_DataFolder]]:
        """Return the partition count after saving ``rows`` and the folders that the save must rewrite."""
        if partitioning is None:
            return 0, base.folders
        if partitioning.known is not None:
            return 1, (
                _get_affected_folders(base, partitioning, partitioning.known)
                if base.partitions
                else base.folders
            )
        if not base.partitions:
            return (
                choose_partition_count(self._spark, rows.count() * _BYTES_PER_ROW),
                base.folders,
            )
        row_counts = _count_rows_per_partition(rows, partitioning, base.partitions)
        estimated_bytes = max(
            sum(folder.bytes for folder in base.folders),
            row_counts.total() * _BYTES_PER_ROW,
        )
        if (
            num_partitions := choose_partition_count(self._spark, estimated_bytes)
        ) > base.partitions:
            return num_partitions, base.folders
        return base.partitions, _get_affected_folders(base, partitioning, row_counts)

    def _write(
        self, rows: DataFrame, partitioning: Partitioning | None, num_partitions: int
    ) -> list[_DataFolder]:
        target = self._folder.new_folder("data")
        self._written[target.name] = target
        if partitioning is None:
            rows.write.parquet(target.uri, compression=PARQUET_CODEC)
            return [_DataFolder(target.name)]
        partitioned_df = rows.withColumn(
            _PARTITION_COLUMN, coalesce_zero(partitioning.number(num_partitions))
        )
        if partitioning.known is None:
            # Rebalance to avoid small files: otherwise every task would write a file to each of many partitions.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            target.uri, compression=PARQUET_CODEC
        )
        part_ids = {
            name: name.removeprefix(f"{_PARTITION_COLUMN}=")
            for name in target.child_names()
            if name.startswith(_PARTITION_COLUMN)
        }
        return [
            _DataFolder(target.name, int(part_id), (target / name).size())
            for name, part_id in part_ids.items()
        ]

    def _catalog_entry(self) -> str | None:
        """Return the registered type (TABLE or VIEW), if any. Raise if the entry does not belong to this inventory."""
        if not self._spark.catalog.tableExists(self.sql_name):
            return None
        owner = self._spark.sql(
            f"SHOW TBLPROPERTIES {self.sql_name} ({_quote_sql_string(_OWNER_PROPERTY)})"
        ).collect()[0]
        if owner["value"] != self._folder.uri:
            raise ValueError(
                f"{self.sql_name} exists and does not belong to the inventory at {self.inventory.folder}"
            )
        return (
            "VIEW"
            if self._spark.catalog.getTable(self.sql_name).tableType == "VIEW"
            else "TABLE"
        )

    def _commit(self, version: _TableVersion) -> None:
        version = replace(version, saved_at=time.time())
        try:
            self._version_file(version.number).create_with_text(
                json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentSaveError(
                f"{self.sql_name} already has a version {version.number}"
            ) from error
        self._known = version
        self.register()
        for name in self._written.keys() - version.saves:
            age = version.saved_at - self._superseded_at.setdefault(
                name, version.saved_at
            )
            if age >= self.inventory.retention.total_seconds():
                self._written.pop(name).remove()
                del self._superseded_at[name]

    def _current(self) -> _TableVersion:
        # Version numbers are contiguous, so exponential search finds the latest without listing the directory.
        number, stride = self._known.number, 1
        while stride:
            if self._version_file(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != self._known.number:
            self._known = _TableVersion.parse(self._version_file(number).read_text())
        return self._known

    def _version_file(self, number: int) -> StoragePath:
        return self._folder / f"_versions/{number:010d}.json"

    def _rows_of(
        self, version: _TableVersion, folders: Sequence[_DataFolder]
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        root = _escape_glob(self._folder.uri)
        if not folders:
            return create_local_df(self._spark, [], schema.toDDL())
        return self._spark.read.schema(schema).parquet(
            *(f"{root}/{folder.path}" for folder in folders)
        )


def _count_rows_per_partition(
    rows: DataFrame, partitioning: Partitioning, num_partitions: int
) -> Counter[int]:
    return Counter(
        dict(
            rows.groupBy(coalesce_zero(partitioning.number(num_partitions)))
            .count()
            .collect()
        )
    )


def _get_affected_folders(
    version: _TableVersion, partitioning: Partitioning, source_partitions: Iterable[int]
) -> list[_DataFolder]:
    affected_partitions = partitioning.within_reach(
        {folder.partition for folder in version.folders}, source_partitions
    )
    return [
        folder for folder in version.folders if folder.partition in affected_partitions
    ]


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
