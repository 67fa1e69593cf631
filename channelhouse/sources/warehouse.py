"""A warehouse of Parquet tables with atomic multi-table commits.

With plain Parquet, an overwrite deletes the old table before the new one exists, and a retried
append creates duplicates. Here, Spark writes each change to a new folder, and a small versioned
manifest, written last, records each table's folders and the completed job steps. Readers use the
latest manifest. Its folder paths are relative to the root, so a warehouse can be moved or copied.
Data is never deleted, and only one application may write at a time.
"""

import json
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelhouse.schemas import WAREHOUSE_TABLES
from channelhouse.sources.filesystem import Folder

# Streaming queries in the same application commit from separate threads.
_PUBLISH_LOCK = threading.Lock()
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{32}")
_MAX_TASKS = 2**22


class ConcurrentWriteError(RuntimeError):
    """Another writer changed a table while a transaction on it was open."""


class Snapshot:
    """A consistent view of all tables at one manifest version."""

    def __init__(self, spark: SparkSession, tables: dict[str, dict], root: str):
        self.spark = spark
        self.tables = dict(tables)
        self._root = root

    def folders(self, table: str) -> list[str]:
        """Return the table's Parquet folders, oldest first."""
        folders = self.tables[table]["folders"] if table in self.tables else []
        return [
            folder if ":/" in folder else f"{self._root}/{folder}" for folder in folders
        ]

    def read(self, table: str) -> DataFrame:
        return self._read(table, self.folders(table))

    def read_last_write(self, table: str) -> DataFrame:
        """Read only the rows from the table's latest append or overwrite."""
        return self._read(table, self.folders(table)[-1:])

    def highest_id(self, table: str) -> int:
        """Return the table's maximum ``id``, or 0.

        IDs increase across writes, so the scan stops at the latest write that has any.
        """
        for folder in reversed(self.folders(table)):
            max_id = self._read(table, [folder]).agg(F.max("id")).first()[0]
            if max_id is not None:
                return max(max_id, 0)
        return 0

    def _schema(self, table: str) -> StructType:
        if table in self.tables:
            return StructType.fromJson(self.tables[table]["schema"])
        if table in WAREHOUSE_TABLES:
            return StructType.fromDDL(WAREHOUSE_TABLES[table])
        raise KeyError(f"the warehouse has no table {table}")

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self._schema(table)).parquet(*folders)


class Transaction(Snapshot):
    """Changes in the making. It reads its own writes; nobody else sees them before the commit."""

    def __init__(self, spark: SparkSession, tables: dict[str, dict], root: str):
        super().__init__(spark, tables, root)
        self.changes: dict[str, dict] = {}

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._record(table, df.schema, [self._write(table, df)])
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the written rows."""
        existing_schema = self._schema(table) if table in self.tables else StructType()
        new_fields = [
            field for field in df.schema if field.name not in existing_schema.names
        ]
        folders = [*self.folders(table), self._write(table, df)]
        self._record(table, StructType([*existing_schema, *new_fields]), folders)
        return self.read_last_write(table)

    def append_with_ids(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` with generated IDs greater than all existing ones."""
        return self.append(table, assign_row_ids(df, self.highest_id(table)))

    def adopt(self, table: str, *paths: str) -> None:
        """Register existing Parquet data as a core table without copying or modifying it."""
        schema = StructType.fromDDL(WAREHOUSE_TABLES[table])
        self._record(table, schema, [Folder(self.spark, path).uri for path in paths])

    def remove_rows(self, table: str, condition: Column) -> None:
        """Delete rows matching ``condition``, rewriting only the folders that contain them."""
        folders = []
        for folder in self.folders(table):
            df = self._read(table, [folder])
            is_unaffected = df.filter(condition).isEmpty()
            folders.append(
                folder if is_unaffected else self._write(table, df.filter(~condition))
            )
        self._record(table, self._schema(table), folders)

    def merge_small_writes(
        self, table: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact a table's recent appends into one folder, applying ``transform`` to their rows.

        An older write that is larger than all later writes combined is skipped. This limits write
        amplification: each row is rewritten only a few times as the table grows.
        """
        folders = self.folders(table)
        sizes = [Folder(self.spark, folder).size() for folder in folders]
        for start in range(len(folders) - 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                compacted_folder = self._write(
                    table, transform(self._read(table, folders[start:]))
                )
                self._record(
                    table, self._schema(table), [*folders[:start], compacted_folder]
                )
                return

    def _write(self, table: str, df: DataFrame) -> str:
        folder = f"{self._root}/{table}/{uuid.uuid4().hex}"
        df.write.parquet(folder)
        return folder

    def _record(self, table: str, schema: StructType, folders: list[str]) -> None:
        relative_paths = [folder.removeprefix(f"{self._root}/") for folder in folders]
        entry = {"schema": schema.jsonValue(), "folders": relative_paths}
        self.tables[table] = self.changes[table] = entry


class Warehouse:
    """A collection of transactional tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._manifests = Folder(spark, f"{self.root}/_commits")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Reuse it for consistent reads across tables."""
        return Snapshot(self.spark, self._manifest()["tables"], self.root)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def has_committed(self, job: str, step: int = 0) -> bool:
        """Return whether ``job`` has committed ``step``, so the step can be skipped on restart."""
        return self._manifest()["progress"].get(job, -1) >= step

    @contextmanager
    def transaction(
        self, job: str | None = None, step: int = 0
    ) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit, or commit nothing if it raises.

        If ``job`` is given, the same commit records that it has completed ``step``.
        """
        base_tables = self._manifest()["tables"]
        transaction = Transaction(self.spark, base_tables, self.root)
        yield transaction
        with _PUBLISH_LOCK:
            manifest = self._manifest()
            for table in transaction.changes:
                if manifest["tables"].get(table) != base_tables.get(table):
                    raise ConcurrentWriteError(
                        f"{table} changed during the transaction"
                    )
            manifest["version"] += 1
            manifest["tables"].update(transaction.changes)
            if job is not None:
                manifest["progress"][job] = step
            self._manifests.publish(
                _manifest_file_name(manifest["version"]), json.dumps(manifest).encode()
            )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or failed writes, to delete when no job is running.

        Folders are matched by their random write ID, which is independent of the root URI format.
        """
        snapshot = self.snapshot()
        folders = (
            folder for table in snapshot.tables for folder in snapshot.folders(table)
        )
        referenced_names = {part for folder in folders for part in folder.split("/")}
        return [
            f"{self.root}/{table}/{name}"
            for table in sorted(snapshot.tables)
            for name in Folder(self.spark, f"{self.root}/{table}").names()
            if _WRITE_ID_PATTERN.fullmatch(name) and name not in referenced_names
        ]

    def _manifest(self) -> dict:
        """Load the latest manifest. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._manifests.holds(_manifest_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return {"version": 0, "tables": {}, "progress": {}}
        return json.loads(
            self._manifests.read_text(_manifest_file_name(latest_version))
        )


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"


def assign_row_ids(df: DataFrame, last_id: int) -> DataFrame:
    """Prepend a unique ``id`` column, greater than ``last_id`` and increasing in each partition.

    Allowing gaps avoids counting the rows. IDs are interleaved across partitions, so the range a
    write consumes depends on its largest partition, not the partition count. Writing 100,000 rows
    per partition every minute leaves enough IDs for 40 years.
    """
    part_id = F.spark_partition_id()
    row_index = F.monotonically_increasing_id() - F.shiftleft(part_id.cast("long"), 33)
    limit_error = F.raise_error(f"a write with ids may have at most {_MAX_TASKS} tasks")
    offset = F.when(part_id < _MAX_TASKS, row_index * _MAX_TASKS + part_id).otherwise(
        limit_error
    )
    return df.select((offset + (last_id + 1)).alias("id"), "*")
