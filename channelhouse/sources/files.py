"""Distributed listing, reading and writing of directory trees with many small files.

Spark's ``binaryFile`` source holds the whole listing in one process and silently skips empty files
and names that start with ``_`` or ``.``, and no Spark sink writes one named file per row. These
functions fill both gaps on any file system Arrow supports. Paths are relative to a root folder.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from channelhouse.operators.frames import union_batches
from channelhouse.scratch import materialize
from channelhouse.session import session_setting, compute_num_tasks
from channelhouse.sources.filesystem import Folder

# Target bytes read per task. Each file counts as its size plus a fixed open cost.
_BYTES_PER_TASK = 128 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024
_FOLDERS_PER_TASK = 1_000
# Target size of the Arrow batches passed between Spark and Python, which bounds worker memory.
_BATCH_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ENTRIES = 10_000
_CONCURRENT_REQUESTS = 16
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified": pa.int64(),
        "is_folder": pa.bool_(),
    }
)

Batches = Iterator[pa.RecordBatch]
Entries = Iterator[tuple[str, int, int, bool]]


def list_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Recursively list the files under ``root`` ending in ``suffix`` as ``(path, size_bytes)``."""
    return list_versions(spark, root, suffix).drop("modified")


def list_versions(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """List files like ``list_files``, including each file's ``modified`` time in nanoseconds.

    The tree is traversed breadth-first, and subfolders are redistributed across executors wherever
    it branches. The listing is materialized, so it stays stable as new files arrive. A missing
    folder yields an empty listing.
    """
    root = Folder(spark, root).uri

    def list_partition(batches: Batches) -> Batches:
        store, base = _open(root)
        folders = (folder for batch in batches for folder in batch["path"].to_pylist())
        entries = (
            entry
            for folder in folders
            for entry in _walk_until_branch(store, base, folder, suffix)
        )
        while chunk := list(islice(entries, _BATCH_ENTRIES)):
            yield pa.record_batch(list(zip(*chunk)), _ENTRY_SCHEMA)

    folders_df = spark.sql("SELECT '' AS path")
    level_dfs = []
    while True:
        df = materialize(
            folders_df.mapInArrow(list_partition, from_arrow_schema(_ENTRY_SCHEMA))
        )
        level_dfs.append(df)
        folders_df = df.where("is_folder")
        n_folders = folders_df.count()
        if not n_folders:
            return union_batches(*level_dfs).where("not is_folder").drop("is_folder")
        folders_df = folders_df.repartition(
            compute_num_tasks(spark, n_folders, _FOLDERS_PER_TASK), "path"
        )


def read_files(files: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Read the files in a materialized listing, replacing ``size_bytes`` with ``content``."""
    cost_bytes = (
        files.agg(F.sum(F.col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    paths_df = files.drop("size_bytes")
    n_tasks = compute_num_tasks(files.sparkSession, cost_bytes, _BYTES_PER_TASK)
    return with_content(
        paths_df.repartition(n_tasks, *paths_df.columns), root, path_col
    )


def with_content(files: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Add each file's ``content`` to a batch or streaming DataFrame.

    The content is null if the path is null or the file does not exist.
    """
    root = Folder(files.sparkSession, root).uri

    def read_partition(batches: Batches) -> Batches:
        store, base = _open(root)
        for batch in batches:
            offset, contents, buffered_bytes = 0, [], 0
            for content in _map_requests(
                store, partial(_read_file, store, base), batch[path_col].to_pylist()
            ):
                contents.append(content)
                buffered_bytes += len(content or b"")
                if buffered_bytes >= _BATCH_BYTES or offset + len(contents) == len(
                    batch
                ):
                    chunk = batch.slice(offset, len(contents))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    offset = offset + len(contents)
                    contents = []
                    buffered_bytes = 0

    return files.mapInArrow(
        read_partition, StructType(list(files.schema)).add("content", "binary")
    )


def write_files(
    files: DataFrame, root: str, path_col: str = "path", keep_going: bool = False
) -> DataFrame:
    """Write each row's ``content`` to its path, overwriting any existing file.

    Returns the rows without ``content``. A failed write fails the job unless ``keep_going`` is
    set, in which case the failure is recorded in the ``error`` column.
    """
    root = Folder(files.sparkSession, root).uri

    def write_partition(batches: Batches) -> Batches:
        store, base = _open(root)

        def try_write(file: tuple[pa.Scalar, pa.Scalar]) -> str | None:
            name, content = file
            try:
                _write_file(store, base, name.as_py(), content.as_py())
            except (OSError, ValueError) as error:
                if not keep_going:
                    raise
                return str(error)
            return None

        for batch in batches:
            results = _map_requests(
                store, try_write, zip(batch[path_col], batch["content"])
            )
            errors = pa.array(results, pa.string())
            yield batch.drop_columns("content").append_column("error", errors)

    schema = StructType(list(files.drop("content").schema)).add("error", "string")
    binary_df = files.withColumn("content", F.col("content").cast("binary"))
    with session_setting(files.sparkSession, _BATCH_BYTES_SETTING, str(_BATCH_BYTES)):
        return materialize(binary_df.mapInArrow(write_partition, schema))


def _open(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    if root.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/*", "/", root)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root))


def _map_requests(
    store: fs.FileSystem, request_fn: Callable, files: Iterable
) -> Iterator:
    """Map ``request_fn`` over ``files``, running concurrently on remote stores to hide latency."""
    if isinstance(store, fs.LocalFileSystem):
        yield from map(request_fn, files)
        return
    pending = iter(files)
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        while chunk := list(islice(pending, _CONCURRENT_REQUESTS)):
            yield from pool.map(request_fn, chunk)


def _walk_until_branch(
    store: fs.FileSystem, base: str, folder: str, suffix: str
) -> Entries:
    """Yield matching files, descending as long as there is exactly one subfolder.

    If a folder has multiple subfolders, they are yielded without being traversed.
    """
    while True:
        first_subfolder, n_subfolders = None, 0
        for name, *metadata, is_folder in _list_entries(
            store, f"{base}/{folder}".rstrip("/")
        ):
            entry = (posixpath.join(folder, name), *metadata, is_folder)
            n_subfolders += is_folder
            if is_folder and n_subfolders == 1:
                first_subfolder = entry
            elif is_folder or name.endswith(suffix):
                yield entry
        if n_subfolders != 1:
            break
        folder = first_subfolder[0]
    if first_subfolder:
        yield first_subfolder


def _list_entries(store: fs.FileSystem, folder: str) -> Entries:
    """Yield a folder's entries. Local listings are lazy; Arrow only fetches remote ones in full."""
    if not isinstance(store, fs.LocalFileSystem):
        for info in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            yield info.base_name, info.size, info.mtime_ns, info.type == fs.FileType.Directory
        return
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            # A concurrent writer may rename its temporary file between the listing and stat().
            with suppress(FileNotFoundError):
                file_stat = entry.stat()
                yield entry.name, file_stat.st_size, file_stat.st_mtime_ns, entry.is_dir()


def _read_file(store: fs.FileSystem, base: str, name: str | None) -> bytes | None:
    if name is None:
        return None
    try:
        with store.open_input_file(f"{base}/{name}") as file:
            return file.readall()
    except FileNotFoundError:
        return None


def _write_file(
    store: fs.FileSystem, base: str, name: str, content: bytes | None
) -> None:
    """Write via a temporary file, so a failed or retried task never leaves a partial target."""
    if content is None:
        raise ValueError("no content")
    if name.startswith("/") or ".." in name.split("/"):
        raise ValueError(f"path leaves the root folder: {name}")
    target_path = f"{base}/{name}"
    folder = posixpath.dirname(target_path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    store.create_dir(folder)
    with store.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    store.move(temp_path, target_path)
