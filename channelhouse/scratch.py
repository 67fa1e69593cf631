"""Scratch storage in the cluster's shared folder, so intermediate results survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from channelhouse.session import session_setting
from channelhouse.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="channelhouse-")).as_uri())
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder under the shared folder and return its URI.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    parent = Folder(spark, shared_folder(spark))
    uri, cleanup = parent.create_temporary(f"channelhouse-{label}-{uuid.uuid4().hex}")
    if (scope := _SCOPE.get()) is not None:
        scope.callback(cleanup)
    return uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back.

    This truncates the lineage and, unlike a checkpoint, gives Spark accurate size statistics,
    which determine whether later joins can broadcast the result. Upstream shuffle files are
    cleaned up immediately, so a multi-step job only needs disk space for one step at a time.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.mode("append").options(**(options or {})).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_result(func: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``func(*args)``, then delete its intermediate scratch folders."""
    with ExitStack() as intermediate_scope:
        token = _SCOPE.set(intermediate_scope)
        try:
            result_df = func(*args)
        finally:
            _SCOPE.reset(token)
        return materialize(result_df)


@contextmanager
def rolling_table(
    options: Mapping[str, str] | None = None,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for iterative jobs.

    Each scratch table is deleted once the next one is written, or when the block exits.
    """
    with ExitStack() as current_scope:

        def materialize_next(rows: DataFrame) -> DataFrame:
            with current_scope.pop_all():
                token = _SCOPE.set(current_scope)
                try:
                    return materialize(rows, options)
                finally:
                    _SCOPE.reset(token)

        yield materialize_next
