"""Spark session helpers for the CLI and tests.

The library works with any session: results do not depend on the session time zone or ANSI mode.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics that let scans skip old rows.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A lower open cost splits small tables across cores and packs more small files into each task.
    "spark.sql.files.openCostInBytes": "256k",
    # Together, these let later steps and micro-batches reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``.

    ``settings`` override ``DEFAULT_SETTINGS``, which override the cluster configuration.
    """
    builder = SparkSession.builder.appName("channelhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def parallelism(spark: SparkSession) -> int:
    """Return the default task count for a workload of unknown size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_num_tasks(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that respects ``max_per_task``, in full waves to keep all cores busy."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(total_size, cores * math.ceil(total_size / (max_per_task * cores)))
    )
