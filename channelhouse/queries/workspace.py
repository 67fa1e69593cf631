"""Isolated output locations for a single query run."""

from collections.abc import Callable
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from channelhouse.imaging.detectors import Detector, build_template_detector
from channelhouse.models.staging import latest_posts
from channelhouse.scratch import scratch_folder
from channelhouse.sources.datasets import (
    load_packed_files,
    load_table,
    stream_table,
    table_paths,
)
from channelhouse.sources.files import write_files
from channelhouse.sources.warehouse import Warehouse
from channelhouse.streaming.runtime import WarehouseSink, create_stream_session

T = TypeVar("T")


def load_posts(spark: SparkSession, data_dir: str, *payload_keys: str) -> DataFrame:
    """Load the latest version of each post from the raw input table."""
    return latest_posts(load_table(spark, data_dir, "raw_messages"), *payload_keys)


class Workspace:
    """An empty scratch warehouse, lake and image store, with access to the input tables.

    The warehouse is seeded with the input tables named in ``seed_tables``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *seed_tables: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = scratch_folder(spark, "workspace")
        self.lake_root = f"{self.root}/lake"
        self.store_root = f"{self.root}/store"
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")
        self.sink = WarehouseSink(self.warehouse, f"{self.root}/progress")
        if seed_tables:
            with self.warehouse.transaction() as transaction:
                for table in seed_tables:
                    transaction.adopt(table, *table_paths(spark, data_dir, table))

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    def files(self, name: str) -> DataFrame:
        return load_packed_files(self.spark, self.data_dir, name)

    def stream(self, name: str, whole: bool = False) -> DataFrame:
        return stream_table(self._stream_session, self.data_dir, name, whole)

    @cached_property
    def _stream_session(self) -> SparkSession:
        return create_stream_session(self.spark)

    def detector(self) -> Detector:
        return build_template_detector(self.table("detector_classes"))

    def restore_lake(self) -> str:
        """Write the ``lake_files`` rows as files and return the lake's root path."""
        files = self.files("lake_files").select("file_path", "content")
        write_files(files, self.lake_root, "file_path")
        return self.lake_root

    def restore_images(self) -> str:
        """Write the ``image_files`` rows as files and return the image store's root path."""
        files = self.files("image_files").select("image_path", "content")
        write_files(files, self.store_root, "image_path")
        return self.store_root

    def run(self, job: Callable[..., T], *args, **kwargs) -> T:
        """Run a job in its own transaction."""
        with self.warehouse.transaction() as transaction:
            return job(transaction, *args, **kwargs)
