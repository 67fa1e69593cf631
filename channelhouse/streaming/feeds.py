"""Stream files from a large directory tree without holding the full listing in one process.

Spark's file source lists and tracks every path on the driver, and misses empty, hidden and
overwritten files. Here the executors list the tree and compare it with a journal of known file
versions. New versions are appended to the journal, which serves as the streaming source.
"""

import time
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.scratch import materialize, scratch_scope
from channelhouse.sources.datasets import ACCEPT_OLD_FILES
from channelhouse.sources.files import list_versions, read_files, with_content
from channelhouse.sources.filesystem import Folder
from channelhouse.streaming.runtime import create_stream_session

_JOURNAL_SCHEMA = (
    "path string, size bigint, modified bigint, checksum string, is_new boolean"
)
_ENTRIES_PER_FILE = 100_000
_FILES_PER_BATCH = 16


@dataclass(frozen=True)
class FileFeed:
    """A change feed of the files under ``root`` that end in ``suffix``. Streams may share a feed."""

    spark: SparkSession
    root: str
    suffix: str
    journal: str

    def poll(self) -> None:
        """Record new and changed files in the journal. Polls must not run concurrently.

        An interrupted poll may record only some of the files; the next poll records the rest.
        """
        Folder(self.spark, self.journal).create()
        journal_entries = self.spark.read.schema(_JOURNAL_SCHEMA).parquet(self.journal)
        with scratch_scope():
            listing = list_versions(self.spark, self.root, self.suffix)
            file_stats = listing.withColumn("size", F.col("size_bytes"))
            changed_files = materialize(
                file_stats.join(
                    journal_entries, ["path", "size", "modified"], "left_anti"
                )
            )
            if changed_files.isEmpty():
                return
            with_checksums = read_files(changed_files, self.root).withColumn(
                "checksum", F.md5("content")
            )
            known_versions = journal_entries.filter("is_new").select(
                "path", "checksum", F.lit(False).alias("is_new")
            )
            new_entries = (
                with_checksums.drop("content")
                .filter(F.col("checksum").isNotNull())
                .join(known_versions, ["path", "checksum"], "left")
                .fillna({"is_new": True})
                .hint("rebalance")
            )
            writer = new_entries.write.option("maxRecordsPerFile", _ENTRIES_PER_FILE)
            writer.mode("append").parquet(self.journal)

    def stream(self) -> DataFrame:
        """Stream ``(path, checksum, content)`` once for each file version in the journal.

        A version that is overwritten before the stream reads it is lost; the next poll picks up
        the newer version.
        """
        Folder(self.spark, self.journal).create()
        reader = create_stream_session(self.spark).readStream.schema(_JOURNAL_SCHEMA)
        reader = reader.options(maxFilesPerTrigger=_FILES_PER_BATCH, **ACCEPT_OLD_FILES)
        new_versions = (
            reader.parquet(self.journal).filter("is_new").select("path", "checksum")
        )
        repartitioned = new_versions.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        return with_content(repartitioned, self.root).filter(
            F.md5("content") == F.col("checksum")
        )


def keep_polling(
    feeds: Collection[FileFeed], streams: Collection[StreamingQuery], interval: str
) -> None:
    """Poll the feeds every ``interval`` until any stream terminates, then stop the others."""
    spark = next(iter(feeds)).spark
    interval_seconds = (
        spark.sql(f"SELECT INTERVAL {interval}").first()[0].total_seconds()
    )
    next_poll_time = time.monotonic() + interval_seconds
    try:
        while all(stream.isActive for stream in streams):
            if time.monotonic() >= next_poll_time:
                next_poll_time = time.monotonic() + interval_seconds
                for feed in feeds:
                    feed.poll()
            time.sleep(min(interval_seconds, 1))
    finally:
        for stream in streams:
            stream.stop()
