"""Streaming jobs over the lake and the image store that process each file version once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.functions.images import IMAGE_SUFFIX
from channelhouse.imaging.detectors import Detector
from channelhouse.models.scrapes import SCRAPE_LIMIT, run_records
from channelhouse.plans.enrichment import enrich_images
from channelhouse.plans.loading import load_files
from channelhouse.schemas import RECORD_COLUMNS
from channelhouse.scratch import materialize
from channelhouse.sources.image_store import filter_image_files
from channelhouse.sources.lake import (
    LAKE_SUFFIX,
    parse_lake_files,
    to_raw_rows,
    write_message_lake,
)
from channelhouse.sources.warehouse import Transaction
from channelhouse.streaming.feeds import FileFeed
from channelhouse.streaming.runtime import WarehouseSink


def create_lake_feed(
    spark: SparkSession, lake_root: str, journal_path: str
) -> FileFeed:
    return FileFeed(spark, lake_root, LAKE_SUFFIX, journal_path)


def create_image_feed(
    spark: SparkSession, store_root: str, journal_path: str
) -> FileFeed:
    return FileFeed(spark, store_root, IMAGE_SUFFIX, journal_path)


def ingest_lake_incremental(
    sink: WarehouseSink, lake: FileFeed, only_new: bool = False
) -> StreamingQuery:
    """Load the lake files discovered by polling. Invalid files are logged and skipped."""
    load_batch = partial(load_files, only_new=only_new)
    return sink.start(lake.stream().withColumnRenamed("path", "file_path"), load_batch)


def read_message_stream(lake: FileFeed) -> DataFrame:
    """Read incoming lake records as a stream of raw rows for downstream streaming jobs.

    A row's ``id`` is a hash of its file version and position, not the id assigned by a load.
    """
    versions = lake.stream().withColumn(
        "file_path", F.concat_ws("/", "checksum", "path")
    )
    rows = to_raw_rows(parse_lake_files(versions))
    return rows.select(F.xxhash64("file_path", "position").alias("id"), *RECORD_COLUMNS)


def read_image_stream(image_feed: FileFeed) -> DataFrame:
    """Read incoming image store files as a stream of ``(image_path, content)`` rows."""
    return image_feed.stream().select(F.col("path").alias("image_path"), "content")


def enrich_images_incremental(
    sink: WarehouseSink, files: DataFrame, detector: Detector, only_new: bool = False
) -> StreamingQuery:
    """Run the detector on a stream of image files. Failed images are recorded and skipped.

    The stream comes from ``read_image_stream``, or from a table that packs many files into one.
    """
    enrich_batch = partial(enrich_images, detector=detector, only_new=only_new)
    return sink.start(filter_image_files(files), enrich_batch)


def land_and_load_runs(
    sink: WarehouseSink,
    exported: DataFrame,
    tracked: DataFrame,
    lake: FileFeed,
    limit: int = SCRAPE_LIMIT,
) -> StreamingQuery:
    """Land a stream of export runs in the lake and load every run into the raw table.

    A later run on the same day overwrites its channel's file, so pending files are ingested before
    each round of writes. A replayed batch rewrites the same content, which the feed deduplicates.
    All rows of a run must arrive in the same micro-batch.
    """
    load_sink = WarehouseSink(sink.warehouse, f"{sink.checkpoint}-load")

    def ingest_pending_files() -> None:
        lake.poll()
        ingest_lake_incremental(load_sink, lake).awaitTermination()

    def land_batch(transaction: Transaction, batch: DataFrame) -> None:
        records = materialize(run_records(batch, tracked, limit))
        for write_round in range(1, 1 + (records.agg(F.max("turn")).first()[0] or 0)):
            written_files = write_message_lake(
                records.filter(F.col("turn") == write_round), lake.root
            )
            transaction.append("landing_log", written_files)
            ingest_pending_files()

    ingest_pending_files()
    return sink.start(exported, land_batch)
