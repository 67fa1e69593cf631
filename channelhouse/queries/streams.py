"""Streaming queries, each of which runs until all input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.analytics.overview import list_channels
from channelhouse.models.staging import with_payload_keys
from channelhouse.queries.workspace import Workspace
from channelhouse.streaming import activity, detections, files, messages


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming lake file once and return the raw table with each row's source file."""
    ws = Workspace(spark, data_dir)
    lake_feed = files.create_lake_feed(spark, ws.restore_lake(), f"{ws.root}/journal")
    lake_feed.poll()
    files.ingest_lake_incremental(ws.sink, lake_feed).awaitTermination()
    raw = ws.warehouse.read("raw_messages")
    return raw.select("file_path", *raw.drop("id", "file_path").columns)


def stream_lake_rescrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every export run, load each version of a daily file once and return the raw table."""
    ws = Workspace(spark, data_dir)
    exported = ws.stream("source_messages", whole=True)
    tracked = ws.table("tracked_channels")
    lake_feed = files.create_lake_feed(spark, ws.lake_root, f"{ws.root}/journal")
    files.land_and_load_runs(ws.sink, exported, tracked, lake_feed).awaitTermination()
    return with_payload_keys(ws.warehouse.read("raw_messages"), "views").select(
        "channel_name",
        "scraped_at",
        "message_id",
        "message_date",
        "message_text",
        "views",
    )


def stream_enrich_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming image once and summarize the stored detections per image and class."""
    ws = Workspace(spark, data_dir)
    image_stream = ws.stream("image_files")
    files.enrich_images_incremental(
        ws.sink, image_stream, ws.detector()
    ).awaitTermination()
    return (
        ws.warehouse.read("image_detections")
        .groupBy("image_path", "detected_class")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("confidence_score").alias("best_confidence"),
        )
    )


def stream_current_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each post's latest text and counters up to date as raw rows arrive."""
    ws = Workspace(spark, data_dir)
    messages.track_current_messages(
        ws.sink, ws.stream("raw_messages")
    ).awaitTermination()
    return messages.LIVE_MESSAGES.read(ws.warehouse.snapshot()).drop("id")


def stream_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the channel totals up to date as raw rows arrive."""
    ws = Workspace(spark, data_dir)
    raw = ws.stream("raw_messages")
    messages.track_channel_stats(
        ws.sink, raw, ws.table("tracked_channels")
    ).awaitTermination()
    return list_channels(messages.LIVE_CHANNELS.read(ws.warehouse.snapshot()))


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's posts over sliding 24-hour windows, deduplicating rescrapes."""
    ws = Workspace(spark, data_dir)
    activity.track_sliding_activity(
        ws.sink, ws.stream("raw_messages")
    ).awaitTermination()
    return activity.SLIDING_ACTIVITY.read(ws.warehouse.snapshot())


def stream_posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each channel's posts into bursts separated by gaps of more than 30 minutes."""
    ws = Workspace(spark, data_dir)
    activity.track_posting_bursts(ws.sink, ws.stream("raw_messages")).awaitTermination()
    return activity.posting_bursts(ws.warehouse.snapshot())


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert when an incoming post matches a saved search."""
    ws = Workspace(spark, data_dir)
    raw = ws.stream("raw_messages")
    messages.raise_search_alerts(
        ws.sink, raw, ws.table("saved_searches")
    ).awaitTermination()
    return ws.warehouse.read("search_alerts")


def stream_message_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join photo posts to the detections created within one day after the scrape."""
    ws = Workspace(spark, data_dir)
    raw = ws.stream("raw_messages")
    detection_stream = ws.stream("image_detections")
    detections.link_detections(ws.sink, raw, detection_stream).awaitTermination()
    return ws.warehouse.read("message_detections")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row-level check failures per scrape day as raw rows arrive."""
    ws = Workspace(spark, data_dir)
    raw = ws.stream("raw_messages")
    messages.monitor_quality(
        ws.sink, raw, ws.table("tracked_channels")
    ).awaitTermination()
    return messages.DAILY_FAULTS.read(ws.warehouse.snapshot())
