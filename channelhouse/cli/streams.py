"""CLI command that runs streaming queries over the lake and the image store."""

from argparse import Namespace

from pyspark.sql.streaming import StreamingQuery

from channelhouse.cli.common import (
    add_input_options,
    add_warehouse_command,
    load_input_table,
    load_detector,
    open_warehouse,
)
from channelhouse.models.purges import exclude_purged_rows
from channelhouse.streaming import activity, files, messages
from channelhouse.streaming.feeds import FileFeed, keep_polling
from channelhouse.streaming.runtime import WarehouseSink

# Streams over raw rows: name -> (start function, required input tables).
_ROW_STREAMS = {
    "messages": (messages.track_current_messages, []),
    "channels": (messages.track_channel_stats, ["tracked_channels"]),
    "alerts": (messages.raise_search_alerts, ["saved_searches"]),
    "quality": (messages.monitor_quality, ["tracked_channels"]),
    "activity": (activity.track_sliding_activity, []),
    "bursts": (activity.track_posting_bursts, []),
}
STREAMS = ("load", "images", *_ROW_STREAMS)


def add_commands(commands) -> None:
    help_text = "take in the files that have arrived since the last time"
    watch_parser = add_warehouse_command(commands, "watch", _run_streams, help_text)
    add_input_options(watch_parser)
    watch_parser.add_argument("--streams", nargs="+", choices=STREAMS, default=["load"])
    watch_parser.add_argument(
        "--interval", help='keep running, and look this often, such as "1 minute"'
    )


def _run_streams(options: Namespace) -> None:
    if "images" in options.streams and options.store is None:
        raise SystemExit("the images stream needs --store")
    warehouse = open_warehouse(options)
    spark = warehouse.spark
    checkpoint_root = f"{warehouse.root}/_progress"
    lake_feed = files.create_lake_feed(
        spark, options.lake, f"{checkpoint_root}/lake-journal"
    )
    image_feed = files.create_image_feed(
        spark, options.store, f"{checkpoint_root}/store-journal"
    )
    feed_by_stream = {
        name: image_feed if name == "images" else lake_feed for name in options.streams
    }
    feeds = set(feed_by_stream.values())
    for feed in feeds:
        feed.poll()
    active_queries = []
    for name, feed in feed_by_stream.items():
        sink = WarehouseSink(warehouse, f"{checkpoint_root}/{name}", options.interval)
        active_queries.append(_start_stream(name, sink, feed, options))
    if options.interval:
        keep_polling(feeds, active_queries, options.interval)
    for query in active_queries:
        query.awaitTermination()


def _start_stream(
    name: str, sink: WarehouseSink, feed: FileFeed, options: Namespace
) -> StreamingQuery:
    if name == "load":
        return files.ingest_lake_incremental(sink, feed, options.only_new)
    if name == "images":
        images = files.read_image_stream(feed)
        detector = load_detector(options)
        return files.enrich_images_incremental(sink, images, detector, options.only_new)
    start_query, input_tables = _ROW_STREAMS[name]
    raw_messages = exclude_purged_rows(
        files.read_message_stream(feed), sink.warehouse.snapshot()
    )
    return start_query(
        sink,
        raw_messages,
        *[load_input_table(options, table) for table in input_tables],
    )
