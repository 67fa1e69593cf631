"""Event-time posting activity, computed from a raw stream that contains duplicate posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from channelhouse.models.staging import filter_not_null
from channelhouse.schemas import POST_KEY
from channelhouse.sources.warehouse import Snapshot
from channelhouse.streaming.runtime import KeyedTable, WarehouseSink, deduplicate_stream

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
# An inactivity gap longer than this ends a burst.
BURST_GAP_SECONDS = 30 * 60

_EVENT_COLUMNS = [*POST_KEY, "message_date"]


def _sum_windows(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("channel_name", "window_start", "window_end")
    return grouped.agg(F.sum("posts").alias("posts"))


def _merge_spans(spans: DataFrame, key: str = "slot") -> DataFrame:
    return spans.groupBy("channel_name", key).agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("posts").alias("posts"),
    )


SLIDING_ACTIVITY = KeyedTable("sliding_activity", _sum_windows)
POSTING_SLOTS = KeyedTable("posting_slots", _merge_spans)


def _deduplicate_events(raw: DataFrame) -> DataFrame:
    return deduplicate_stream(
        filter_not_null(raw, *_EVENT_COLUMNS), _EVENT_COLUMNS
    ).withColumn("posts", F.lit(1))


def track_sliding_activity(sink: WarehouseSink, raw: DataFrame) -> StreamingQuery:
    """Maintain distinct post counts per channel and sliding window in ``SLIDING_ACTIVITY``."""

    def aggregate_by_window(events: DataFrame) -> DataFrame:
        windowed = events.select(
            "*", F.window("message_date", WINDOW_LENGTH, WINDOW_SLIDE)
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return _sum_windows(windowed.withColumns(bounds))

    return sink.upsert(
        SLIDING_ACTIVITY, _deduplicate_events(raw), aggregate_by_window, "update"
    )


def track_posting_bursts(sink: WarehouseSink, raw: DataFrame) -> StreamingQuery:
    """Maintain ``POSTING_SLOTS``, from which ``posting_bursts`` derives the bursts.

    A slot is a time bucket as long as the inactivity gap, so its posts always belong to one burst.
    Storing slots lets a late post merge two bursts without retracting any row and, unlike a
    session window, does not send all of a channel's posts to a single task.
    """

    def aggregate_by_slot(events: DataFrame) -> DataFrame:
        event_time = F.col("message_date")
        slot = time_bucket(event_time, BURST_GAP_SECONDS)
        spans = events.withColumns(
            {"slot": slot, "burst_start": event_time, "burst_end": event_time}
        )
        return _merge_spans(spans)

    return sink.upsert(
        POSTING_SLOTS, _deduplicate_events(raw), aggregate_by_slot, "update"
    )


def posting_bursts(snapshot: Snapshot) -> DataFrame:
    """Sessionize slots into bursts. The window processes at most 48 rows per channel and day."""
    channel_window = Window.partitionBy("channel_name").orderBy("slot")
    gap_micros = micros_between(F.lag("burst_end").over(channel_window), "burst_start")
    slots = POSTING_SLOTS.read(snapshot).withColumn(
        "starts_burst", gap_micros > BURST_GAP_SECONDS * MICROS_PER_SECOND
    )
    with_burst_ids = slots.withColumn(
        "burst", F.count_if("starts_burst").over(channel_window)
    )
    return _merge_spans(with_burst_ids, "burst").drop("burst")
