"""Tables maintained incrementally from a stream of raw message rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelhouse.analytics.searches import search_matches
from channelhouse.functions.payload import COUNTERS
from channelhouse.functions.times import utc_day
from channelhouse.models.dimensions import channel_stats, classify_channel
from channelhouse.models.staging import (
    drop_null_ids,
    filter_not_null,
    latest_posts,
    newest_scrape_first,
)
from channelhouse.operators.ranking import first_per_group
from channelhouse.schemas import POST_KEY
from channelhouse.streaming.runtime import KeyedTable, WarehouseSink, deduplicate_stream

LIVE_MESSAGES = KeyedTable(
    "live_messages", lambda df: first_per_group(df, POST_KEY, newest_scrape_first())
)
# A channel's total only increases, so the row with the highest total is the latest.
LIVE_CHANNELS = KeyedTable(
    "live_channels",
    lambda df: first_per_group(df, ["channel_name"], [F.desc("total_posts")]),
)
DAILY_FAULTS = KeyedTable("daily_faults", lambda df: _sum_by_day(df))


def track_current_messages(sink: WarehouseSink, raw: DataFrame) -> StreamingQuery:
    """Upsert each post's latest scrape into ``LIVE_MESSAGES``, regardless of arrival order."""

    def get_latest_scrapes(batch: DataFrame) -> DataFrame:
        return latest_posts(batch, *COUNTERS).select(
            *POST_KEY,
            "message_date",
            "message_text",
            "has_image",
            *COUNTERS,
            "scraped_at",
            "id"
        )

    return sink.upsert(LIVE_MESSAGES, raw, get_latest_scrapes)


def track_channel_stats(
    sink: WarehouseSink, raw: DataFrame, tracked: DataFrame
) -> StreamingQuery:
    """Maintain totals in ``LIVE_CHANNELS`` that match a full rebuild of the channel dimension."""
    totals = channel_stats(drop_null_ids(raw))
    return sink.upsert(
        LIVE_CHANNELS, totals, partial(classify_channel, tracked=tracked), "update"
    )


def raise_search_alerts(
    sink: WarehouseSink, raw: DataFrame, searches: DataFrame
) -> StreamingQuery:
    """Append to ``search_alerts`` the first time that any version of a post matches a search.

    The searches are read when the stream starts.
    """
    texts = filter_not_null(raw, *POST_KEY).select("id", *POST_KEY, "message_text")
    alerts = deduplicate_stream(
        search_matches(texts, searches),
        ["search_id", *POST_KEY],
        F.min("id").alias("raw_id"),
    )
    return sink.start(
        alerts,
        lambda transaction, batch: transaction.append("search_alerts", batch),
        "update",
    )


def monitor_quality(
    sink: WarehouseSink, raw: DataFrame, tracked: DataFrame
) -> StreamingQuery:
    """Maintain counts of row-level data quality failures per scrape day in ``DAILY_FAULTS``."""
    return sink.upsert(DAILY_FAULTS, raw, partial(count_faults, tracked=tracked))


def count_faults(raw: DataFrame, tracked: DataFrame) -> DataFrame:
    """Count all rows, rows failing each check and rows failing any check, per UTC scrape day.

    Rows are pre-aggregated by channel, so only the counts are joined to the tracked channels.
    """
    flags = {
        "null_ids": F.col("message_id").isNull(),
        "null_channels": F.col("channel_name").isNull(),
        "null_dates": F.col("message_date").isNull(),
        "future_rows": F.col("message_date") > F.col("scraped_at"),
    }
    channel_counts = (
        raw.withColumns({**flags, "scrape_day": utc_day("scraped_at")})
        .groupBy("scrape_day", "channel_name", *flags)
        .agg(F.count("*").alias("n_rows"))
    )
    tracked_channels = tracked.select("channel_name", F.lit(True).alias("listed"))
    fault_columns = [
        "null_ids",
        "null_channels",
        "null_dates",
        "unlisted_rows",
        "future_rows",
    ]
    flagged = (
        channel_counts.join(tracked_channels, "channel_name", "left")
        .withColumn("unlisted_rows", ~F.col("null_channels") & F.col("listed").isNull())
        .withColumn("bad_rows", F.greatest(*fault_columns))
    )
    fault_counts = [
        F.when(F.col(column), F.col("n_rows")).otherwise(0).alias(column)
        for column in (*fault_columns, "bad_rows")
    ]
    return _sum_by_day(flagged.select("scrape_day", "n_rows", *fault_counts))


def _sum_by_day(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in counts.drop("scrape_day").columns]
    return counts.groupBy("scrape_day").agg(*sums)
