"""Posting volume and timing reports. ``posts`` comes from ``latest_posts``, with its counters."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.times import (
    day_of_week,
    is_weekend,
    local_time,
    run_timestamp,
    utc_day,
)
from channelhouse.models.dimensions import classify_channel, classify_rows
from channelhouse.models.staging import filter_not_null

AUDIENCE_ZONE = "Africa/Addis_Ababa"


def total(column: str) -> Column:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def channel_daily_activity(
    posts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return zero-filled daily activity per channel up to ``as_of``, with rolling totals."""
    measures = ["posts", "photo_posts", "total_views"]
    active_days = (
        posts.filter(F.col("message_date") <= run_timestamp(as_of))
        .groupBy("channel_name", utc_day("message_date").alias("activity_day"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if("has_image").alias("photo_posts"),
            total("views").alias("total_views"),
        )
    )
    # Window partitions stay small: at most one row per channel and day, regardless of post volume.
    window = Window.partitionBy("channel_name").orderBy("activity_day")
    days_covered = F.coalesce(
        F.datediff(F.lead("activity_day").over(window), "activity_day"), F.lit(1)
    )
    offset = F.col("offset")
    all_days = (
        active_days.withColumn("days_covered", days_covered)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .select(
            "channel_name",
            F.date_add("activity_day", offset).alias("activity_day"),
            *[
                F.when(offset == 0, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ],
        )
    )
    return all_days.withColumns(
        {
            "posts_7d": F.sum("posts").over(window.rowsBetween(-6, 0)),
            "posts_to_date": F.sum("posts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def rollup_activity(posts: DataFrame, tracked: DataFrame) -> DataFrame:
    """Roll up posts and engagement by channel type, year and month, with ``grain`` subtotals."""
    day = utc_day("message_date")
    channel_months = posts.groupBy(
        "channel_name", F.year(day).alias("year"), F.month(day).alias("month")
    ).agg(
        F.count("*").alias("posts"),
        F.count_if("has_image").alias("photo_posts"),
        F.sum("views").alias("views"),
        F.sum("forwards").alias("forwards"),
    )
    grains = F.lit(["month", "year", "type", "all"])
    rollup_columns = ["channel_type", "year", "month"]
    subtotals = (
        classify_channel(channel_months, tracked)
        .rollup(*rollup_columns)
        .agg(
            grains[F.bit_count(F.grouping_id())].alias("grain"),
            F.sum("posts").alias("posts"),
            F.count_distinct("channel_name").alias("channels"),
            F.sum("photo_posts").alias("photo_posts"),
            total("views").alias("total_views"),
            total("forwards").alias("total_forwards"),
        )
    )
    return subtotals.select("grain", *subtotals.drop("grain").columns)


def activity_by_weekday_and_hour(
    posts: DataFrame, tracked: DataFrame, tz: str = AUDIENCE_ZONE
) -> DataFrame:
    """Return post counts and mean views by channel type, local weekday and local hour."""
    local_ts = local_time("message_date", tz)
    return (
        classify_rows(filter_not_null(posts, "message_date"), tracked)
        .groupBy(
            "channel_type",
            day_of_week(local_ts).alias("day_of_week"),
            F.hour(local_ts).alias("local_hour"),
            is_weekend(local_ts).alias("is_weekend"),
        )
        .agg(F.count("*").alias("posts"), F.avg("views").alias("avg_views"))
    )


def album_summary(posts: DataFrame) -> DataFrame:
    """Return album statistics per channel; ``announcements`` counts each album as one post.

    The source sends an album as one message per photo, sharing a ``grouped_id``, which inflates
    the post counts of channels that favor albums.
    """
    album_id = F.col("grouped_id").try_cast("long").alias("album")
    post_counts = posts.groupBy("channel_name", album_id).agg(
        F.count("*").alias("posts")
    )
    album_sizes = post_counts.withColumn(
        "size", F.when(F.col("album").isNotNull(), F.col("posts"))
    )
    return album_sizes.groupBy("channel_name").agg(
        F.sum("posts").alias("posts"),
        F.count("size").alias("albums"),
        total("size").alias("album_posts"),
        F.max("size").alias("largest_album"),
        (F.sum("posts") - total("size") + F.count("size")).alias("announcements"),
    )
