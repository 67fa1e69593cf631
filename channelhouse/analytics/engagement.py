"""Engagement reports on views and reactions. ``posts`` comes from ``latest_posts``."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from channelhouse.functions.payload import variant_as_exact_type
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.ranking import top_with_total
from channelhouse.operators.sequences import OrderedGroups
from channelhouse.schemas import POST_KEY


def top_posts_by_views(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each channel's most viewed posts with their share of the channel's views."""
    ordering = [F.desc("views"), F.desc("message_id")]
    top = top_with_total(
        filter_not_null(posts, "views"), ["channel_name"], ordering, limit, "views"
    )
    return top.select(
        "channel_name",
        "place",
        "message_id",
        "message_date",
        "message_text",
        "views",
        "forwards",
        F.try_divide("views", "group_total").alias("view_share"),
    )


def breakout_posts(
    posts: DataFrame, lookback: int = 30, min_history: int = 10, factor: float = 5
) -> DataFrame:
    """Find posts with over ``factor`` times the median views of the channel's preceding posts."""

    def collect_recent_views(window: WindowSpec) -> Column:
        return F.collect_list("views").over(window.rowsBetween(-lookback, -1))

    def median(sorted_views: Column) -> Column:
        count = F.size(sorted_views)
        low, high = (
            sorted_views[F.shiftright(position, 1)] for position in (count - 1, count)
        )
        return F.when(count >= min_history, (low.cast("double") + high) / 2)

    def rolling_median(window: WindowSpec) -> Column:
        return F.transform(F.array(F.sort_array(collect_recent_views(window))), median)[
            0
        ]

    valid_posts = filter_not_null(posts, "message_date", "views").select(
        *POST_KEY, "message_date", "views"
    )
    views = F.col("views")
    baseline_views = F.col("baseline_views")
    breakouts = OrderedGroups(
        ["channel_name"], ["message_date", "message_id"]
    ).with_neighbors(
        valid_posts,
        behind={"baseline_views": rolling_median},
        reach=lookback,
        where=(baseline_views > 0) & (views > factor * baseline_views),
    )
    return breakouts.withColumn("view_ratio", views / baseline_views)


def reaction_mix(posts: DataFrame) -> DataFrame:
    """Return the reaction count, post count and share of reactions per channel and emoticon."""
    results = F.try_variant_get(
        F.try_parse_json("reactions"),
        "$.results",
        "array<struct<emoticon:string, count:variant>>",
    )
    exploded = posts.select(*POST_KEY, F.inline(results))
    reactions = exploded.withColumn(
        "count", variant_as_exact_type(F.col("count"), "bigint")
    )
    emoticon_totals = (
        filter_not_null(reactions, "emoticon")
        .filter(F.col("count") > 0)
        .groupBy("channel_name", "emoticon")
        .agg(
            F.sum("count").alias("reactions"),
            F.count_distinct("message_id").alias("posts"),
        )
    )
    # Window partitions stay small: one row per channel and emoticon, regardless of post volume.
    channel_total = F.sum("reactions").over(Window.partitionBy("channel_name"))
    return emoticon_totals.withColumn("share", F.col("reactions") / channel_total)
