"""Full and incremental builds of the channel and date dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.times import (
    calendar_names,
    calendar_parts,
    day_of_week,
    is_weekend,
)
from channelhouse.operators.frames import union_batches
from channelhouse.operators.sequences import OrderedGroups
from channelhouse.operators.skew import lookup

# Valid channel types. The last is the default for untracked or unmapped channels.
CHANNEL_TYPES = ("Medical", "Cosmetics", "Pharmaceutical", "Other")
OTHER_TYPE = CHANNEL_TYPES[-1]

_CHANNEL_COLUMNS = [
    "channel_key",
    "channel_name",
    "channel_type",
    "first_post_date",
    "last_post_date",
    "total_posts",
    "total_images",
]


def classify_channel(totals: DataFrame, tracked: DataFrame) -> DataFrame:
    """Add ``channel_type`` from ``tracked`` by exact name match, defaulting to Other.

    Intended for aggregates with few rows per channel. Use ``classify_rows`` otherwise.
    """
    joined = totals.join(
        tracked.select("channel_name", "channel_type"), "channel_name", "left"
    )
    return joined.fillna({"channel_type": OTHER_TYPE})


def classify_rows(
    df: DataFrame, tracked: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add ``channel_type`` like ``classify_channel``, using the skew-aware ``lookup`` join."""
    channel_types = tracked.select("channel_name", "channel_type")
    joined = lookup(df, channel_types, ["channel_name"], sample_from=sample_from)
    return joined.fillna({"channel_type": OTHER_TYPE})


def channel_stats(staged: DataFrame) -> DataFrame:
    """Aggregate each channel's date range and totals. ``total_images`` is null if all flags are."""
    return staged.groupBy("channel_name").agg(
        F.min("message_date").alias("first_post_date"),
        F.max("message_date").alias("last_post_date"),
        F.count("*").alias("total_posts"),
        F.sum(F.col("has_image").cast("int")).alias("total_images"),
    )


def assign_channel_key(stats: DataFrame) -> DataFrame:
    """Assign surrogate keys starting at 1, in binary order of channel name with nulls last."""
    numbered = _channels_by_name().with_running_total(stats, F.lit(1))
    return numbered.withColumnRenamed("running_total", "channel_key").drop(
        "group_total"
    )


def build_dim_channels(staged: DataFrame, tracked: DataFrame) -> DataFrame:
    """Build the channel dimension: one row per channel name with messages, including null."""
    classified = classify_channel(channel_stats(staged), tracked)
    return assign_channel_key(classified).select(*_CHANNEL_COLUMNS)


def extend_dim_channels(
    dim_channels: DataFrame, staged: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Merge newly staged rows into the channel totals.

    Existing keys are preserved, and new channels get the next keys in name order.
    """
    merged = (
        union_batches(dim_channels, channel_stats(staged))
        .groupBy("channel_name")
        .agg(
            F.max("channel_key").alias("channel_key"),
            F.min("first_post_date").alias("first_post_date"),
            F.max("last_post_date").alias("last_post_date"),
            F.sum("total_posts").alias("total_posts"),
            F.sum("total_images").alias("total_images"),
        )
        .dropna(how="all", subset=["channel_key", "channel_name"])
    )
    is_new = F.col("channel_key").isNull()
    numbered = _channels_by_name().with_running_total(
        classify_channel(merged, tracked), is_new
    )
    new_key = _max_key(dim_channels, "channel_key") + F.col("running_total")
    keyed = numbered.withColumn("channel_key", F.coalesce("channel_key", new_key))
    return keyed.select(*_CHANNEL_COLUMNS)


def _channels_by_name() -> OrderedGroups:
    return OrderedGroups([], [F.asc_nulls_last("channel_name")])


def _max_key(dimension: DataFrame, key: str) -> Column:
    return F.coalesce(dimension.select(F.max(key)).scalar(), F.lit(0))


def date_spine(staged: DataFrame) -> DataFrame:
    """Return the distinct message dates, including null. Gaps are not filled."""
    return staged.select(F.col("message_day").alias("full_date")).distinct()


def assign_date_key(spine: DataFrame, after: Column | int = 0) -> DataFrame:
    """Assign surrogate keys starting at ``after + 1``, in date order with nulls last.

    An unpartitioned window is safe because the number of distinct dates is bounded.
    """
    row_number = F.row_number().over(Window.orderBy(F.asc_nulls_last("full_date")))
    return spine.withColumn("date_key", row_number.cast("long") + after)


def build_dim_dates(staged: DataFrame) -> DataFrame:
    """Build the date dimension: one row per date with messages, plus calendar attributes."""
    return _add_calendar_attributes(assign_date_key(date_spine(staged)))


def extend_dim_dates(dim_dates: DataFrame, staged: DataFrame) -> DataFrame:
    """Append new dates, continuing the existing key sequence."""
    new_dates = date_spine(staged).dropna().join(dim_dates, "full_date", "left_anti")
    keyed = assign_date_key(new_dates, after=_max_key(dim_dates, "date_key"))
    return dim_dates.unionByName(_add_calendar_attributes(keyed))


def _add_calendar_attributes(dates: DataFrame) -> DataFrame:
    full_date = F.col("full_date").cast("date")
    return dates.select("date_key", "full_date").withColumns(
        {
            **calendar_parts(full_date),
            "day_of_week": day_of_week(full_date),
            **calendar_names(full_date),
            "is_weekend": is_weekend(full_date),
        }
    )
