"""Staging models for typed messages and the latest version of each post."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.payload import (
    COUNTERS,
    cast_counter,
    extract_top_level_fields,
)
from channelhouse.functions.text import text_length
from channelhouse.functions.times import message_day, message_hour
from channelhouse.operators.frames import conform
from channelhouse.operators.ranking import first_per_group
from channelhouse.schemas import POST_KEY, RAW_MESSAGES

STAGING_VIEW = "stg_messages"


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def drop_null_ids(raw: DataFrame) -> DataFrame:
    """Drop rows with a null ``message_id``.

    This is the only cleaning done in staging: duplicates, empty text and other nulls are kept.
    """
    return filter_not_null(raw, "message_id")


def stage_messages(
    raw: DataFrame, tz: str = "UTC", strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage each raw row that has a message ID, adding its counters and its day and hour in ``tz``.

    A counter that is not a valid 32-bit integer becomes null, or fails the query if ``strict``.
    ``keep`` lists extra raw columns to pass through.
    """
    df = drop_null_ids(conform(raw, RAW_MESSAGES))
    return df.withColumn(
        "_counters", extract_top_level_fields("raw_data", COUNTERS)
    ).select(
        "message_id",
        "channel_name",
        "message_date",
        "message_text",
        "has_image",
        "image_path",
        "scraped_at",
        message_day("message_date", tz).alias("message_day"),
        message_hour("message_date", tz).alias("message_hour"),
        text_length("message_text").alias("text_length"),
        *[
            cast_counter(F.col("_counters"), counter, strict).alias(counter)
            for counter in COUNTERS
        ],
        *keep,
    )


def with_payload_keys(raw: DataFrame, *keys: str) -> DataFrame:
    """Replace ``raw_data`` with a column for each given top-level key, parsing the JSON once.

    Counters are cast to integers as in staging. Other values remain JSON text.
    """
    if not keys:
        return raw.drop("raw_data")
    fields = {key: F.col("raw_data")[key] for key in keys}
    values = {
        key: col.try_cast("int") if key in COUNTERS else col
        for key, col in fields.items()
    }
    parsed = raw.withColumn("raw_data", extract_top_level_fields("raw_data", keys))
    return parsed.withColumns(values).drop("raw_data")


def newest_scrape_first() -> list[Column]:
    """Return a sort order of latest scrape first, nulls last, with ties broken by latest load."""
    return [F.desc_nulls_last("scraped_at"), F.desc("id")]


def latest_posts(raw: DataFrame, *payload_keys: str) -> DataFrame:
    """Return the most recently scraped raw row for each post, with the requested payload fields.

    Rescrapes and reloads duplicate posts in the raw table, so post-level reports should start here.
    The payload is pruned before the shuffle because it accounts for most of the row size.
    """
    df = with_payload_keys(filter_not_null(raw, *POST_KEY), *payload_keys)
    return first_per_group(df, POST_KEY, newest_scrape_first())
