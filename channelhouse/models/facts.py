"""Fact tables for messages and image detections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.images import PERSON, category_from_flags, is_box
from channelhouse.models.dimensions import classify_rows
from channelhouse.operators.skew import lookup, lookup_reference_table
from channelhouse.schemas import POST_KEY


def join_channel_key(staged: DataFrame, dim_channels: DataFrame) -> DataFrame:
    """Add ``channel_key``. Null channel names never match, so the not-null check catches them."""
    return lookup(
        staged, dim_channels.select("channel_name", "channel_key"), ["channel_name"]
    )


def join_date_key(staged: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Add ``date_key``, which is null for messages without a date."""
    date_keys = dim_dates.select(F.col("full_date").alias("message_day"), "date_key")
    return lookup_reference_table(staged, date_keys, ["message_day"])


def build_fct_messages(
    staged: DataFrame,
    dim_channels: DataFrame,
    dim_dates: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one fact row per staged row, with dimension keys and any extra columns in ``keep``."""
    return join_channel_key(join_date_key(staged, dim_dates), dim_channels).select(
        "message_id",
        "channel_key",
        "date_key",
        "channel_name",
        "message_date",
        "message_text",
        "text_length",
        "has_image",
        "image_path",
        "views",
        "forwards",
        "scraped_at",
        *keep,
    )


def running_image_category(detections: DataFrame) -> DataFrame:
    """Set ``image_category`` from the boxes up to and including each row, per image scoring run.

    Only the IDs of a run's first person and first box matter. They are aggregated and joined back
    because a running window would send all rows of a heavily skewed image to a single task.
    """
    detected_class = F.col("detected_class")
    row_id = F.col("id")
    # Use a struct as a null-safe join key: nulls inside a struct compare equal.
    keyed = detections.withColumn("scoring", F.struct("image_path", "created_at"))
    first_ids = keyed.groupBy("scoring").agg(
        F.min(F.when(detected_class == PERSON, row_id)).alias("first_person"),
        F.min(F.when(is_box(detected_class), row_id)).alias("first_box"),
    )
    category = category_from_flags(
        F.col("first_person") <= row_id, F.col("first_box") <= row_id
    )
    categorized = lookup(keyed, first_ids, ["scoring"]).withColumn(
        "image_category", category
    )
    return categorized.drop("scoring", "first_person", "first_box")


def build_fct_image_detections(
    detections: DataFrame, posts: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Build one fact row per detection row, enriched with channel type, post date and views."""
    post_attrs = posts.select(
        *POST_KEY, F.lit(True).alias("has_post"), "message_date", "views"
    )
    classified = classify_rows(
        running_image_category(detections), tracked, sample_from=detections
    )
    enriched = lookup(classified, post_attrs, POST_KEY, sample_from=detections)
    return enriched.fillna({"has_post": False}).select(
        "id",
        *POST_KEY,
        "detected_class",
        "confidence_score",
        "image_category",
        "channel_type",
        "has_post",
        "message_date",
        "views",
    )
