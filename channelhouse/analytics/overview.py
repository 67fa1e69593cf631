"""Warehouse summary reports: channels, most detected objects and overall totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.analytics.messages import validate_limit
from channelhouse.functions.images import is_box, rounded_mean


def list_channels(dim_channels: DataFrame) -> DataFrame:
    """List all channels with their type, totals and active period, by descending post count."""
    return dim_channels.select(
        "channel_name",
        "channel_type",
        "total_posts",
        "total_images",
        "first_post_date",
        "last_post_date",
    ).orderBy(F.desc("total_posts"), F.asc_nulls_last("channel_name"))


def filter_box_detections(detections: DataFrame) -> DataFrame:
    """Keep bounding box rows, dropping the placeholder rows for images with no detections."""
    return detections.filter(is_box(F.col("detected_class")))


def detection_summary(detections: DataFrame) -> DataFrame:
    """Return the bounding box count and mean confidence per class."""
    return (
        filter_box_detections(detections)
        .groupBy("detected_class")
        .agg(
            F.count("*").alias("detection_count"),
            rounded_mean(F.col("confidence_score")).alias("avg_confidence"),
        )
    )


def top_detections(detections: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently detected classes."""
    ranked = detection_summary(detections).orderBy(
        F.desc("detection_count"), "detected_class"
    )
    return ranked.limit(validate_limit(limit))


def warehouse_stats(messages: DataFrame, detections: DataFrame) -> DataFrame:
    """Return one row of totals, scanning each table once. Empty tables yield zeros."""
    box_count = filter_box_detections(detections).select(F.count("*")).scalar()
    totals = messages.agg(
        F.count("*").alias("total_messages"),
        F.count_if("has_image").alias("total_with_images"),
        F.count_distinct("channel_name").alias("total_channels"),
    )
    return totals.select(
        "total_messages",
        "total_with_images",
        box_count.alias("total_detections"),
        "total_channels",
    )
