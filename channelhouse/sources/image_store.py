"""Read and write the image store: one file per photo, with the channel and message in its path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.functions.images import IMAGE_SUFFIX, photo_path
from channelhouse.sources.files import list_files, read_files, write_files


def filter_image_files(files: DataFrame) -> DataFrame:
    """Keep rows whose ``image_path`` has the image suffix, excluding files like ``7.jpg.tmp``."""
    return files.filter(F.col("image_path").endswith(IMAGE_SUFFIX))


def list_images(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list images as ``(image_path, size_bytes)``. A missing store yields no rows."""
    return list_files(spark, root, IMAGE_SUFFIX).withColumnRenamed("path", "image_path")


def read_images(
    spark: SparkSession, root: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read ``(image_path, content)`` for all images or those in ``listing``, even empty files."""
    return read_files(
        list_images(spark, root) if listing is None else listing, root, "image_path"
    )


def write_media(photos: DataFrame, root: str) -> DataFrame:
    """Write ``(channel_name, message_id, content)`` photos to the store, continuing on failure.

    Returns each post with ``is_stored``, plus ``image_path`` and ``size_bytes`` on success or
    ``error`` on failure. Null content (a failed download) leaves any existing file unchanged.
    """
    path = photo_path("channel_name", F.col("message_id"))
    files = photos.withColumns(
        {"image_path": path, "size_bytes": F.length("content").cast("long")}
    )
    is_stored = F.col("error").isNull()
    return write_files(files, root, "image_path", keep_going=True).select(
        "channel_name",
        "message_id",
        is_stored.alias("is_stored"),
        *[
            F.when(is_stored, F.col(name)).alias(name)
            for name in ("image_path", "size_bytes")
        ],
        "error",
    )
