"""Run object detection on stored images and append the bounding boxes to the detections table."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.times import run_timestamp
from channelhouse.imaging.detection import (
    CategoryRule,
    detect_objects,
    explode_detections,
    split_failed_images,
)
from channelhouse.imaging.detectors import Detector
from channelhouse.models.purges import exclude_purged_rows
from channelhouse.operators.frames import cached
from channelhouse.schemas import MAX_NAME_LENGTH
from channelhouse.scratch import materialize
from channelhouse.sources.image_store import (
    list_images,
    filter_image_files,
    read_images,
)
from channelhouse.sources.warehouse import Transaction


class EnrichmentResult(NamedTuple):
    """The rows that one run appended to ``image_detections`` and ``failed_images``."""

    detections: DataFrame
    failed: DataFrame


def enrich_store(
    transaction: Transaction,
    store_root: str,
    detector: Detector,
    as_of: datetime | None = None,
    rule: CategoryRule = "running",
    only_new: bool = False,
    known_files: DataFrame | None = None,
) -> EnrichmentResult:
    """Run object detection on an image store. With ``only_new``, skip images already scored.

    Pass ``known_files`` to avoid listing the store. It is a table of ``image_path`` and
    ``size_bytes``, such as ``photo_log`` or a bucket inventory.
    """
    spark = transaction.spark
    if known_files is None:
        paths = list_images(spark, store_root)
    else:
        by_path = filter_image_files(known_files).groupBy("image_path")
        paths = materialize(by_path.agg(F.max("size_bytes").alias("size_bytes")))
    if only_new:
        paths = materialize(unscored(paths, transaction.read("image_detections")))
    return enrich_images(
        transaction, read_images(spark, store_root, paths), detector, as_of, rule
    )


def unscored(paths: DataFrame, detections: DataFrame) -> DataFrame:
    """Return the rows whose ``image_path`` has no detection row, not even a ``none`` row."""
    return paths.join(
        detections.select("image_path").distinct(), "image_path", "left_anti"
    )


def enrich_images(
    transaction: Transaction,
    images: DataFrame,
    detector: Detector,
    as_of: datetime | None = None,
    rule: CategoryRule = "running",
    only_new: bool = False,
) -> EnrichmentResult:
    """Score each ``(image_path, content)`` image once and append the detections and failures."""
    if any(len(name) > MAX_NAME_LENGTH for name in detector.class_names.values()):
        raise ValueError(f"class names may have at most {MAX_NAME_LENGTH} characters")
    images = exclude_purged_rows(images, transaction)
    if only_new:
        # Anti-join the paths alone, so that a small backlog does not shuffle image bytes.
        unscored_paths = unscored(
            images.select("image_path"), transaction.read("image_detections")
        )
        images = images.join(materialize(unscored_paths), "image_path", "left_semi")
    with cached(detect_objects(images, detector)) as scored:
        readable, failed = split_failed_images(scored)
        detections = explode_detections(readable, detector.class_names, rule)
        return EnrichmentResult(
            append_detections(transaction, detections, as_of),
            transaction.append("failed_images", failed.hint("rebalance")),
        )


def append_detections(
    transaction: Transaction, detections: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Append detections with the run timestamp and new ids assigned in bounding box order."""
    timestamped = detections.withColumn("created_at", run_timestamp(as_of))
    return transaction.append_with_ids("image_detections", timestamped)
