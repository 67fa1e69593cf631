"""Run object detection on images and convert the resulting boxes to detection rows."""

from collections.abc import Iterator, Mapping
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.images import (
    NO_BOX,
    PERSON,
    category_from_flags,
    class_name,
    parse_image_path,
    round_confidence,
)
from channelhouse.imaging.detectors import Detector

CategoryRule = Literal["running", "image"]

_SCORED_SCHEMA = """
    image_path string, boxes array<struct<class_id: bigint, confidence: double>>, error string
"""
_BOXES_ARROW_TYPE = pa.list_(
    pa.struct({"class_id": pa.int64(), "confidence": pa.float64()})
)


def detect_objects(images: DataFrame, detector: Detector) -> DataFrame:
    """Run the detector on ``(image_path, content)`` rows, returning ``(image_path, boxes, error)``.

    Each task loads the model once. If inference fails for an image, its row gets an error message
    instead of boxes and the job continues.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detect = None
        for batch in batches:
            detect = detect or detector.load()
            boxes = [None] * len(batch)
            errors = [None] * len(batch)
            for i, content in enumerate(batch["content"]):
                try:
                    boxes[i] = list(detect(content.as_py()))
                except (ImportError, MemoryError):
                    # These indicate an executor problem rather than a bad image.
                    raise
                except Exception as error:
                    errors[i] = f"{type(error).__name__}: {error}"
            columns = [
                batch["image_path"],
                pa.array(boxes, _BOXES_ARROW_TYPE),
                pa.array(errors, pa.string()),
            ]
            yield pa.record_batch(columns, names=["image_path", "boxes", "error"])

    return images.select("image_path", "content").mapInArrow(
        score_batches, _SCORED_SCHEMA
    )


def split_failed_images(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into successful rows (boxes may be empty) and failed ``(image_path, error)`` rows."""
    has_error = F.col("error").isNotNull()
    return scored.filter(~has_error).drop("error"), scored.filter(has_error).drop(
        "boxes"
    )


def explode_detections(
    scored: DataFrame, class_names: Mapping[int, str], rule: CategoryRule = "running"
) -> DataFrame:
    """Return one row per box in detector order, or one ``none`` row for an image without boxes.

    The ``running`` rule marks an image's first person box and all later boxes as promotional. The
    ``image`` rule marks every box as promotional if the image contains a person.
    """
    if rule not in ("running", "image"):
        raise ValueError(f"unknown category rule: {rule}")
    classes = F.transform("boxes", lambda box: class_name(box.class_id, class_names))
    first_person = F.array_position(classes, PERSON) - 1
    images = scored.withColumns(
        {"first_person": first_person, **parse_image_path("image_path")}
    )
    boxes = images.select("*", F.posexplode_outer("boxes").alias("box_index", "box"))
    has_person = F.col("first_person") >= 0
    if rule == "running":
        has_person &= F.col("first_person") <= F.col("box_index")
    detections = boxes.select(
        "message_id",
        "channel_name",
        "image_path",
        "box_index",
        class_name(F.col("box.class_id"), class_names).alias("detected_class"),
        round_confidence(F.col("box.confidence")).alias("confidence_score"),
        category_from_flags(has_person, F.col("box_index").isNotNull()).alias(
            "image_category"
        ),
    )
    return fill_empty_detections(detections)


def fill_empty_detections(detections: DataFrame) -> DataFrame:
    """Fill in placeholder values for images without boxes, to record that they were scored."""
    defaults = {"detected_class": NO_BOX, "confidence_score": 0.0, "box_index": 0}
    has_no_box = F.col("box_index").isNull()
    return detections.withColumns(
        {
            name: F.when(has_no_box, value).otherwise(F.col(name))
            for name, value in defaults.items()
        }
    )
