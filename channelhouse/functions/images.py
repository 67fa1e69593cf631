"""Column expressions for image paths, detected classes, confidence scores and image categories."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Photos are stored as <IMAGE_FOLDER>/<channel>/<message id><IMAGE_SUFFIX>.
IMAGE_FOLDER = "data/raw/images"
IMAGE_SUFFIX = ".jpg"

# PERSON makes an image promotional; NO_BOX is recorded for an image with no bounding boxes.
PERSON = "person"
NO_BOX = "none"

# Image categories.
PROMOTIONAL = "promotional"
PRODUCT_DISPLAY = "product_display"
UNCLEAR = "unclear"


def photo_folder(channel_name: Column | str) -> Column:
    return F.concat(F.lit(f"{IMAGE_FOLDER}/"), channel_name, F.lit("/"))


def photo_path(channel_name: Column | str, message_id: Column) -> Column:
    """Return the storage path of a post's photo, or null if either input is null."""
    file_name = F.concat(message_id.cast("string"), F.lit(IMAGE_SUFFIX))
    return F.concat(photo_folder(channel_name), file_name)


def parse_image_path(path: Column | str) -> dict[str, Column]:
    """Extract the channel name from the parent folder and the message ID from the file stem."""
    stem = F.regexp_extract(path, r"(?:\A|/)([0-9]+)\.[^./]+\z", 1)
    return {
        "channel_name": F.try_element_at(F.split(path, "/"), F.lit(-2)),
        "message_id": stem.try_cast("long"),
    }


def class_name(class_id: Column, names: Mapping[int, str]) -> Column:
    ids = F.lit(list(names)).cast("array<bigint>")
    labels = F.lit(list(names.values()))
    return F.try_element_at(
        F.map_from_arrays(ids, labels.cast("array<string>")), class_id
    )


def is_box(detected_class: Column) -> Column:
    """Return true if a detection row represents an object, not an empty image or unknown class."""
    return detected_class.isNotNull() & (detected_class != NO_BOX)


def category_from_flags(has_person: Column, has_box: Column) -> Column:
    return (
        F.when(has_person, PROMOTIONAL)
        .when(has_box, PRODUCT_DISPLAY)
        .otherwise(UNCLEAR)
    )


def category_from_classes(classes: Column) -> Column:
    """Derive an image's category from the array of its detected classes."""
    return category_from_flags(F.array_contains(classes, PERSON), F.size(classes) > 0)


def aggregate_category(detected_class: Column) -> Column:
    """Aggregate a group of detection rows into a single image category."""
    return category_from_flags(
        F.bool_or(detected_class == PERSON), F.bool_or(is_box(detected_class))
    )


def round_confidence(confidence: Column) -> Column:
    """Round a confidence score to four decimal places using half-even rounding."""
    return F.bround(confidence.cast("double"), 4)


def rounded_mean(confidence: Column) -> Column:
    """Compute a group's mean to three decimal places, rounding halves away from zero.

    Values are summed as decimals, so the result does not depend on how the rows are partitioned.
    """
    return F.round(F.avg(confidence.cast("decimal(18,17)")), 3).cast("double")
