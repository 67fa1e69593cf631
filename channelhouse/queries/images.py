"""Image scoring queries and reports on the image store and its detections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.analytics import audits, photos
from channelhouse.functions.payload import COUNTERS
from channelhouse.imaging import detection
from channelhouse.imaging.detectors import Detector, build_template_detector
from channelhouse.imaging.neural import load_onnx_detector
from channelhouse.plans import enrichment
from channelhouse.queries.workspace import Workspace, load_posts
from channelhouse.scratch import materialize
from channelhouse.sources.datasets import load_packed_files, load_table
from channelhouse.sources.image_store import filter_image_files


def _load_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "image_detections")


def enrich_images(
    spark: SparkSession,
    data_dir: str,
    detector: Detector | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Score all stored images (template model by default) and return one row per bounding box."""
    ws = Workspace(spark, data_dir)
    ws.run(
        enrichment.enrich_store, ws.restore_images(), detector or ws.detector(), as_of
    )
    return ws.warehouse.read("image_detections").select(
        "image_path",
        "box_index",
        "message_id",
        "channel_name",
        "detected_class",
        "confidence_score",
        "image_category",
    )


def enrich_new_images(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Score images missing from the detections table and return one row per newly scored image."""
    ws = Workspace(spark, data_dir, "image_detections")
    images = filter_image_files(ws.table("image_files"))
    result = ws.run(
        enrichment.enrich_images,
        images,
        ws.detector(),
        as_of,
        rule="image",
        only_new=True,
    )
    return result.detections.groupBy("image_path").agg(
        F.count("*").alias("rows_added"),
        F.max("image_category").alias("image_category"),
        F.max("confidence_score").alias("best_confidence"),
    )


def detect_objects_pretrained(
    spark: SparkSession,
    data_dir: str,
    model: str,
    classes: str | None = None,
    enlarge: bool = True,
) -> DataFrame:
    """Run a pretrained ONNX model on all photos and thumbnails; return one row per bounding box.

    ``model`` is the path to your model file. ``classes``, a file with one class name per line, is
    required only if the model does not include its class names.
    """
    ws = Workspace(spark, data_dir)
    detector = load_onnx_detector(spark, model, classes, enlarge=enlarge)
    result = ws.run(
        enrichment.enrich_images, filter_image_files(ws.files("image_files")), detector
    )
    return result.detections.drop("id", "created_at")


def image_store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored image with its post, its size and whether it is readable."""
    return audits.image_store_inventory(load_table(spark, data_dir, "image_files"))


def reconcile_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile messages, files and detections to find missing, orphaned and unscored images."""
    raw = load_table(spark, data_dir, "raw_messages")
    files = load_table(spark, data_dir, "image_files")
    return audits.reconcile_images(raw, files, _load_detections(spark, data_dir))


def enrichment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unscored and stale images per day, and the scoring latency of the rest."""
    files = load_table(spark, data_dir, "image_files")
    return audits.enrichment_lag(files, _load_detections(spark, data_dir))


def classify_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scored image as promotional, product display or unclear."""
    return photos.classify_images(_load_detections(spark, data_dir))


def visual_content_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize photo usage and image categories per channel."""
    posts = load_posts(spark, data_dir)
    return photos.visual_content_by_channel(posts, _load_detections(spark, data_dir))


def engagement_by_image_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views and forwards of posts with people, with products and without photos."""
    posts = load_posts(spark, data_dir, *COUNTERS)
    tracked = load_table(spark, data_dir, "tracked_channels")
    return photos.engagement_by_image_category(
        posts, _load_detections(spark, data_dir), tracked
    )


def object_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for pairs of object classes in photos."""
    return photos.class_cooccurrence(_load_detections(spark, data_dir))


def rescoring_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images whose detected classes changed between their first and latest scoring runs."""
    return photos.rescoring_changes(_load_detections(spark, data_dir))


def compare_detectors(
    spark: SparkSession, data_dir: str, detector: Detector | None = None
) -> DataFrame:
    """Preview how a new detector would change the stored image categories before rollout."""
    detector = detector or build_template_detector(
        load_table(spark, data_dir, "detector_classes")
    )
    images = filter_image_files(load_packed_files(spark, data_dir, "image_files"))
    results = materialize(detection.detect_objects(images, detector))
    scored, failed = detection.split_failed_images(results)
    rescored = detection.explode_detections(scored, detector.class_names)
    return photos.compare_detectors(_load_detections(spark, data_dir), rescored, failed)


def person_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the person rule finds promotional photos at each confidence threshold."""
    labels = load_table(spark, data_dir, "image_labels")
    return photos.person_threshold_sweep(_load_detections(spark, data_dir), labels)
