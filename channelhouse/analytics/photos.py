"""Reports on images, posts and detector performance, based on stored detections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.analytics.overview import filter_box_detections
from channelhouse.functions.images import (
    PERSON,
    PRODUCT_DISPLAY,
    PROMOTIONAL,
    UNCLEAR,
    category_from_classes,
    aggregate_category,
    is_box,
)
from channelhouse.models.dimensions import classify_rows
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.cooccurrence import count_pairs
from channelhouse.operators.ranking import first_per_group
from channelhouse.operators.sequences import OrderedGroups, is_median_row
from channelhouse.schemas import POST_KEY
from channelhouse.scratch import materialize

# Categories for posts with no photo and for posts whose photo has no detection rows.
NO_IMAGE = "no_image"
UNSCORED = "unscored"


def classify_images(detections: DataFrame) -> DataFrame:
    """Return each image's category and highest-confidence class from its latest scoring run."""
    detected_class = F.col("detected_class")
    # Break ties on confidence by lowest id. Bitwise NOT reverses the id order for the max aggregate.
    sort_key = F.struct("confidence_score", F.bitwise_not("id"), detected_class)
    scoring_runs = (
        filter_not_null(detections, "image_path")
        .groupBy("image_path", "created_at")
        .agg(
            F.count_if(is_box(detected_class)).alias("box_count"),
            aggregate_category(detected_class).alias("image_category"),
            F.max(F.when(is_box(detected_class), sort_key)).detected_class.alias(
                "top_class"
            ),
        )
    )
    latest = first_per_group(
        scoring_runs, ["image_path"], [F.desc_nulls_last("created_at")]
    )
    return latest.drop("created_at")


def with_image_category(posts: DataFrame, detections: DataFrame) -> DataFrame:
    """Add each post's ``image_category``, derived from all detection rows matching its key."""
    categories = (
        filter_not_null(detections, *POST_KEY)
        .groupBy(*POST_KEY)
        .agg(aggregate_category(F.col("detected_class")).alias("image_category"))
    )
    photo_category = F.coalesce("image_category", F.lit(UNSCORED))
    return posts.join(categories, POST_KEY, "left").withColumn(
        "image_category", F.when(F.col("has_image"), photo_category).otherwise(NO_IMAGE)
    )


def visual_content_by_channel(posts: DataFrame, detections: DataFrame) -> DataFrame:
    """Return each channel's share of photo posts and its post count per image category."""
    return (
        with_image_category(posts, detections)
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("has_image").alias("photo_posts"),
            (F.count_if("has_image") / F.count("*")).alias("photo_share"),
            *[
                F.count_if(F.col("image_category") == category).alias(
                    f"{category}_posts"
                )
                for category in (PROMOTIONAL, PRODUCT_DISPLAY, UNCLEAR, UNSCORED)
            ],
        )
    )


def engagement_by_image_category(
    posts: DataFrame, detections: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Return mean and exact median views, and mean forwards, by channel type and image category."""
    group_keys = ["channel_type", "image_category"]
    histogram = (
        classify_rows(
            with_image_category(posts, detections), tracked, sample_from=posts
        )
        .groupBy(*group_keys, "views")
        .agg(
            F.count("*").alias("posts"),
            F.count("views").alias("viewed"),
            F.sum("forwards").alias("forwards"),
            F.count("forwards").alias("forwarded"),
        )
    )
    views = F.col("views").cast("double")
    frequency = F.col("viewed")
    cumulative = OrderedGroups(group_keys, ["views"]).with_running_total(
        histogram, frequency
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum("posts").alias("posts"),
        F.try_divide(F.sum(views * frequency), F.sum(frequency)).alias("avg_views"),
        F.avg(F.when(is_median_row(frequency), views)).alias("median_views"),
        F.try_divide(F.sum("forwards"), F.sum("forwarded")).alias("avg_forwards"),
    )


def class_cooccurrence(detections: DataFrame) -> DataFrame:
    """Return the image count and lift for each pair of classes that co-occur in an image."""
    class_sets = materialize(
        filter_box_detections(filter_not_null(detections, "image_path"))
        .groupBy("image_path")
        .agg(F.sort_array(F.collect_set("detected_class")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )
    pair_counts = materialize(
        count_pairs(class_sets.withColumn("scope", F.lit(""))).drop("scope")
    )
    class_counts = pair_counts.filter(F.col("item_a") == F.col("item_b")).drop("item_b")
    n_images = class_sets.select(F.sum("weight")).scalar()
    count_ab = F.col("images").cast("double")
    count_a = F.col("images_a").cast("double")
    return (
        pair_counts.filter(F.col("item_a") < F.col("item_b"))
        .toDF("class_a", "class_b", "images")
        .join(class_counts.toDF("class_a", "images_a"), "class_a")
        .join(class_counts.toDF("class_b", "images_b"), "class_b")
        .withColumn("lift", count_ab * n_images / (count_a * F.col("images_b")))
        .select("class_a", "class_b", "images", "images_a", "images_b", "lift")
    )


def rescoring_changes(detections: DataFrame) -> DataFrame:
    """Find images whose set of classes differs between their first and latest scoring runs."""
    box_class = F.when(is_box(F.col("detected_class")), F.col("detected_class"))
    images = (
        filter_not_null(detections, "image_path", "created_at")
        .groupBy("image_path", "created_at")
        .agg(F.sort_array(F.collect_set(box_class)).alias("classes"))
        .groupBy("image_path")
        .agg(
            F.count("*").alias("scorings"),
            F.min_by("classes", "created_at").alias("first"),
            F.max_by("classes", "created_at").alias("last"),
        )
    )
    first_classes = F.col("first")
    last_classes = F.col("last")
    return images.filter(first_classes != last_classes).select(
        "image_path",
        "scorings",
        category_from_classes(first_classes).alias("first_category"),
        category_from_classes(last_classes).alias("last_category"),
        F.size(F.array_except(last_classes, first_classes)).alias("classes_added"),
        F.size(F.array_except(first_classes, last_classes)).alias("classes_dropped"),
    )


def compare_detectors(
    stored: DataFrame, rescored: DataFrame, failed: DataFrame
) -> DataFrame:
    """Count images per transition from their stored category to a new model's category.

    ``stored`` is the detections table, ``rescored`` the new model's detection rows and ``failed``
    the images on which it failed, whose new category is ``failed``. A category is null if the image
    is missing from that side. ``share`` is relative to all images in the stored category.
    """
    stored_categories = classify_images(stored).withColumnRenamed(
        "image_category", "stored_category"
    )
    new_categories = rescored.groupBy("image_path").agg(
        aggregate_category(F.col("detected_class")).alias("new_category")
    )
    transitions = (
        stored_categories.join(
            new_categories.union(failed.select("image_path", F.lit("failed"))),
            "image_path",
            "full",
        )
        .groupBy("stored_category", "new_category")
        .agg(F.count("*").alias("images"))
    )
    category_total = F.sum("images").over(Window.partitionBy("stored_category"))
    return transitions.withColumn("share", F.col("images") / category_total)


def unanimous_labels(annotations: DataFrame) -> DataFrame:
    """Return ``(image_path, label)`` for images on which all human annotations agree."""
    label = F.when(
        F.min("judged_category") == F.max("judged_category"), F.min("judged_category")
    )
    return filter_not_null(
        annotations.groupBy("image_path").agg(label.alias("label")), "label"
    )


def labeled_person_scores(detections: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return ``is_promotional`` and the max person ``confidence_score`` per scored, labeled image."""
    person_score = F.when(F.col("detected_class") == PERSON, F.col("confidence_score"))
    scores = detections.groupBy("image_path").agg(
        F.max(person_score).alias("confidence_score")
    )
    return scores.join(unanimous_labels(annotations), "image_path").select(
        "confidence_score", (F.col("label") == PROMOTIONAL).alias("is_promotional")
    )


def person_threshold_sweep(
    detections: DataFrame, annotations: DataFrame, step: int = 5
) -> DataFrame:
    """Return precision and recall per threshold for predicting promotional from person scores."""
    is_promotional = F.col("is_promotional")

    def confusion_counts(threshold_percent: int) -> Column:
        predicted = F.coalesce(
            F.col("confidence_score") >= threshold_percent / 100, F.lit(False)
        )
        return F.struct(
            F.lit(threshold_percent).alias("threshold_percent"),
            F.count_if(predicted & is_promotional).alias("true_positives"),
            F.count_if(predicted & ~is_promotional).alias("false_positives"),
            F.count_if(~predicted & is_promotional).alias("false_negatives"),
        )

    sweep = F.array(*map(confusion_counts, range(0, 100, step))).alias("sweep")
    counts = (
        labeled_person_scores(detections, annotations)
        .agg(sweep)
        .select(F.inline("sweep"))
    )
    true_positives = F.col("true_positives")
    return counts.withColumns(
        {
            "precision_rate": F.try_divide(
                true_positives, true_positives + F.col("false_positives")
            ),
            "recall_rate": F.try_divide(
                true_positives, true_positives + F.col("false_negatives")
            ),
        }
    )
