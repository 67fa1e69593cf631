"""Tests for image and detection reports, with hand-computed expected results."""

from datetime import date
from functools import partial

from channelhouse.queries import images, marts
from tests.support.detectors import StubDetector
from tests.support.rows import message, encode_pgm, utc

EARLY, LATE = "2025-01-06", "2025-01-07"


def path(message_id):
    return f"data/raw/images/shop/{message_id}.jpg"


def scoring(message_id, created_at, *classes):
    """Build the detection rows for one scoring run of an image, with increasing confidence."""
    image_fields = {
        "channel_name": "shop",
        "message_id": message_id,
        "image_path": path(message_id),
    }
    return [
        {
            **image_fields,
            "detected_class": name,
            "confidence_score": n / 10,
            "created_at": created_at and utc(created_at),
        }
        for n, name in enumerate(classes)
    ]


def stored(message_id, content=b"", modified_at=EARLY):
    return {
        "image_path": path(message_id),
        "content": content,
        "modified_at": utc(modified_at),
    }


def test_classifies_images_by_latest_scoring_run(report):
    detections = scoring(1, EARLY, "person") + scoring(
        1, LATE, "cup", "cup", "bottle", None
    )
    detections += scoring(2, None, "person") + scoring(2, EARLY, "none")
    detections += scoring(3, None, "person", "cup")
    assert report(images.classify_images, image_detections=detections) == [
        (path(1), 3, "product_display", "bottle"),
        (path(2), 0, "unclear", None),
        (path(3), 2, "promotional", "cup"),
    ]


def test_running_category_resets_for_each_scoring_run(report):
    detections = scoring(1, EARLY, "bottle", "person", "cup") + scoring(1, LATE, "cup")
    detections += scoring(2, EARLY, "none")
    fact_rows = report(
        marts.fct_image_detections,
        [message("shop", 1, views=7)],
        image_detections=detections,
    )
    assert [(row[5], row[7], row[9]) for row in fact_rows] == [
        ("product_display", True, 7),
        ("promotional", True, 7),
        ("promotional", True, 7),
        ("product_display", True, 7),
        ("unclear", False, None),
    ]


def test_photo_post_gets_one_category_across_all_scoring_runs(report):
    views = [1, 2, 3, 10, 5, 6, None, 8]
    rows = [
        message("shop", n, photo=n < 7, views=count) for n, count in enumerate(views)
    ]
    detections = [
        row
        for n in range(4)
        for row in scoring(n, EARLY, "person") + scoring(n, LATE, "cup")
    ]
    detections += (
        scoring(4, EARLY, "cup")
        + scoring(5, EARLY, "none")
        + scoring(7, EARLY, "person")
    )
    by_channel = report(
        images.visual_content_by_channel, rows * 2, image_detections=detections
    )
    assert by_channel == [("shop", 8, 7, 0.875, 4, 1, 1, 1)]
    assert report(
        images.engagement_by_image_category, rows * 2, image_detections=detections
    ) == [
        ("Other", "no_image", 1, 8.0, 8.0, None),
        ("Other", "product_display", 1, 5.0, 5.0, None),
        ("Other", "promotional", 4, 4.0, 2.5, None),
        ("Other", "unclear", 1, 6.0, 6.0, None),
        ("Other", "unscored", 1, None, None, None),
    ]


def test_lift_counts_distinct_images_not_detections(report):
    detections = (
        scoring(1, EARLY, "cup", "cup")
        + scoring(1, LATE, "bottle")
        + scoring(2, EARLY, "cup")
    )
    detections += scoring(3, EARLY, "person") + scoring(4, EARLY, "none")
    assert report(images.object_pairs, image_detections=detections) == [
        ("bottle", "cup", 1, 1, 2, 1.5)
    ]


def test_rescoring_changes_compares_only_first_and_last_runs(report):
    noon = f"{EARLY} 12:00"
    detections = (
        scoring(1, EARLY, "cup")
        + scoring(1, noon, "none")
        + scoring(1, LATE, "person", "book")
    )
    detections += (
        scoring(2, EARLY, "cup")
        + scoring(2, noon, "person")
        + scoring(2, LATE, "cup", "cup")
    )
    detections += scoring(3, None, "cup") + scoring(3, LATE, "none")
    assert report(images.rescoring_changes, image_detections=detections) == [
        (path(1), 3, "product_display", "promotional", 2, 1)
    ]


def test_reconcile_images_assigns_first_matching_status(report):
    rows = [message("shop", n, photo=True) for n in (1, 1, 2, 3)] + [message("shop", 4)]
    detections = scoring(1, EARLY, "none") + scoring(3, EARLY, "cup", "cup")
    files = [stored(n) for n in (1, 2, 4)]
    assert report(
        images.reconcile_images, rows, image_files=files, image_detections=detections
    ) == [
        (path(1), 2, True, 1, "ok"),
        (path(2), 1, True, 0, "unscored"),
        (path(3), 1, False, 2, "missing_file"),
        (path(4), 0, True, 0, "stray_file"),
    ]


def test_inventory_parses_ids_from_filenames_and_dimensions_from_valid_images(report):
    image = encode_pgm([[1, 2, 3]] * 2)
    content_by_path = {
        "a/007.jpg": image,
        "7 (1).jpg": image[:-1],
        "a/7.JPG": image,
        "b/8.jpg": b"",
    }
    files = [
        {"image_path": name, "content": content}
        for name, content in content_by_path.items()
    ]
    assert report(images.image_store_inventory, image_files=files) == [
        ("7 (1).jpg", None, None, 16, False, None, None),
        ("a/007.jpg", "a", 7, 17, True, 3, 2),
        ("b/8.jpg", "b", 8, 0, False, None, None),
    ]


def test_image_with_null_scoring_timestamp_counts_as_scored(report):
    detections = (
        scoring(1, None, "cup")
        + scoring(2, f"{EARLY} 06:00", "cup")
        + scoring(2, LATE, "cup")
    )
    detections += scoring(3, LATE, "none") + scoring(4, "2025-01-01", "cup")
    files = [stored(n) for n in range(1, 6)]
    lag = report(images.enrichment_lag, image_files=files, image_detections=detections)
    assert lag == [(date(2025, 1, 6), 5, 1, 1, 15.0, 24.0)]


def test_compare_detectors_reports_new_detector_failures(report):
    detections = [row for n in (1, 2, 3, 4) for row in scoring(n, EARLY, "person")]
    content_by_id = {1: b"[[1, 0.5]]", 2: b"[[2, 0.5]]", 3: b"unreadable", 5: b"[]"}
    files = [stored(n, content) for n, content in content_by_id.items()]
    compare = partial(images.compare_detectors, detector=StubDetector())
    assert report(compare, image_files=files, image_detections=detections) == [
        ("promotional", "failed", 1, 0.25),
        ("promotional", "product_display", 2, 0.5),
        ("promotional", None, 1, 0.25),
        (None, "unclear", 1, 1.0),
    ]
