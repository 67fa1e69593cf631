"""Tests for image store enrichment and the template and ONNX detector components."""

from importlib.util import find_spec

import numpy as np
import pytest
from pyspark.errors import PythonException

from channelhouse.analytics.overview import top_detections
from channelhouse.imaging.detectors import TemplateDetector
from channelhouse.imaging.neural import (
    PADDING_GREY,
    resize_and_pad,
    load_onnx_detector,
    non_max_suppression,
)
from channelhouse.imaging.pictures import decode_rgb
from channelhouse.plans.enrichment import enrich_store
from tests.support.detectors import BrightnessDetector, StubDetector, UnloadableDetector
from tests.support.jpeg import encode_jpeg
from tests.support.networks import build_color_model
from tests.support.rows import encode_pgm, collect_rows, utc, collect_values, write_tree

IMAGES = {
    "clinic/1.jpg": [[1, 0.9], [0, 0.8], [2, 0.28125]],
    "clinic/7.jpg": [[3, 0.501], [3, 0.5]],
    "old/beauty/8.jpg": [],
    "old/beauty/banner.jpg": [[0, 0.6]],
    "pharmacy/9.jpg": b"",
    "pharmacy/10.JPG": [[0, 1.0]],
}


@pytest.fixture
def store(tmp_path):
    return write_tree(tmp_path / "store", IMAGES)


def test_assigns_running_categories_and_reports_failed_images(commit, store):
    result = commit(enrich_store, store, StubDetector(), utc("2025-04-01"))
    detections_df = result.detections.orderBy("image_path", "id")
    assert collect_rows(detections_df.drop("id", "image_path", "created_at")) == [
        (1, "clinic", 0, "bottle", 0.9, "product_display"),
        (1, "clinic", 1, "person", 0.8, "promotional"),
        (1, "clinic", 2, "cup", 0.2812, "promotional"),
        (7, "clinic", 0, "book", 0.501, "product_display"),
        (7, "clinic", 1, "book", 0.5, "product_display"),
        (8, "beauty", 0, "none", 0.0, "unclear"),
        (None, "beauty", 0, "person", 0.6, "promotional"),
    ]
    assert set(collect_values(detections_df, "created_at")) == {utc("2025-04-01")}
    assert collect_values(result.failed, "image_path") == ["pharmacy/9.jpg"]
    expected_top = [("book", 2, 0.501), ("person", 2, 0.7), ("bottle", 1, 0.9)]
    assert collect_rows(top_detections(detections_df, 3)) == expected_top


def test_incremental_run_scores_only_new_images_with_image_level_rule(
    commit, store, tmp_path
):
    initial_df = commit(enrich_store, store, StubDetector()).detections
    write_tree(tmp_path / "store", {"clinic/2.jpg": [[1, 0.9], [0, 0.3]]})
    new_df = commit(
        enrich_store, store, StubDetector(), rule="image", only_new=True
    ).detections
    assert (
        collect_rows(new_df, "image_path", "image_category")
        == [("clinic/2.jpg", "promotional")] * 2
    )
    assert min(collect_values(new_df, "id")) > max(collect_values(initial_df, "id"))


def test_model_load_error_fails_job(warehouse, commit, store):
    with pytest.raises(PythonException, match="the weights are missing"):
        commit(enrich_store, store, UnloadableDetector())
    assert warehouse.snapshot().tables == {}


def test_known_files_table_replaces_directory_listing(spark, commit, tmp_path):
    store = write_tree(tmp_path / "photos", {"a/1.jpg": [], "a/2.jpg": []})
    file_rows = [("a/2.jpg", 2), ("a/2.jpg", 5), (None, None)]
    known_files_df = spark.createDataFrame(
        file_rows, "image_path string, size_bytes long"
    )
    result = commit(enrich_store, store, StubDetector(), known_files=known_files_df)
    assert collect_values(result.detections, "image_path") == ["a/2.jpg"]


def test_missing_store_returns_empty_result(commit, tmp_path):
    result = commit(enrich_store, str(tmp_path / "missing"), StubDetector())
    assert result.detections.isEmpty() and result.failed.isEmpty()


@pytest.mark.skipif(find_spec("PIL") is not None, reason="Pillow is installed")
def test_missing_decoder_fails_job_instead_of_marking_image_failed(commit, tmp_path):
    store = write_tree(
        tmp_path / "photos", {"shop/1.jpg": encode_jpeg(np.zeros((8, 8)))}
    )
    with pytest.raises(PythonException, match="PIL"):
        commit(enrich_store, store, BrightnessDetector())


def test_jpeg_images_are_decoded_in_spark_tasks(commit, tmp_path):
    pytest.importorskip("PIL")
    jpeg = encode_jpeg(np.full((9, 20), 51))
    files = {
        "_a b/1.jpg": jpeg,
        "shop/2.jpg": encode_pgm([[204]]),
        "shop/cut.jpg": jpeg[:30],
    }
    result = commit(
        enrich_store, write_tree(tmp_path / "photos", files), BrightnessDetector()
    )
    scores = dict(collect_rows(result.detections, "image_path", "confidence_score"))
    assert scores == pytest.approx({"_a b/1.jpg": 0.2, "shop/2.jpg": 0.8}, abs=0.01)
    assert collect_values(result.failed, "image_path") == ["shop/cut.jpg"]


def test_template_detector_matches_full_tiles_and_sorts_by_confidence():
    grey_levels = {5: 0, 9: 200, 7: 200}
    detect = TemplateDetector(
        {}, {n: [level] * 64 for n, level in grey_levels.items()}
    ).load()
    tiles = np.kron([[24, 25, 200, 0]], np.ones((8, 8)))
    assert detect(encode_pgm(np.pad(tiles, ((0, 7), (0, 7))))) == [
        (7, 1.0),
        (5, 1.0),
        (5, 0.25),
    ]
    assert detect(encode_pgm([[0]])) == []
    with pytest.raises(ValueError, match="255 pixels"):
        detect(encode_pgm(tiles)[:-1])


def test_resize_and_pad_preserves_aspect_ratio():
    white_image = np.full((10, 20, 3), 255, np.uint8)
    resized = resize_and_pad(white_image, 64, 64)
    assert np.allclose(resized[:32], 1) and np.allclose(
        resized[32:], PADDING_GREY / 255
    )
    assert resize_and_pad(white_image, None, None).shape == (320, 640, 3)
    assert resize_and_pad(white_image, None, None, enlarge=False).shape == (32, 32, 3)


def test_non_max_suppression_keeps_highest_scoring_overlapping_box_per_class():
    candidates = [
        [50, 50, 20, 20, 0.6, 0.0],
        [51, 50, 20, 20, 0.9, 0.0],
        [50, 50, 20, 20, 0.0, 0.7],
        [90, 90, 20, 20, 0.3, 0.1],
        [10, 10, 20, 20, 0.2, 0.1],
    ]
    assert non_max_suppression(np.array(candidates), 0.25, 0.7) == [
        (0, 0.9),
        (1, 0.7),
        (0, 0.3),
    ]


def test_greyscale_thumbnail_decodes_to_rgb():
    assert decode_rgb(encode_pgm([[9]])).tolist() == [[[9, 9, 9]]]


def test_onnx_detector_scores_store_using_metadata_class_names(spark, commit, tmp_path):
    model = build_color_model(16, 24, names="{0: 'bottle', 1: 'cup'}")
    images = {
        "a/1.jpg": encode_pgm([[204] * 3] * 2),
        "a/2.jpg": encode_pgm([[0] * 3] * 2),
        "a/3.jpg": b"",
    }
    store = write_tree(tmp_path / "store", {"model.onnx": model, **images})
    result = commit(
        enrich_store, store, load_onnx_detector(spark, f"{store}/model.onnx")
    )
    detections = collect_rows(
        result.detections, "message_id", "detected_class", "confidence_score"
    )
    assert sorted(detections) == [(1, "bottle", 0.8), (2, "none", 0.0)]
    assert collect_values(result.failed, "image_path") == ["a/3.jpg"]


def test_onnx_model_without_class_names_requires_classes_file(spark, tmp_path):
    files = {"model.onnx": build_color_model(8, 8), "classes.txt": b"person\nbottle\n"}
    model_path, classes_path = (
        f"{write_tree(tmp_path, files)}/{name}" for name in files
    )
    assert load_onnx_detector(spark, model_path, classes_path).class_names == {
        0: "person",
        1: "bottle",
    }
    with pytest.raises(ValueError, match="does not name its classes"):
        load_onnx_detector(spark, model_path)
