"""The object detector protocol and a template-matching implementation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from channelhouse.imaging.pictures import TILE_PIXELS, decode_pgm, extract_tiles
from channelhouse.operators.frames import collect_at_most

MIN_CONFIDENCE = 0.25
# L1 distance between a tile and a template at which the confidence reaches 0.
ZERO_CONFIDENCE_DISTANCE = 2048
MAX_TEMPLATES = 10_000
_TILE_BATCH_SIZE = 128

Boxes = list[tuple[int, float]]


class Detector(Protocol):
    """A lightweight model specification that is serialized to each task and loaded there.

    The loaded model takes the raw bytes of an image file.
    """

    class_names: Mapping[int, str]

    def load(self) -> Callable[[bytes], Boxes]:
        """Return a function that maps an image to ``(class id, confidence)`` boxes.

        Boxes are sorted by descending confidence. An exception during loading fails the job; one
        raised by the returned function fails only that image.
        """


@dataclass(frozen=True)
class TemplateDetector:
    """Matches each 8x8 tile of a grayscale thumbnail against one template per class."""

    class_names: Mapping[int, str]
    templates: Mapping[int, Sequence[int]]
    min_confidence: float = MIN_CONFIDENCE

    def load(self) -> Callable[[bytes], Boxes]:
        class_ids = sorted(self.templates)
        templates = np.array(
            [self.templates[class_id] for class_id in class_ids], np.int16
        )
        if templates.shape[1:] != (TILE_PIXELS,):
            raise ValueError(f"the model needs templates of {TILE_PIXELS} grey values")

        def detect(content: bytes) -> Boxes:
            tiles = extract_tiles(decode_pgm(content))[:, None, :]
            distances = np.empty((len(tiles), len(templates)), np.int32)
            for start in range(0, len(tiles), _TILE_BATCH_SIZE):
                batch = slice(start, start + _TILE_BATCH_SIZE)
                distances[batch] = np.abs(tiles[batch] - templates).sum(
                    axis=2, dtype=np.int32
                )
            nearest = distances.argmin(axis=1)
            confidence = 1 - distances.min(axis=1) / ZERO_CONFIDENCE_DISTANCE
            matched = np.flatnonzero(confidence >= self.min_confidence)
            ranked = matched[np.argsort(-confidence[matched], kind="stable")]
            return [
                (class_ids[nearest[tile]], float(confidence[tile])) for tile in ranked
            ]

        return detect


def build_template_detector(classes: DataFrame) -> TemplateDetector:
    """Build a template detector from a ``(class_id, class_name, pixels)`` table."""
    rows = collect_at_most(classes, MAX_TEMPLATES, "detector classes")
    return TemplateDetector(
        class_names={row.class_id: row.class_name for row in rows},
        templates={row.class_id: row.pixels for row in rows},
    )
