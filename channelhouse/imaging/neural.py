"""Object detection with a user-supplied pretrained ONNX model."""

import ast
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from channelhouse.imaging.detectors import MIN_CONFIDENCE, Boxes
from channelhouse.imaging.pictures import decode_rgb

MAX_MODEL_BYTES = 1024**3
# Maximum image side for models with dynamic input shapes. Inputs are padded to a stride multiple.
DEFAULT_INPUT_SIDE = 640
STRIDE = 32
PADDING_GREY = 114


@dataclass(frozen=True)
class OnnxDetector:
    """Runs a single-stage detector with ONNX Runtime, which must be installed on the executors.

    The model takes ``[1, 3, height, width]`` RGB values from 0 to 1. It returns
    ``[1, 4 + classes, candidates]``: center, width and height of each candidate box, then its
    score for every class. This is the usual export layout of the YOLO family.

    JPEG images are decoded with Pillow in the task that scores them. If an executor lacks Pillow,
    its first JPEG fails the job.
    """

    class_names: Mapping[int, str]
    model: Broadcast
    min_confidence: float = MIN_CONFIDENCE
    max_overlap: float = 0.7
    enlarge: bool = True

    def load(self) -> Callable[[bytes], Boxes]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            self.model.value, options, ["CPUExecutionProvider"]
        )
        model_input = session.get_inputs()[0]
        input_size = [
            side if isinstance(side, int) else None for side in model_input.shape[2:]
        ]

        def detect(content: bytes) -> Boxes:
            image = resize_and_pad(decode_rgb(content), *input_size, self.enlarge)
            candidates = session.run(
                None, {model_input.name: image.transpose(2, 0, 1)[None]}
            )[0][0]
            return non_max_suppression(
                candidates.T, self.min_confidence, self.max_overlap
            )

        return detect


def load_onnx_detector(
    spark: SparkSession, model_path: str, classes_path: str | None = None, **kwargs
) -> OnnxDetector:
    """Load a model file and broadcast it to the executors. ``kwargs`` go to ``OnnxDetector``.

    The file at ``classes_path`` lists the class names in order, one per line. If omitted, they are
    read from the ``names`` entry of the model metadata, which exporters commonly write.
    """
    model = _read_model_file(spark, model_path)
    if classes_path is None:
        names = _embedded_class_names(model)
    else:
        names = dict(
            enumerate(_read_model_file(spark, classes_path).decode().splitlines())
        )
    return OnnxDetector(names, spark.sparkContext.broadcast(model), **kwargs)


def _embedded_class_names(model: bytes) -> dict[int, str]:
    import onnxruntime

    session = onnxruntime.InferenceSession(model, providers=["CPUExecutionProvider"])
    raw_names = session.get_modelmeta().custom_metadata_map.get("names")
    if raw_names is None:
        raise ValueError("the model does not name its classes; give a file that does")
    names = ast.literal_eval(raw_names)
    indexed_names = names.items() if isinstance(names, dict) else enumerate(names)
    return {int(class_id): name for class_id, name in indexed_names}


def _read_model_file(spark: SparkSession, path: str) -> bytes:
    df = spark.read.format("binaryFile").load(path)
    row = df.filter(df.length <= MAX_MODEL_BYTES).select("content").first()
    if row is None:
        raise ValueError(f"{path} is empty or larger than {MAX_MODEL_BYTES} bytes")
    return bytes(row.content)


def resize_and_pad(
    rgb: np.ndarray, height: int | None, width: int | None, enlarge: bool = True
) -> np.ndarray:
    """Resize an image bilinearly, preserving its aspect ratio, and pad the right and bottom."""
    limits = [side or DEFAULT_INPUT_SIDE for side in (height, width)]
    scale = min(limits[0] / rgb.shape[0], limits[1] / rgb.shape[1])
    image = rgb.astype(np.float32)
    if enlarge or scale < 1:
        for axis in (0, 1):
            image = _resample(image, axis, max(1, round(rgb.shape[axis] * scale)))
    padded = [side + -side % STRIDE for side in image.shape[:2]]
    canvas = np.full(
        (height or padded[0], width or padded[1], 3), PADDING_GREY / 255, np.float32
    )
    canvas[: image.shape[0], : image.shape[1]] = image / 255
    return canvas


def _resample(image: np.ndarray, axis: int, length: int) -> np.ndarray:
    lines = image.swapaxes(0, axis)
    position = np.clip(
        (np.arange(length) + 0.5) * len(lines) / length - 0.5, 0, len(lines) - 1
    )
    lower = np.floor(position).astype(int)
    upper = np.ceil(position).astype(int)
    weight = (position - lower).astype(np.float32)[:, None, None]
    return (lines[lower] * (1 - weight) + lines[upper] * weight).swapaxes(0, axis)


def non_max_suppression(
    candidates: np.ndarray, min_confidence: float, max_iou: float
) -> Boxes:
    """Filter by confidence, apply per-class non-max suppression and sort by descending score."""
    confident = candidates[candidates[:, 4:].max(axis=1) >= min_confidence]
    classes = confident[:, 4:].argmax(axis=1)
    scores = confident[:, 4:].max(axis=1)
    centers = confident[:, :2]
    sizes = confident[:, 2:4]
    mins = centers - sizes / 2
    maxs = centers + sizes / 2
    area = sizes.prod(axis=1)

    boxes = []
    remaining = np.argsort(-scores, kind="stable")
    while len(remaining):
        best, remaining = remaining[0], remaining[1:]
        boxes.append((int(classes[best]), float(scores[best])))
        inter_wh = np.minimum(maxs[best], maxs[remaining]) - np.maximum(
            mins[best], mins[remaining]
        )
        inter_area = inter_wh.clip(min=0).prod(axis=1)
        overlaps = inter_area > max_iou * (area[best] + area[remaining] - inter_area)
        remaining = remaining[~(overlaps & (classes[remaining] == classes[best]))]
    return boxes
