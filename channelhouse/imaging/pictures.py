"""Decode stored images and read their dimensions."""

import io
import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TILE_SIDE = 8
TILE_PIXELS = TILE_SIDE * TILE_SIDE

# Grayscale PGM thumbnail header: magic number, width and height, and maximum pixel value.
PGM_HEADER = r"\AP5\n([0-9]{1,9}) ([0-9]{1,9})\n255\n"
_MAX_HEADER_BYTES = 27
# Magic bytes at the start of every JPEG file.
JPEG_MARKER = b"\xff\xd8"


def decode_pgm(content: bytes) -> np.ndarray:
    """Decode a complete PGM to a ``(height, width)`` array. Raise ``ValueError`` on other input."""
    header = re.match(PGM_HEADER.encode(), content)
    if header is None:
        raise ValueError("not a PGM picture" if content else "the file is empty")
    width, height = int(header[1]), int(header[2])
    pixels = np.frombuffer(content[header.end() :], np.uint8)
    if len(pixels) != width * height:
        raise ValueError(f"{len(pixels)} pixels in a picture of {width}x{height}")
    return pixels.reshape(height, width)


def decode_rgb(content: bytes) -> np.ndarray:
    """Decode a PGM or JPEG to a ``(height, width, 3)`` RGB array. JPEG requires Pillow."""
    if not content.startswith(JPEG_MARKER):
        return np.repeat(decode_pgm(content)[:, :, None], 3, axis=2)
    from PIL import Image

    return np.asarray(Image.open(io.BytesIO(content)).convert("RGB"))


def extract_tiles(pixels: np.ndarray) -> np.ndarray:
    """Return a grayscale image's complete 8x8 tiles in row-major order, as rows of 64 values."""
    n_rows, n_cols = (side // TILE_SIDE for side in pixels.shape)
    cropped = pixels[: n_rows * TILE_SIDE, : n_cols * TILE_SIDE]
    grid = cropped.reshape(n_rows, TILE_SIDE, n_cols, TILE_SIDE).swapaxes(1, 2)
    return grid.reshape(n_rows * n_cols, TILE_PIXELS)


def pgm_size(content: Column) -> Column:
    """Return a struct of ``width`` and ``height``, or null if the bytes are not a complete PGM."""
    prefix = F.decode(F.substring(content, 1, _MAX_HEADER_BYTES), "ISO-8859-1")
    header, width, height = (
        F.regexp_extract(prefix, PGM_HEADER, group) for group in range(3)
    )
    width = width.try_cast("int")
    height = height.try_cast("int")
    is_complete = F.length(content) == F.length(header) + width.cast("long") * height
    return F.when(is_complete, F.struct(width.alias("width"), height.alias("height")))
