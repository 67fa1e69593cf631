"""A minimal JPEG encoder, so tests can create valid images without an imaging library."""

import struct

import numpy as np

from channelhouse.imaging.pictures import extract_tiles


def encode_jpeg(pixels: np.ndarray) -> bytes:
    """Encode pixels as a baseline greyscale JPEG."""
    height, width = pixels.shape
    blocks = (
        extract_tiles(np.pad(pixels, ((0, -height % 8), (0, -width % 8)), "edge"))
        - 128.0
    )
    coeffs = np.rint(blocks @ _ZIGZAG_DCT.T).astype(int)
    # Replace zero AC coefficients to avoid run-length encoding; the error is about one grey level.
    coeffs[:, 1:][coeffs[:, 1:] == 0] = 1
    coeffs[:, 0] = np.diff(coeffs[:, 0], prepend=0)
    coeffs = coeffs.ravel()
    # Encode each coefficient as a four-bit length followed by its value bits.
    bit_lengths = np.frexp(np.abs(coeffs))[1]
    codes = (bit_lengths << bit_lengths) | (
        (coeffs - (coeffs < 0)) & ((1 << bit_lengths) - 1)
    )
    bits = np.unpackbits(codes.astype(">u2").view(np.uint8)).reshape(-1, 16)
    bits = bits[np.arange(16) >= 12 - bit_lengths[:, None]]
    scan = np.packbits(np.pad(bits, (0, -len(bits) % 8), constant_values=1)).tobytes()

    def encode_segment(marker: int, body: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body

    huffman_table = bytes([0, 0, 0, 12] + [0] * 12 + list(range(12)))
    return b"".join(
        [
            b"\xff\xd8",
            encode_segment(0xDB, bytes([0] + [1] * 64)),
            encode_segment(
                0xC0, struct.pack(">BHH4B", 8, height, width, 1, 1, 0x11, 0)
            ),
            encode_segment(0xC4, b"\x00" + huffman_table + b"\x10" + huffman_table),
            encode_segment(0xDA, bytes([1, 1, 0, 0, 63, 0])),
            scan.replace(b"\xff", b"\xff\x00"),
            b"\xff\xd9",
        ]
    )


def _build_zigzag_dct() -> np.ndarray:
    indices = np.arange(8)
    basis = np.cos(np.outer(indices, 2 * indices + 1) * np.pi / 16) / 2
    basis[0] /= np.sqrt(2)
    zigzag_order = sorted(
        np.ndindex(8, 8), key=lambda c: (sum(c), c[0] if sum(c) % 2 else c[1])
    )
    return np.kron(basis, basis)[[8 * row + column for row, column in zigzag_order]]


_ZIGZAG_DCT = _build_zigzag_dct()
