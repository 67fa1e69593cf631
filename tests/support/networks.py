"""A minimal valid ONNX model, encoded directly as protobuf so tests need no exporter."""

import numpy as np


def build_color_model(height, width, **metadata):
    """Build a single-box model whose two class scores are mean red and half of mean blue."""
    weights = np.zeros((6, 3), np.float32)
    weights[4, 0], weights[5, 2] = 1, 0.5
    nodes = [
        ("GlobalAveragePool", ["images"], "means"),
        ("Reshape", ["means", "shape"], "column"),
        ("MatMul", ["weights", "column"], "output"),
    ]
    graph = _encode_message(
        *[
            (1, _encode_message(*[(1, i) for i in inputs], (2, out), (4, op)))
            for op, inputs, out in nodes
        ],
        (2, "colors"),
        (5, _encode_tensor("weights", weights)),
        (5, _encode_tensor("shape", np.array([1, 3, 1], np.int64))),
        (11, _encode_value_info("images", [1, 3, height, width])),
        (12, _encode_value_info("output", [1, 6, 1])),
    )
    metadata_props = [
        (14, _encode_message((1, key), (2, value))) for key, value in metadata.items()
    ]
    return _encode_message(
        (1, 8), (7, graph), (8, _encode_message((2, 13))), *metadata_props
    )


def _encode_tensor(name, values):
    data_type = 1 if values.dtype == np.float32 else 7
    return _encode_message(
        *[(1, dim) for dim in values.shape],
        (2, data_type),
        (8, name),
        (9, values.tobytes()),
    )


def _encode_value_info(name, shape):
    dimensions = _encode_message(*[(1, _encode_message((1, dim))) for dim in shape])
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, 1), (2, dimensions)))))
    )


def _encode_message(*fields):
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            body = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(body)) + body
            )
    return encoded


def _encode_varint(value):
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
