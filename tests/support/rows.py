"""Helpers for building small tables and files and collecting results as plain Python values."""

import json
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from channelhouse.operators.skew import HOT_KEY_SETTING
from channelhouse.schemas import INPUT_TABLES

# Force large-data code paths on small inputs: no auto-broadcast, many partitions, hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_SETTING: "5",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(name, rows):
    """Build an input table from dicts. Omitted columns are null; IDs are sequential from 1."""
    columns = dict(column.split() for column in INPUT_TABLES[name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [{"id": n, **row} for n, row in enumerate(rows, 1)], schema
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def tracked_channels(spark, **types):
    rows = [
        {"channel_name": name, "channel_type": channel_type}
        for name, channel_type in types.items()
    ]
    return table(spark, "tracked_channels", rows)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def message(
    channel, message_id, posted=None, text=None, scraped=None, photo=False, **payload
):
    """Build a ``raw_messages`` row. Extra keyword arguments form its JSON payload."""
    return {
        "channel_name": channel,
        "message_id": message_id,
        "message_date": posted and utc(posted),
        "message_text": text,
        "has_image": photo,
        "scraped_at": scraped and utc(scraped),
        "raw_data": json.dumps(payload),
    }


def encode_pgm(pixels):
    """Encode greyscale pixels as a binary PGM image."""
    greyscale = np.asarray(pixels).astype(np.uint8)
    return b"P5\n%d %d\n255\n" % greyscale.shape[::-1] + greyscale.tobytes()


def write_tree(root, files):
    """Write ``{path: content}`` under ``root``, serializing non-bytes content as JSON."""
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        is_bytes = isinstance(content, bytes)
        path.write_bytes(
            content if is_bytes else json.dumps(content, indent=2).encode()
        )
    return str(root)


def read_tree(root):
    files = (path for path in root.rglob("*") if path.is_file())
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in files}


def collect_rows(df, *columns):
    """Collect rows as tuples in DataFrame order. Timestamps remain timezone-aware."""
    result = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns)))


def collect_values(df, column):
    return [value for (value,) in collect_rows(df, column)]


def collect_unordered_rows(df, *columns):
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_rows(df, *columns))
