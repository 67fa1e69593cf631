"""Utilities for processing text within a task in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 3 * 1024 * 1024
_ROW_BYTES = 16


class TokenizedTexts(NamedTuple):
    """The words of multiple texts, flattened and encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    lengths = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int]
) -> pa.ListArray:
    """Split values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions inside any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mask_to_spans(mask: np.ndarray, words: TokenizedTexts) -> pa.ListArray:
    """Convert a word mask to each text's ``(start, length)`` spans, in zero-based word offsets."""
    positions = positions_within_segments(words.lengths)
    continues_span = mask & np.roll(mask, 1) & (positions > 0)
    first = np.flatnonzero(mask & ~continues_span)
    last = np.flatnonzero(mask & ~np.roll(continues_span, -1))
    spans = pa.StructArray.from_arrays(
        [positions[first], last - first + 1], ["start", "length"]
    )
    return to_list_array(
        spans, np.bincount(words.owners()[first], minlength=len(words.lengths))
    )


def arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    size_column: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of rows and build a DataFrame from the columns it returns.

    Each batch holds about ``batch_bytes`` of ``size_column``, or one oversized value, so memory use
    is independent of partition size. Array columns are measured in elements instead of bytes.
    """
    batch_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[size_column]
            get_length = (
                pc.list_value_length
                if pa.types.is_list(column.type)
                else pc.binary_length
            )
            sizes = (
                get_length(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
            )
            chunk_ids = (np.cumsum(sizes) - sizes) // batch_bytes
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
            ):
                yield pa.record_batch(list(func(batch[start:end])), schema=batch_schema)

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace ``column`` with the columns that ``func`` derives from it, typed by ``schema``."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    return map_batches(
        df,
        lambda batch: [*batch.drop_columns(column).columns, *func(batch[column])],
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
        column,
    )
