"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Each pre-tokenized piece has a segment tree over its byte positions, whose root holds the leftmost
lowest-ranked pair. A merge updates three leaves, so an n-byte piece takes O(n log n) time, even if
it is a whole document without spaces. Tree updates are vectorized across a batch's distinct pieces.
"""

import base64
import os
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from channelhouse.llm.batches import (
    to_list_array,
    map_batches,
    map_column,
    positions_within_segments,
)
from channelhouse.llm.texts import sanitize_text
from channelhouse.sources.filesystem import Folder

# Pre-tokenization pattern for GPT-2-style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A tree node packs a pair's rank into the high 32 bits and its position into the low 32 bits.
_POSITION_BITS = 32
_NO_PAIR = np.iinfo(np.int64).max
_NO_TOKEN = -1


class Vocabulary(NamedTuple):
    """Lookup tables from each rank to its bytes and from each rank pair to its merged rank."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a rank for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split_at]] << _POSITION_BITS | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        return cls(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pd.Index(list(merges), np.int64),
            np.array([*merges.values(), _NO_TOKEN]),
            pattern,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "Vocabulary":
        """Read a ``.tiktoken`` file from ``folder``, by default the local ``$TOKENIZER_DIR``."""
        folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        fields = Folder(spark, folder).read_text(name).split()
        return cls.from_ranks(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, encoding special tokens as ordinary text.

    Null or empty text yields no tokens. Null and duplicate document IDs are preserved. Rank ties
    are broken by merging the leftmost pair first. Long texts are not truncated, other columns are
    ignored, and empty input returns no rows.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return map_column(
        documents.select("doc_id", sanitize_text().alias("text")),
        "text",
        lambda texts: [_encode(texts, Vocabulary(*broadcast_vocab.value))],
        "token_ids array<int>",
    )


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, replacing it if it exists.

    The result is null if ``token_ids`` is null or contains a null or out-of-vocabulary ID.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    df = encoded.drop("decoded")
    return map_batches(
        df,
        lambda batch: [
            *batch.columns,
            _decode(batch["token_ids"], broadcast_tokens.value),
        ],
        StructType([*df.schema, StructField("decoded", BinaryType())]),
        "token_ids",
    )


def _decode(token_ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(_NO_TOKEN).to_numpy()
    masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
    lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    joined = pc.binary_join(to_list_array(tokens.take(masked_ids), lengths), b"")
    return pc.if_else(token_ids.is_valid(), joined, None)


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pretokenize = regex.compile(vocabulary.pattern).findall
    pieces_per_text = [pretokenize(text) for text in texts.to_pylist()]
    pieces = pa.array(
        list(chain.from_iterable(pieces_per_text)), pa.binary()
    ).dictionary_encode()
    piece_tokens = _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices)
    piece_offsets = np.r_[
        0, np.cumsum([len(text_pieces) for text_pieces in pieces_per_text])
    ]
    return pa.ListArray.from_arrays(
        piece_tokens.offsets.take(piece_offsets), piece_tokens.values
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode in-vocabulary pieces directly and run BPE on the rest, grouped by similar length."""
    token_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(_NO_TOKEN).to_numpy()
    heights = np.where(
        token_ids == _NO_TOKEN, np.frexp(pc.binary_length(pieces).to_numpy())[1], 0
    )
    groups = [
        to_list_array(token_ids[heights == 0], np.ones(np.sum(heights == 0), int))
    ]
    for height in np.unique(heights[heights > 0]):
        groups.append(
            _apply_merges(pieces.filter(heights == height), int(height), vocabulary)
        )
    return pa.concat_arrays(groups).take(np.argsort(np.argsort(heights, kind="stable")))


def _apply_merges(
    pieces: pa.Array, height: int, vocabulary: Vocabulary
) -> pa.ListArray:
    """Apply BPE merges to pieces shorter than ``2 ** height`` bytes, padding each to that length.

    Every piece ends in at least one padding position, which prevents merges across pieces. A leaf
    represents the pair formed by the live token at its position and the next live token.
    """
    lengths = pc.binary_length(pieces).to_numpy()
    piece_bytes = np.frombuffer(b"".join(pieces.to_numpy(False)), np.uint8)
    row_offsets = np.repeat(np.arange(len(pieces)) << height, lengths)
    tokens = np.full(len(pieces) << height, _NO_TOKEN)
    byte_positions = row_offsets + positions_within_segments(lengths)
    tokens[byte_positions] = vocabulary.byte_ranks[piece_bytes]
    prev_pos, next_pos = (np.roll(np.arange(len(tokens)), shift) for shift in (1, -1))

    def compute_leaves(positions: np.ndarray) -> np.ndarray:
        pair = tokens[positions] << _POSITION_BITS | tokens[next_pos[positions]]
        rank = vocabulary.merged[vocabulary.pairs.get_indexer(pair)]
        return np.where(rank == _NO_TOKEN, _NO_PAIR, rank << _POSITION_BITS | positions)

    levels = [np.full(len(tokens), _NO_PAIR)]
    levels[0][byte_positions] = compute_leaves(byte_positions)
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    active = np.arange(len(pieces))
    while len(active := active[levels[-1][active] != _NO_PAIR]):
        rank, left = np.divmod(levels[-1][active], 1 << _POSITION_BITS)
        right = next_pos[left]
        tokens[left], tokens[right] = rank, _NO_TOKEN
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        changed = np.concatenate([prev_pos[left], left, right])
        _update_segment_trees(levels, changed, compute_leaves(changed))
    is_live = tokens != _NO_TOKEN
    return to_list_array(
        tokens[is_live].astype(np.int32), is_live.reshape(len(pieces), -1).sum(axis=1)
    )


def _update_segment_trees(
    levels: Sequence[np.ndarray], positions: np.ndarray, values: np.ndarray
) -> None:
    """Set the leaves at ``positions`` and propagate the minima up to the roots."""
    levels[0][positions] = values
    for child_level, parent_level in pairwise(levels):
        values = np.minimum(values, child_level[positions ^ 1])
        positions = positions >> 1
        parent_level[positions] = values
