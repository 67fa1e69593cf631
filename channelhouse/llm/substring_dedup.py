"""Cross-document substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences yield every residue. For
any two positions, some common shift smaller than the period therefore moves both into the cover.
Two equal windows thus share an aligned anchor (a shorter n-gram that starts at a cover position
in both documents), so only anchors need to be compared across the whole corpus.
"""

from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from channelhouse.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    covered,
    mask_to_spans,
    positions_within_segments,
)
from channelhouse.llm.blocks import (
    Block,
    BlockedCorpus,
    group_keys,
    hash_vocabulary,
    hash_ngrams,
)
from channelhouse.llm.texts import sanitize_text

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, removed_spans array<struct<start: bigint, length: bigint>>,"
    " kept_text string"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``removed_spans`` (0-based word offsets) and ``kept_text`` (the
    remaining words, joined by spaces). Windows are matched on the original input by 128-bit hash.

    Each input row yields one row. Null text has no words; text shorter than a window is kept whole.
    Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Long texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    corpus = BlockedCorpus.store(
        documents.select("doc_id", sanitize_text().alias("text")), block_bytes
    )
    anchor_counts = corpus.reduce(partial(_emit_anchor_keys, window=window), np.add)
    earliest = corpus.reduce(
        partial(_emit_window_keys, window=window), np.minimum, anchor_counts
    )
    return corpus.map(
        partial(_remove_duplicate_spans, window=window),
        _RESULT_SCHEMA,
        anchor_counts,
        earliest,
    )


def difference_cover(period: int) -> list[int]:
    """Greedily build a small set of residues whose differences cover all residues of ``period``."""

    def count_differences(residues: list[int]) -> int:
        return len({(a - b) % period for a in residues for b in residues})

    cover = [0]
    while count_differences(cover) < period:
        cover.append(
            max(range(period), key=lambda residue: count_differences([*cover, residue]))
        )
    return sorted(cover)


class _Anchors:
    """The anchor n-grams of a block. The period and anchor length are each about half a window."""

    def __init__(self, block: Block, window: int):
        words = block.words
        ids = block.documents.field("doc_id")
        self.window = window
        self.period = (window + 1) // 2
        self.hashes = hash_vocabulary(words.vocabulary)[words.codes]
        self.doc_ids = np.repeat(ids.fill_null(0).to_numpy(), words.lengths)
        self.before = positions_within_segments(words.lengths)
        valid_lengths = np.where(ids.is_valid().to_numpy(False), words.lengths, 0)
        self.ahead = np.repeat(valid_lengths, words.lengths) - self.before
        anchor_length = window - self.period + 1
        in_cover = np.isin(self.before % self.period, difference_cover(self.period))
        self.starts = np.flatnonzero(in_cover & (self.ahead >= anchor_length))
        self.keys = hash_ngrams(self.hashes, self.starts, anchor_length)

    def extend(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hash keys of all windows that contain a repeated anchor."""
        repeated = self.starts[counts[group_keys(self.keys)[1]] > 1]
        leftmost = repeated - np.minimum(self.before[repeated], self.period - 1)
        is_candidate = covered(leftmost, repeated + 1, len(self.hashes))
        starts = np.flatnonzero(is_candidate & (self.ahead >= self.window))
        return starts, hash_ngrams(self.hashes, starts, self.window, width=2)


def _emit_anchor_keys(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    keys = _Anchors(block, window).keys
    return keys, np.ones(len(keys), np.int64)


def _emit_window_keys(
    block: Block, counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    anchors = _Anchors(block, window)
    starts, keys = anchors.extend(counts)
    return keys, anchors.doc_ids[starts]


def _remove_duplicate_spans(
    block: Block, counts: np.ndarray, earliest: np.ndarray, window: int
) -> list:
    words = block.words
    anchors = _Anchors(block, window)
    starts, keys = anchors.extend(counts)
    duplicate_starts = starts[earliest[group_keys(keys)[1]] < anchors.doc_ids[starts]]
    removed = covered(duplicate_starts, duplicate_starts + window, len(words.codes))
    n_kept = np.bincount(words.owners()[~removed], minlength=len(words.lengths))
    kept_text = pc.binary_join(
        to_list_array(words.vocabulary.take(words.codes[~removed]), n_kept), " "
    )
    return [
        block.documents.field("doc_id"),
        words.lengths,
        mask_to_spans(removed, words),
        kept_text,
    ]
