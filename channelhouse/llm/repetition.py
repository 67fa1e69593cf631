"""Quality filters for repetitive text, based on a word-level suffix array of each document."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.batches import (
    TokenizedTexts,
    covered,
    map_column,
    mask_to_spans,
    split_words,
)
from channelhouse.llm.texts import WORD, sanitize_text

_SYMBOLS = "[#*$%&|<>]"
_PHRASE_WORDS = 3
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint,"
    " n_covered_words bigint, longest_repeat bigint,"
    " repeat_spans array<struct<start: bigint, length: bigint>>"
)


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds a document must satisfy to be kept. All lengths are in words."""

    min_words: int = 50
    # Maximum percentage of words covered by repeated trigrams.
    max_phrase_percent: int = 50
    # Repeats at least this long count as copied passages rather than common phrases.
    min_repeat: int = 5
    max_covered_fraction: float = 0.3
    # A repeat is too long if it exceeds both this word count and this fraction of the text.
    max_repeat: int = 100
    max_repeat_fraction: float = 0.05


def evaluate_repetition(
    documents: DataFrame, limits: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Compute repetition metrics for each text and flag whether it is ``kept``.

    ``repeat_spans`` is the union of all occurrences of maximal repeats of at least ``min_repeat``
    words, and ``covered_fraction`` is the fraction of the text they cover. ``longest_repeat`` is
    the length of the longest repeated word sequence, overlaps allowed. ``base_failed`` flags texts
    that are too short or dominated by repeated phrases. ``word_chars``, ``n_symbols`` and
    ``n_dup_lines`` are informational only.

    Returns one row per input row, regardless of id. Null or empty text scores 0 and fails as too
    short. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        "doc_id",
        _count_duplicate_lines(sanitize_text()).alias("n_dup_lines"),
        sanitize_text().alias("text"),
    )
    metrics = map_column(
        texts, "text", partial(_compute_metrics, limits=limits), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    coverage = F.col("n_covered_words") / F.greatest(n_words, F.lit(1))
    exceeds_phrase_limit = (
        100 * F.col("n_repeat_words") > limits.max_phrase_percent * n_words
    )
    base_failed = (n_words < limits.min_words) | exceeds_phrase_limit
    repeat_limit = F.greatest(
        F.lit(limits.max_repeat), limits.max_repeat_fraction * n_words
    )
    within_limits = (coverage <= limits.max_covered_fraction) & (
        F.col("longest_repeat") <= repeat_limit
    )
    flags = {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    return metrics.withColumns({"covered_fraction": coverage, **flags})


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _compute_metrics(texts: pa.Array, limits: RepetitionThresholds) -> list:
    words = split_words(texts)
    text_indices = words.owners()
    starts, lengths = find_maximal_repeats(words)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values, len(texts)).astype(np.int64)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        selected = lengths >= min_length
        return covered(
            starts[selected], (starts + lengths)[selected], len(text_indices)
        )

    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)
    passage_mask = build_repeat_mask(limits.min_repeat)
    return [
        words.lengths,
        sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
        sum_per_text(
            pc.count_substring_regex(words.vocabulary, _SYMBOLS).to_numpy()[words.codes]
        ),
        sum_per_text(build_repeat_mask(_PHRASE_WORDS)),
        sum_per_text(passage_mask),
        longest_repeat,
        mask_to_spans(passage_mask, words),
    ]


def find_maximal_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal repeat occurrences not contained in a longer one.

    Suffixes with a common prefix form an interval of the suffix array. The depth of a suffix's
    innermost interval is its longest common prefix (LCP) with either neighbor, and that prefix
    cannot be extended to the right. It is maximal unless it is a suffix of the repeat that starts
    one word earlier.
    """
    # Give each text a disjoint alphabet, so all share one suffix array and no repeat crosses texts.
    suffix_array, ranks = _build_suffix_array(
        words.owners() * len(words.vocabulary) + words.codes
    )
    padded_lcp = np.zeros(len(suffix_array) + 1, np.int64)
    lcp = padded_lcp[1:-1]
    for power, rank in reversed(list(enumerate(ranks))):
        lcp[rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]] += 1 << power
    depth = np.empty(len(suffix_array), np.int64)
    depth[suffix_array] = np.maximum(padded_lcp[:-1], padded_lcp[1:])
    starts = np.flatnonzero((depth > 0) & (np.diff(depth, prepend=0) >= 0))
    return starts, depth[starts]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the suffix ranks for prefix lengths 1, 2, 4 and so on.

    Uses prefix doubling; each round sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.argsort(symbols)
    tied = np.arange(size)
    keys = symbols[suffix_array]
    rank = np.zeros(size + 1, np.int32)
    ranks = []
    while True:
        is_group_start = np.diff(keys, prepend=-1) != 0
        rank[suffix_array[tied]] = (
            tied[is_group_start][np.cumsum(is_group_start) - 1] + 1
        )
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        if not len(tied):
            return suffix_array, ranks
        suffixes = suffix_array[tied]
        next_positions = np.minimum(suffixes + (1 << len(ranks)), size)
        ranks.append(rank.copy())
        keys = rank[suffixes].astype(np.int64) * (size + 1) + rank[next_positions]
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffixes[sort_order], keys[sort_order]
