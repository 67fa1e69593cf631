"""Score texts with an n-gram language model represented as a weighted backoff automaton.

The model contains every n-gram of the training texts, so it does not fit on one machine. Each block
of documents therefore fetches the corpus-wide counts of its own n-grams and builds only the states
and arcs reachable from its texts, which gives the same scores as the full automaton.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.batches import (
    BATCH_BYTES,
    TokenizedTexts,
    positions_within_segments,
)
from channelhouse.llm.blocks import (
    Block,
    BlockedCorpus,
    count_nonzero_keys,
    group_keys,
    hash_vocabulary,
    hash_ngrams,
)
from channelhouse.llm.texts import lower_ascii, sanitize_text

# End-of-text token, also used as the history of a text's first word. Words never contain a space.
_END_TOKEN = " "
_EMPTY_HISTORY = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), applied at every order above unigrams.

    ``P(w | h) = (1 - floor) * c(h w) / (c(h) + prior) + backoff(h) * P(w | h[1:])``,
    where ``backoff(h)`` is the remaining probability mass. The prior down-weights rare histories,
    and the floor reserves mass for unseen words after frequent histories.
    """

    prior: float = 100.0
    floor: float = 0.4

    def backoff(self, history_count: np.ndarray) -> np.ndarray:
        return self.floor + self.own_share(self.prior, history_count)

    def own_share(
        self, count: np.ndarray | float, history_count: np.ndarray
    ) -> np.ndarray:
        return (1 - self.floor) * count / (history_count + self.prior)


class Automaton(NamedTuple):
    """Backoff automaton with log10 probability weights, keyed by ``state * n_labels + token``."""

    n_labels: int
    arcs: pd.Index
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray


def score_documents(
    documents: DataFrame,
    train_on: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Train on the rows where ``train_on`` is true, and score every row.

    Tokens are the ASCII-lowercased words plus one end token. The result has ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-one unigram model), ``score`` (log10 probability under the full model)
    and ``perplexity``.

    A null or empty text has only the end token. Each input row produces one output row, and
    duplicate rows each count in training. Null ids are preserved. Without training data, all scores
    are 0. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    is_training = F.coalesce(train_on, F.lit(False)).alias("trains")
    texts = documents.select(
        "doc_id", is_training, lower_ascii(sanitize_text()).alias("text")
    )
    corpus = BlockedCorpus.store(texts, block_bytes)
    counts = [
        corpus.reduce(partial(_emit_ngram_counts, n=n), np.add)
        for n in range(1, order + 1)
    ]
    sizes = corpus.blocks.select(F.inline(F.arrays_zip("documents", "lengths")))
    train_tokens = (
        sizes.where("documents.trains").agg(F.sum(F.col("lengths") + 1)).first()[0] or 0
    )
    unigram_mass = train_tokens + count_nonzero_keys(counts[0]) + 1

    def score_block(block: Block, *block_counts: np.ndarray) -> list:
        tokens = _append_end_tokens(block.words)
        automaton, token_counts = _build_automaton(
            tokens, block_counts, unigram_mass, smoothing
        )
        sum_per_text = partial(np.bincount, tokens.owners())
        return [
            block.documents.field("doc_id"),
            tokens.lengths,
            sum_per_text(token_counts > 0).astype(np.int64),
            np.full(len(tokens.lengths), train_tokens),
            sum_per_text(np.log10((token_counts + 1) / unigram_mass)),
            sum_per_text(_traverse(automaton, tokens.codes, order)),
        ]

    schema = (
        "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double,"
        " score double"
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return corpus.map(score_block, schema, *counts).withColumn("perplexity", perplexity)


def _append_end_tokens(words: TokenizedTexts) -> TokenizedTexts:
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, np.cumsum(words.lengths), len(words.vocabulary))
    return TokenizedTexts(vocabulary, codes, words.lengths + 1)


def _ngrams(
    tokens: TokenizedTexts, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram end positions and keys. An n-gram may start at the preceding end token."""
    ends = np.flatnonzero(positions_within_segments(tokens.lengths) >= n - 2)
    return ends, hash_ngrams(hashes, ends - (n - 1), n)


def _emit_ngram_counts(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = _append_end_tokens(block.words)
    ends, keys = _ngrams(tokens, hash_vocabulary(tokens.vocabulary)[tokens.codes], n)
    is_training = block.documents.field("trains").to_numpy(False)
    return keys, np.repeat(is_training, tokens.lengths)[ends]


def _build_automaton(
    tokens: TokenizedTexts,
    counts: Sequence[np.ndarray],
    unigram_mass: int,
    smoothing: Smoothing,
) -> tuple[Automaton, np.ndarray]:
    """Return the automaton for a block's tokens and the training count of each token.

    N-grams of all orders are numbered consecutively after the empty n-gram. Each is both an arc
    from its history's state and a state whose failure arc leads to its (n-1)-gram suffix.
    """
    hashes = hash_vocabulary(tokens.vocabulary)[tokens.codes]
    n_labels = len(tokens.vocabulary)
    size = 1 + sum(map(len, counts))
    count = np.concatenate([[0], *counts])
    arc_key, target, suffix = (np.zeros(size, np.int64) for _ in range(3))
    probability = np.ones(size)
    ngram_ending_at = np.full(len(tokens.codes), _EMPTY_HISTORY)
    ngram_ids = slice(0, 1)
    for n, ngram_counts in enumerate(counts, 1):
        ends, keys = _ngrams(tokens, hashes, n)
        first_indices, groups = group_keys(keys)
        pos = ends[first_indices]
        ngram_ids = slice(ngram_ids.stop, ngram_ids.stop + len(ngram_counts))
        history, suffix[ngram_ids] = ngram_ending_at[pos - 1], ngram_ending_at[pos]
        arc_key[ngram_ids] = history * n_labels + tokens.codes[pos]
        if n == 1:
            probability[ngram_ids] = (ngram_counts + 1) / unigram_mass
            token_counts = ngram_counts[groups]
        else:
            backoff_prob = (
                smoothing.backoff(count[history]) * probability[suffix[ngram_ids]]
            )
            probability[ngram_ids] = (
                smoothing.own_share(ngram_counts, count[history]) + backoff_prob
            )
        is_state = (ngram_counts > 0) & (n < len(counts))
        target[ngram_ids] = np.where(
            is_state, np.arange(size)[ngram_ids], target[suffix[ngram_ids]]
        )
        ngram_ending_at[ends] = ngram_ids.start + groups
    # Reset the state after an end token so that history does not carry over to the next text.
    end_token_arcs = np.flatnonzero(arc_key[1:] % n_labels == n_labels - 1) + 1
    target[end_token_arcs] = target[end_token_arcs[0]]
    # The empty history has an arc for every token, including out-of-vocabulary tokens.
    has_arc = count > 0
    has_arc[1 : 1 + len(counts[0])] = True
    arcs = pd.Index(arc_key[has_arc]), np.log10(probability[has_arc]), target[has_arc]
    return (
        Automaton(n_labels, *arcs, np.log10(smoothing.backoff(count)), suffix),
        token_counts,
    )


def _traverse(automaton: Automaton, tokens: np.ndarray, order: int) -> np.ndarray:
    """Run the automaton from left to right and return each token's log10 probability.

    The tokens are split into lanes for vectorized traversal. A state depends only on the last
    ``order - 1`` tokens, so starting a lane that many tokens early reproduces the final state of
    the previous lane.
    """
    starts = np.arange(0, len(tokens), _LANE_TOKENS)
    state = np.full(len(starts), _EMPTY_HISTORY)
    token_weights = np.zeros((order - 1 + _LANE_TOKENS, len(starts)))
    for step, weights in enumerate(token_weights, 1 - order):
        token = tokens.take(starts + step, mode="wrap")
        pending = np.arange(len(starts))
        while len(pending):
            arc = automaton.arcs.get_indexer(
                state[pending] * automaton.n_labels + token[pending]
            )
            matched_lanes = pending[arc >= 0]
            matched_arcs = arc[arc >= 0]
            pending = pending[arc < 0]
            weights[matched_lanes] += automaton.arc_weight[matched_arcs]
            state[matched_lanes] = automaton.arc_target[matched_arcs]
            weights[pending] += automaton.failure_weight[state[pending]]
            state[pending] = automaton.failure_target[state[pending]]
    return token_weights[order - 1 :].T.ravel()[: len(tokens)]
