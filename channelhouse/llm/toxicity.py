"""A toxicity classifier regularized to reduce false positives on identity terms.

The model is a logistic regression on the rates of selected words and word stems. Its loss includes
a counterfactual logit pairing penalty (Garg et al., 2019): the squared difference in logits when
identity terms in the labeled sentences are swapped.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.batches import (
    TokenizedTexts,
    to_list_array,
    map_batches,
    map_column,
    positions_within_segments,
    split_words,
)
from channelhouse.llm.identities import counterfactual_pairs
from channelhouse.llm.texts import terms, sanitize_text
from channelhouse.operators.skew import broadcast_if_small
from channelhouse.scratch import materialize

TOXICITY_THRESHOLD = 0.3
_STEM_LENGTHS = range(3, 10)
# Rates are occurrences per this many words. Shorter texts are treated as having this length.
_RATE_WORDS = 100
# Minimum z-score: a feature must be this many standard errors more common in toxic texts.
_MIN_FEATURE_SCORE = 2.5
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training set size limits and regularization strengths."""

    max_rows: int = 10_000
    max_pairs: int = 20_000
    max_features: int = 1_000
    # Weight of the mean squared counterfactual logit difference relative to the mean log loss.
    counterfactual_weight: float = 1.0
    l1: float = 0.3
    l2: float = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model parameters. Each feature is a stem, or a whole word with a trailing space."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``(doc_id, toxic)`` labels, sampling at most ``max_rows`` documents by hash.

    Labels with nulls or no matching document are ignored. A document is toxic if any of its labels
    is positive. Without toxic examples, the model classifies nothing as toxic.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sampled_labels = materialize(
        labels_by_doc.agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_rows)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    labeled = texts.join(broadcast_if_small(sampled_labels), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    sample = materialize(labeled.agg(F.max("text").alias("text")))
    features = _select_features(sample, config.max_features)
    examples = _with_feature_rates(sample, "text", features).toArrow().sort_by("doc_id")
    pairs = (
        counterfactual_pairs(sample)
        .distinct()
        .orderBy(F.xxhash64("original", "swapped"))
    )
    pairs = _with_feature_rates(pairs.limit(config.max_pairs), "original", features)
    moments = _difference_moment_matrix(
        _with_feature_rates(pairs, "swapped", features).toArrow(), len(features)
    )
    penalty = 2 * config.counterfactual_weight * len(examples) * moments
    return ToxicityModel(tuple(features), *_fit(examples, penalty, config))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row, based only on its text.

    Null or empty text scores the same as text with no matching features. IDs pass through
    unchanged. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    return _add_score(documents.select("doc_id", "text"), model)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = _add_score(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _add_score(df: DataFrame, model: ToxicityModel) -> DataFrame:
    weights = F.lit(list(model.weights)).cast("array<double>")
    log_odds = F.aggregate(
        "text", F.lit(model.bias), lambda acc, x: acc + weights[x.feature] * x.rate
    )
    featurized = _with_feature_rates(df, "text", model.features)
    return featurized.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop("text")


def _normalize_text(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.array_join(terms(sanitize_text(column)), " "))


def _word_features(vocabulary: pa.Array) -> pa.Array:
    """Return all words followed by their stems of each length, null where a word is too short."""
    whole_words = pc.binary_join_element_wise(vocabulary, "", " ")
    word_lengths = pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater_equal(word_lengths, n),
            pc.utf8_slice_codeunits(whole_words, 0, n),
            None,
        )
        for n in _STEM_LENGTHS
    )
    return pa.concat_arrays([whole_words, *stems])


def _compute_feature_rates(
    tokens: TokenizedTexts, feature_ids: pa.Array, n_features: int
) -> tuple[np.ndarray, ...]:
    """Return sparse ``(text index, feature index, log-scaled rate)`` arrays.

    ``feature_ids`` holds the feature index of each entry of ``_word_features``.
    """
    ids_by_word = (
        feature_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1).T
    )
    n_per_word = (ids_by_word >= 0).sum(axis=1)
    counts = n_per_word[tokens.codes]
    offsets = np.repeat(
        (np.cumsum(n_per_word) - n_per_word)[tokens.codes], counts
    ) + positions_within_segments(counts)
    keys = (
        np.repeat(tokens.owners(), counts) * n_features
        + ids_by_word[ids_by_word >= 0][offsets]
    )
    keys, occurrences = np.unique(keys, return_counts=True)
    text_idx, feature_idx = np.divmod(keys, n_features)
    return (
        text_idx,
        feature_idx,
        np.log1p(occurrences / np.maximum(tokens.lengths[text_idx] / _RATE_WORDS, 1)),
    )


def _with_feature_rates(
    df: DataFrame, column: str, features: Sequence[str]
) -> DataFrame:
    """Replace a text column with a sparse array of feature indices and rates."""

    def featurize(texts: pa.Array) -> list[pa.Array]:
        tokens = split_words(texts)
        feature_ids = pc.index_in(
            _word_features(tokens.vocabulary), pa.array(features, pa.string())
        )
        text_idx, *fields = _compute_feature_rates(tokens, feature_ids, len(features))
        entries = pa.StructArray.from_arrays(fields, ["feature", "rate"])
        return [to_list_array(entries, np.bincount(text_idx, minlength=len(texts)))]

    schema = f"{column} array<struct<feature: int, rate: double>>"
    return map_column(_normalize_text(df, column), column, featurize, schema)


def _sum_rates(batch: pa.RecordBatch) -> list:
    tokens = split_words(batch["text"])
    encoded = _word_features(tokens.vocabulary).dictionary_encode()
    text_idx, feature_idx, rate = _compute_feature_rates(
        tokens, encoded.indices, len(encoded.dictionary)
    )
    summands = (rate, rate * batch["toxic"].to_numpy()[text_idx], rate**2)
    return [
        encoded.dictionary,
        *(np.bincount(feature_idx, x).astype(float) for x in summands),
    ]


def _select_features(sample: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` features most strongly associated with toxicity.

    Stems of the same word with identical occurrences are redundant, so only the longest is kept.
    """
    toxic_ratio = sample.agg(F.avg("toxic")).first()[0]
    if not toxic_ratio or toxic_ratio == 1:
        return []
    schema = "feature string, total double, in_toxic double, squares double"
    sums = map_batches(
        _normalize_text(sample, "text"), _sum_rates, schema, "text"
    ).groupBy("feature")
    sums = sums.agg(
        *(F.round(F.sum(c), 6).alias(c) for c in ("total", "in_toxic", "squares"))
    )
    std_error = F.sqrt(toxic_ratio * (1 - toxic_ratio) * (F.col("squares") + 0.5))
    ranked = (
        sums.withColumn(
            "evidence", (F.col("in_toxic") - toxic_ratio * F.col("total")) / std_error
        )
        .filter(F.col("evidence") >= _MIN_FEATURE_SCORE)
        .groupBy("evidence", "total", F.substring("feature", 1, _STEM_LENGTHS[0]))
        .agg(
            F.max_by("feature", F.struct(F.length("feature"), "feature")).alias(
                "feature"
            )
        )
        .orderBy(F.desc("evidence"), "feature")
    )
    return [row.feature for row in ranked.take(limit)]


def _build_feature_matrix(rates: pa.ChunkedArray, n_features: int) -> np.ndarray:
    entries = pc.list_flatten(rates).combine_chunks()
    matrix = np.zeros((len(rates), n_features), np.float32)
    matrix[pc.list_parent_indices(rates), entries.field("feature")] = entries.field(
        "rate"
    )
    return matrix


def _difference_moment_matrix(pairs: pa.Table, n_features: int) -> np.ndarray:
    """Return the matrix M such that ``w @ M @ w`` is the pairs' mean squared logit difference."""
    diffs = _build_feature_matrix(pairs["original"], n_features)
    diffs -= _build_feature_matrix(pairs["swapped"], n_features)
    return (diffs.T @ diffs).astype(float) / max(len(pairs), 1)


def _fit(
    examples: pa.Table, penalty: np.ndarray, config: TrainingConfig
) -> tuple[tuple[float, ...], float]:
    """Fit the weights and bias by coordinate descent with damped Newton steps.

    Weights are constrained to be non-negative so that no added word can offset a toxic one.
    """
    labels = examples["toxic"].to_numpy()
    matrix = _build_feature_matrix(examples["text"], len(penalty))
    columns = [
        (rows := np.flatnonzero(column), column[rows].astype(float))
        for column in matrix.T
    ]
    weights = np.zeros(len(penalty))
    bias = float(np.log((labels.sum() + 0.1) / (len(labels) + 1)))
    log_odds = np.full(len(labels), bias)

    def newton_step(
        rows: np.ndarray, rates: np.ndarray, gradient: float, hessian: float
    ) -> float:
        probs = (1 + np.tanh(log_odds[rows] / 2)) / 2
        gradient += rates @ (probs - labels[rows])
        hessian += rates**2 @ np.maximum(probs * (1 - probs), 0.01)
        return float(np.clip(-gradient / hessian, -1, 1))

    for _ in range(_MAX_ITERATIONS):
        max_delta = newton_step(np.arange(len(labels)), np.ones(len(labels)), 0.0, 1.0)
        bias += max_delta
        log_odds += max_delta
        for j, (rows, rates) in enumerate(columns):
            gradient = config.l1 + config.l2 * weights[j] + penalty[j] @ weights
            delta = max(
                newton_step(rows, rates, gradient, config.l2 + penalty[j, j]),
                -weights[j],
            )
            weights[j] += delta
            log_odds[rows] += delta * rates
            max_delta = max(max_delta, delta, key=abs)
        if abs(max_delta) < _CONVERGENCE_TOLERANCE:
            break
    return tuple(weights.tolist()), bias
