"""Tests for ML models: accuracy on held-out data and behavior on edge-case input."""

from collections import Counter, defaultdict
from itertools import islice, product

import numpy as np
import pytest

from channelhouse.learning.topics import message_topics
from channelhouse.models.staging import latest_posts
from channelhouse.queries import learned
from tests.support.brute_force import read_latest_posts, compute_product_vectors
from tests.support.examples import POSTS_HOLDOUT_START
from tests.support.rows import message, collect_rows, table, write_tables

CUTOFF = POSTS_HOLDOUT_START


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    """Return the dataset path. Only "sample" can measure accuracy, as "awkward" is random."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        return awkward_dir
    return str(request.getfixturevalue("data_root") / "sf0.1")


@pytest.fixture
def learnable(data_dir, awkward_dir):
    return data_dir != awkward_dir


def test_similar_channels_are_near_optimal(spark, data_dir):
    assert_near_optimal_similarity(spark, data_dir)


def test_similar_channels_are_near_optimal_on_large_unclustered_data(spark, tmp_path):
    rng = np.random.default_rng(0)
    names = [f"product{n}" for n in range(360)]
    rows = [
        message(
            f"channel {channel}",
            n,
            text=" ".join(rng.choice(names, rng.integers(1, 6))),
        )
        for channel in range(5_000)
        for n in range(1 + channel % 4)
    ]
    terms = [{"term": name, "product_name": name} for name in names]
    data_dir = write_tables(tmp_path, raw_messages=rows, product_terms=terms)
    assert_near_optimal_similarity(spark, data_dir)


def assert_near_optimal_similarity(spark, data_dir):
    vectors = compute_product_vectors(data_dir)
    rankings = defaultdict(list)
    for channel, neighbor, rank, similarity in collect_rows(
        learned.similar_channels(spark, data_dir)
    ):
        assert neighbor != channel
        assert 0 < similarity == pytest.approx(vectors[channel] @ vectors[neighbor])
        rankings[channel].append((-similarity, rank))
    for ranking in rankings.values():
        assert [rank for _, rank in sorted(ranking)] == [1, 2, 3, 4, 5][: len(ranking)]

    matrix = np.array(list(vectors.values()))
    optimal_total = np.sort(matrix @ matrix.T - np.eye(len(matrix)))[:, -5:].sum()
    assert (
        -sum(score for ranking in rankings.values() for score, _ in ranking)
        >= 0.97 * optimal_total
    )


def test_channels_are_assigned_to_nearest_segment_centroid(spark, data_dir):
    vectors = compute_product_vectors(data_dir)
    assignments = collect_rows(learned.segment_channels(spark, data_dir))
    channels, product_counts, segments, distances = zip(*assignments)
    assert sorted(channels) == sorted(vectors)
    assert set(segments) <= set(range(12))
    points = np.array([vectors[channel] for channel in channels])
    assert list(product_counts) == np.count_nonzero(points, axis=1).tolist()

    centroids = {
        segment: points[np.equal(segments, segment)].mean(axis=0)
        for segment in segments
    }
    assigned_distances = np.linalg.norm(
        points - [centroids[segment] for segment in segments], axis=1
    )
    min_distances = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert distances == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(assigned_distances <= min_distances + 1e-9) >= 0.95
    assert (assigned_distances**2).sum() <= 0.8 * points.var(axis=0).sum() * len(points)


def test_channel_types_are_predicted_from_other_channels(spark, data_dir, learnable):
    predictions = collect_rows(learned.predict_channel_type(spark, data_dir))
    text_post_counts = Counter(
        p["channel_name"] for p in read_latest_posts(data_dir) if p["message_text"]
    )
    assert sorted(row[:2] for row in predictions) == sorted(text_post_counts.items())
    assert {row[3] for row in predictions} <= {row[2] for row in predictions} - {None}
    if learnable:
        correct = [
            label == predicted
            for _, n_posts, label, predicted in predictions
            if label and n_posts >= 10
        ]
        assert np.mean(correct) >= 0.85


def test_channel_label_does_not_leak_into_its_own_prediction(spark, tmp_path):
    channels = {
        "a": ("Medical", "syringe"),
        "b": ("Cosmetics", "lipstick"),
        "mistyped": ("Cosmetics", "syringe with words of its own"),
    }
    data_dir = write_tables(
        tmp_path,
        raw_messages=[
            message(name, n, text=text)
            for name, (_, text) in channels.items()
            for n in range(9)
        ],
        tracked_channels=[
            {"channel_name": name, "channel_type": label}
            for name, (label, _) in channels.items()
        ],
    )
    predictions = collect_rows(learned.predict_channel_type(spark, data_dir))
    assert ("mistyped", 9, "Cosmetics", "Medical") in predictions


def test_topic_model_separates_synthetic_topics_in_two_scripts(spark):
    topic_words = {
        "beauty": ["lipstick", "perfume", "mascara", "lotion"],
        "health": ["መድሃኒት", "ሆስፒታል", "ፋርማሲ", "ህክምና"],
    }
    rng = np.random.default_rng(0)
    rows = [
        message(
            channel, n, "2025-01-05", " ".join(rng.choice(vocabulary, 3, replace=False))
        )
        for channel, vocabulary in topic_words.items()
        for n in range(100)
    ]
    rows += [
        message("beauty", 200, "2025-01-05", "💊 5mg"),
        message("beauty", 201, None, "lotion"),
    ]
    posts_df = latest_posts(table(spark, "raw_messages", rows))
    shares = collect_rows(message_topics(posts_df, topics=2, max_word_share=0.5))
    actual = {
        (channel, month is not None, name and frozenset(name.split())): metrics
        for channel, month, _, name, *metrics in shares
    }
    beauty, health = map(frozenset, topic_words.values())
    assert actual == {
        ("beauty", True, beauty): [100, 100 / 101],
        ("beauty", True, None): [1, 1 / 101],
        ("beauty", False, beauty): [1, 1.0],
        ("health", True, health): [100, 1.0],
    }


def test_minority_script_gets_topics_despite_large_majority_vocabulary(spark):
    def make_posts(channel, letters, n_words, repeats):
        vocabulary = [
            "".join(word) for word in islice(product(letters, repeat=4), n_words)
        ]
        texts = [
            " ".join(vocabulary[n : n + 10]) for n in range(0, n_words, 10)
        ] * repeats
        return [message(channel, n, "2025-01-05", text) for n, text in enumerate(texts)]

    rows = make_posts("latin", "abcdefghi", 4_200, 3) + make_posts(
        "ethiopic", "ሀለመረሰ", 500, 2
    )
    shares_df = message_topics(
        latest_posts(table(spark, "raw_messages", rows)), iterations=3
    )
    assigned_counts_df = (
        shares_df.filter("topic IS NOT NULL").groupBy("channel_name").sum("posts")
    )
    assert dict(collect_rows(assigned_counts_df)) == {"latin": 1_260, "ethiopic": 100}
