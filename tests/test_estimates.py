"""Tests comparing sketches and iterative algorithms with exact results from plain Python."""

import itertools
import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from channelhouse.queries import posts
from tests.support.brute_force import (
    read_latest_posts,
    read_rows,
    solve_page_rank,
    words,
)
from tests.support.rows import message, collect_rows, write_tables


@pytest.fixture(scope="module", params=["awkward", "many", "empty"])
def data_dir(request, awkward_dir, tmp_path_factory):
    """Return an input directory. The cardinality of ``many`` exceeds every sketch's capacity."""
    if request.param == "awkward":
        return awkward_dir
    rng = random.Random(0)

    def random_row():
        text = " ".join(f"w{int(rng.paretovariate(0.25))}" for _ in range(12))
        day = rng.choice(["2025-01-30", "2025-01-31", "2025-02-01"])
        channel = f"c{int(rng.paretovariate(0.6))}"
        return message(
            channel, rng.randrange(40_000), day, text, day, views=rng.randrange(10**6)
        )

    rows = [random_row() for _ in range(40_000 if request.param == "many" else 0)]
    return write_tables(tmp_path_factory.mktemp(request.param), raw_messages=rows)


def test_distinct_counts_are_within_five_percent_at_every_grain(spark, data_dir):
    keys_by_period = defaultdict(list, {("all", None): []})
    for row in read_rows(data_dir, "raw_messages"):
        post_key = row["channel_name"], row["message_id"]
        if None not in (*post_key, row["scraped_at"]):
            day = row["scraped_at"].date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                keys_by_period[period].append(post_key)

    estimates = collect_rows(posts.approx_post_counts(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == dict.fromkeys(keys_by_period, 1)
    for grain, start, n_rows, n_posts, n_channels in estimates:
        post_keys = keys_by_period[grain, start]
        assert n_rows == len(post_keys)
        assert n_posts == pytest.approx(len(set(post_keys)), rel=0.05)
        assert n_channels == pytest.approx(
            len({channel for channel, _ in post_keys}), rel=0.05
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    views = defaultdict(list)
    for post in read_latest_posts(data_dir):
        if post["views"] is not None:
            views[post["channel_name"]].append(post["views"])

    estimates = collect_rows(posts.approx_view_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        (c, len(v)) for c, v in views.items()
    )
    for channel, count, *quantiles in estimates:
        sorted_views = sorted(views[channel])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_views
            assert bisect_left(sorted_views, value) <= (probability + 0.01) * count
            assert bisect_right(sorted_views, value) >= (probability - 0.01) * count


def test_reports_all_frequent_phrases_and_excludes_rare_phrases(spark, data_dir):
    exact_counts = Counter(
        " ".join(bigram)
        for post in read_latest_posts(data_dir)
        for bigram in itertools.pairwise(words(post["message_text"]))
    )
    total = exact_counts.total()
    estimates = collect_rows(posts.approx_frequent_phrases(spark, data_dir))
    frequent_phrases = {
        phrase for phrase, count in exact_counts.items() if count >= total / 1000
    }
    assert frequent_phrases <= {row[0] for row in estimates}
    for phrase, occurrences, total_phrases in estimates:
        assert total_phrases == total
        assert exact_counts[phrase] >= total / 2000
        assert abs(occurrences - exact_counts[phrase]) <= total / 2000


def test_channel_influence_matches_page_rank_of_forwarding_graph(spark, data_dir):
    channels, weights = set(), Counter()
    for post in read_latest_posts(data_dir):
        channels.add(post["channel_name"])
        match json.loads(post["payload"] or "null"):
            case {"fwd_from": {"channel_name": str(source)}} if (
                source != post["channel_name"]
            ):
                channels.add(source)
                weights[post["channel_name"], source] += 1

    influence_rows = collect_rows(posts.channel_influence(spark, data_dir))
    out_degree, in_degree = (
        Counter(edge[end] for edge in weights.elements()) for end in (0, 1)
    )
    expected_degrees = [
        (channel, in_degree[channel], out_degree[channel]) for channel in channels
    ]
    assert sorted(row[:3] for row in influence_rows) == sorted(expected_degrees)
    expected_ranks = solve_page_rank(channels, weights) if channels else {}
    assert {row[0]: row[3] for row in influence_rows} == pytest.approx(
        expected_ranks, rel=1e-9
    )
