"""Tests for report queries, using small inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from channelhouse.queries import images, learned, market, posts, quality, streams
from tests.support.rows import message, utc


def day(offset):
    return str(date(2024, 12, 31) + timedelta(offset))


def test_edit_history_treats_reverted_text_as_new_version(report):
    scrapes = [
        (1, "a"),
        (2, "overruled by a reload"),
        (2, "a"),
        (3, None),
        (4, ""),
        (5, "a"),
    ]
    rows = [message("shop", 1, text=text, scraped=day(n)) for n, text in scrapes]
    assert [row[2:] for row in report(posts.message_edit_history, rows)] == [
        (1, "a", utc(day(1)), utc(day(3)), 2),
        (2, None, utc(day(3)), utc(day(4)), 1),
        (3, "", utc(day(4)), utc(day(5)), 1),
        (4, "a", utc(day(5)), None, 1),
    ]


def test_post_is_marked_deleted_only_within_id_range_of_later_scrape(report):
    scrapes = {1: [1, 2, 3, 4, 5], 2: [4, 6], 3: [2, 5, 6]}
    rows = [
        message("shop", n, scraped=day(offset))
        for offset, ids in scrapes.items()
        for n in ids
    ]
    assert report(posts.deleted_messages, rows) == [
        ("shop", 3, date(2025, 1, 1), date(2025, 1, 3)),
        ("shop", 4, date(2025, 1, 2), date(2025, 1, 3)),
    ]


def test_detects_id_gaps_of_any_length(report):
    rows = [message("shop", n) for n in (-1, 1, 2, 2, 1023, 1024, 2**63 - 1)]
    assert report(quality.message_id_gaps, rows) == [
        ("shop", 0, 0, 1),
        ("shop", 1025, 2**63 - 2, 2**63 - 1026),
        ("shop", 3, 1022, 1020),
    ]


def test_first_week_views_are_interpolated_between_scrapes(report):
    scrapes = [
        (1, 2, 5),
        (1, 6, 100),
        (1, 10, 200),
        (1, 20, 900),
        (2, 14, 50),
        (3, 6, 9),
    ]
    rows = [
        message("shop", n, day(0), scraped=day(age), views=views)
        for n, age, views in scrapes
    ]
    assert report(posts.first_week_views, rows) == [
        ("shop", 1, 100, 200, 125.0),
        ("shop", 2, 0, 50, 25.0),
    ]


def test_breakout_requires_ten_prior_posts_and_over_five_times_median_views(report):
    views = [10] * 9 + [999, 50, 51]
    rows = [message("shop", n, day(n), views=count) for n, count in enumerate(views)]
    assert report(posts.breakout_posts, rows) == [
        ("shop", 11, utc(day(11)), 51, 10.0, 5.1)
    ]


def test_gap_of_exactly_30_minutes_does_not_split_burst(report):
    times = [f"{day(1)} {time}" for time in ("10:10", "10:40", "11:10:00.000001")]
    rows = [message("shop", n, time) for n, time in enumerate(times)] * 2
    first, second, third = map(utc, times)
    assert report(streams.stream_posting_bursts, rows) == [
        ("shop", first, second, 2),
        ("shop", third, third, 1),
    ]


def test_offer_requires_line_with_price_and_exactly_one_product(report):
    text = "CREAM ክሬም 1,000 birr\ncream and serum 5 birr\nserum\ncream 30.5ETB"
    assert report(market.product_price_index, [message("shop", 1, day(9), text)]) == [
        ("Cream", date(2025, 1, 1), 2, 1, 30.5, 515.25, 1000.0)
    ]


def test_sellers_are_ranked_by_latest_price(report):
    offers = [("a", 1), ("a", 40), ("b", 20), ("c", 20), ("d", 30)]
    rows = [
        message(name, n, day(n), f"soap {cost} birr")
        for n, (name, cost) in enumerate(offers)
    ]
    assert report(market.cheapest_sellers, rows) == [
        ("Soap", 1, "b", 2, 20.0, 4, 25.0),
        ("Soap", 2, "c", 3, 20.0, 4, 25.0),
        ("Soap", 3, "d", 4, 30.0, 4, 25.0),
    ]


def test_misspellings_have_edit_distance_one_and_exclude_transpositions(report):
    rows = [message("shop", 1, text="creem creem soaps sreum crem serum")]
    assert report(market.misspelled_products, rows) == [
        ("creem", "cream", "Cream", 1, 1),
        ("soaps", "soap", "Soap", 1, 1),
    ]


def test_bundles_require_minimum_support_of_five_posts(report):
    texts = ["cream serum soap"] * 5 + ["soap"] * 5
    rows = [message("shop", n, text=text) for n, text in enumerate(texts)]
    assert report(market.product_bundles, rows) == [
        ("Cream", "Serum", "Soap", 5, 2.0),
        ("Cream", "Serum", None, 5, 2.0),
        ("Cream", "Soap", None, 5, 1.0),
        ("Serum", "Soap", None, 5, 1.0),
    ]
    assert report(market.product_bundles, rows[1:]) == []


def test_cascade_stops_at_missing_parent_and_cycle_has_no_root(report):
    parents = {1: 99, 2: 1, 3: 2, 4: 4, 5: 4}
    rows = [
        message("shop", n, fwd_from={"channel_name": "shop", "message_id": parent})
        for n, parent in parents.items()
    ]
    assert [row[2:] for row in report(posts.forward_cascades, rows)] == [
        *[("shop", 1, depth, 3) for depth in range(3)],
        *[(None, None, None, None)] * 2,
    ]


def test_seller_networks_are_transitive_and_ignore_forwards(report):
    texts = {"c": "@one", "b": "@One @two", "a": "@two", "alone": "@own"}
    rows = [
        message(name, n, text=text) for name, text in texts.items() for n in range(3)
    ]
    rows += [message("alone", n, text="@one", fwd_from={}) for n in range(3, 9)]
    assert report(posts.seller_networks, rows) == [
        ("a", 1, "a", 3),
        ("alone", 1, "alone", 1),
        ("b", 2, "a", 3),
        ("c", 1, "a", 3),
    ]


@pytest.fixture
def judged():
    """Return input tables for four labeled images, each with one person detection."""
    labels = {0.3: "unclear", 0.5: "promotional", 0.7: "unclear", 0.9: "promotional"}
    return {
        "image_detections": [
            {
                "image_path": str(score),
                "detected_class": "person",
                "confidence_score": score,
            }
            for score in labels
        ],
        "image_labels": [
            {"image_path": str(score), "judged_category": label}
            for score, label in labels.items()
        ],
    }


def test_calibration_pools_non_monotonic_scores(report, judged):
    calibrated = report(learned.calibrate_person_confidence, **judged)
    assert [probability for *_, probability in calibrated] == [0, 0.5, 0.5, 1]


def test_score_equal_to_threshold_is_flagged(report, judged):
    sweep = {row[0]: row[1:] for row in report(images.person_threshold_sweep, **judged)}
    assert sweep[70] == (1, 1, 1, 0.5, 0.5)
    assert sweep[95] == (0, 0, 2, None, 0.0)
