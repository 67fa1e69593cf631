"""Tests for post, product and raw table reports, using hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

from channelhouse.queries import market, marts, posts, quality
from tests.support.rows import message, utc

TRACKED_CHANNELS = [
    {"channel_name": "shop", "channel_type": "Medical"},
    {"channel_name": "quiet"},
]
MONDAY, NEXT_MONDAY = "2025-01-06", "2025-01-13"


def test_activity_rollup_counts_each_post_once_per_grain(report):
    rows = [
        message("shop", 1, "2024-12-31 23:00", scraped="2025-01-01", views=1),
        message(
            "shop", 1, "2024-12-31 23:00", scraped="2025-01-02", views=10, forwards=2
        ),
        message("shop", 2, "2024-11-01", photo=True, views="5"),
        message("stray", 3, views="1.2K"),
    ]
    assert report(posts.activity_rollup, rows, tracked_channels=TRACKED_CHANNELS) == [
        ("all", None, None, None, 3, 2, 1, 15, 2),
        ("month", "Medical", 2024, 11, 1, 1, 1, 5, 0),
        ("month", "Medical", 2024, 12, 1, 1, 0, 10, 2),
        ("month", "Other", None, None, 1, 1, 0, 0, 0),
        ("type", "Medical", None, None, 2, 1, 1, 15, 2),
        ("type", "Other", None, None, 1, 1, 0, 0, 0),
        ("year", "Medical", 2024, None, 2, 1, 1, 15, 2),
        ("year", "Other", None, None, 1, 1, 0, 0, 0),
    ]


def test_posting_hours_converts_utc_to_addis_ababa_time(report):
    rows = [
        message("shop", n, "2025-01-04 22:30", views=v)
        for n, v in enumerate([2, 5, None])
    ]
    rows += [message("quiet", 1, "2025-01-06 06:00"), message("quiet", 2)]
    assert report(posts.posting_hours, rows, tracked_channels=TRACKED_CHANNELS) == [
        ("Medical", 0, 1, True, 3, 3.5),
        ("Other", 1, 9, False, 1, None),
    ]


def test_top_posts_report_share_of_channel_views_and_break_ties_by_newest(report):
    rows = [message("shop", n, views=5) for n in range(20)] + [
        message("quiet", 1, views=0)
    ]
    rows += [message("shop", 50, views=9), message("shop", 50, scraped=MONDAY)]
    actual = {
        (row[0], row[1]): (row[2], row[7])
        for row in report(posts.top_posts_by_views, rows)
    }
    assert actual == {("quiet", 1): (1, None)} | {
        ("shop", n): (20 - n, 0.05) for n in range(1, 11)
    }


def test_reactions_require_emoticon_and_positive_count(report):
    def make_post(message_id, *reactions):
        results = [
            {"emoticon": emoticon, "count": count} for emoticon, count in reactions
        ]
        return message("shop", message_id, reactions={"results": results})

    rows = [
        make_post(1, ("❤", 2), ("❤", 1), (None, 9)),
        make_post(2, ("❤", 3), ("❤️", 2)),
    ]
    rows += [make_post(3, ("👍", 0)), message("shop", 4)]
    assert report(posts.reaction_mix, rows) == [
        ("shop", "❤", 6, 2, 0.75),
        ("shop", "❤️", 2, 1, 0.25),
    ]


def test_top_terms_rank_by_document_frequency_not_term_frequency(report):
    texts = ["Serum serum SERUM, the soap", "soap 500mg", "cream"]
    rows = [message("shop", n, text=text) for n, text in enumerate(texts)]
    assert report(posts.top_terms, rows * 2, tracked_channels=TRACKED_CHANNELS) == [
        ("Medical", 1, "soap", 2, 2),
        ("Medical", 2, "cream", 1, 1),
        ("Medical", 3, "serum", 1, 3),
    ]


def test_hashtag_entity_spans_use_utf16_code_units(report):
    spans = [(3, 5), (9, 5), (1, 3), (9, 6), (3, 0)]
    entities = [
        {"_": "MessageEntityHashtag", "offset": offset, "length": length}
        for offset, length in spans
    ]
    entities.append({"_": "MessageEntityUrl", "offset": 3, "length": 5})
    rows = [
        message(c, 1, "2025-01-12 23:59", "💊 #Sale #SALE", entities=entities)
        for c in "ab"
    ]
    assert report(posts.weekly_hashtags, rows) == [(date(2025, 1, 6), "#sale", 4, 2, 2)]


def test_view_growth_allows_negative_deltas_and_skips_null_views(report):
    scrapes = [
        ("00:00", 10),
        ("01:00", None),
        ("02:00", 99),
        ("02:00", 30),
        ("02:30", 25),
    ]
    rows = [
        message("shop", 1, scraped=f"{MONDAY} {time}", views=views)
        for time, views in scrapes
    ]
    growth = [(row[4], row[5], row[6]) for row in report(posts.view_growth, rows)]
    assert sorted(growth) == [(25, -5, -10.0), (30, 20, 10.0)]


def test_album_counts_as_one_announcement(report):
    album_ids = [7, 7, 7, 8, 8, None, None]
    rows = [
        message("shop", n, grouped_id=album_id) for n, album_id in enumerate(album_ids)
    ]
    assert report(posts.album_summary, [*rows, rows[0], message("quiet", 1)]) == [
        ("quiet", 1, 0, 0, None, 1),
        ("shop", 7, 2, 5, 3, 4),
    ]


def test_duplicate_adverts_include_short_emoji_only_and_undated_posts_but_not_forwards(
    report,
):
    rows = [
        message("b", 1, MONDAY, "Paracetamol 500mg 90 birr"),
        message("b", 2, NEXT_MONDAY, "paracetamol 500MG - 90 Birr!"),
        message("a", 1, None, "PARACETAMOL 500mg, 90 birr"),
        message(
            "c",
            1,
            "2025-01-01",
            "Paracetamol 500mg 90 birr",
            fwd_from={"channel_name": "b"},
        ),
        *(
            message(channel, 3, None, text)
            for channel, text in zip("abc", ["💊 💊", "💊💊", "🧴"])
        ),
        *(
            message(channel, 4, MONDAY, text)
            for channel, text in zip("abc", ["", " ", None])
        ),
    ]
    assert report(posts.copied_adverts, rows) == [
        ("paracetamol 500mg 90 birr", 4, "b", utc(MONDAY), utc(NEXT_MONDAY), 2, 3),
        ("💊💊", 0, "a", None, None, 2, 2),
    ]


def test_reply_threads_do_not_cross_channels(report):
    replies = {2: 1, 3: 2, 4: 1, 6: 5}
    rows = [
        message("shop", n, reply_to={"reply_to_msg_id": parent_id})
        for n, parent_id in replies.items()
    ]
    rows += [message("shop", 1), message("other", 5)]
    assert report(posts.reply_threads, rows) == [("shop", 1, 3, 2, 4)]


def test_top_products_ranks_ties_equally_and_includes_unmentioned_products(report):
    rows = [
        message("a", 1, MONDAY, "Cream ክሬም serum", views=4),
        message("b", 1, None, "ክሬም"),
    ]
    rows += [message("b", 2, None, "SERUM soaps", views=1)]
    assert report(market.top_products, rows) == [
        ("Cream", 1, 2, 2, 4, utc(MONDAY)),
        ("Serum", 1, 2, 2, 5, utc(MONDAY)),
        ("Soap", 3, 0, 0, 0, None),
    ]


def test_trending_requires_five_posts_and_three_times_trailing_average(report):
    weeks = [MONDAY] * 8 + [NEXT_MONDAY] * 6 + ["2025-02-03"] * 10 + ["2025-06-02"] * 4
    rows = [message("ab"[n % 2], n, week, "soap") for n, week in enumerate(weeks)]
    assert sorted(report(market.trending_products, rows)) == [
        ("Soap", date(2025, 1, 6), 8, 2, 0.0),
        ("Soap", date(2025, 1, 13), 6, 2, 2.0),
    ]


def test_price_changes_compare_lowest_offer_per_post(report):
    texts = [
        "soap 0 birr",
        "soap 1,000 ETB",
        "soap 1000birr\nsoap 1200 birr",
        "soap 250 birr",
    ]
    rows = [message("shop", n, MONDAY, text) for n, text in enumerate(texts)]
    assert [(row[2], *row[4:]) for row in report(market.price_changes, rows)] == [
        (1, 0.0, 1000.0, None),
        (3, 1000.0, 250.0, 0.25),
    ]


def test_price_outliers_require_five_offers_and_fivefold_deviation_from_median(report):
    rows = [message("a", n, MONDAY, f"soap {n} birr") for n in (20, 21, 100, 499, 1000)]
    rows += [message("b", n, MONDAY, f"serum {n} birr") for n in (1, 100, 101, 9000)]
    assert sorted(report(market.price_outliers, rows)) == [
        ("a", 20, 1, "Soap", 20.0, 100.0, 0.2),
        ("a", 1000, 1, "Soap", 1000.0, 100.0, 10.0),
    ]


def test_time_to_sell_out_is_derived_from_edit_date(report):
    rows = [
        message(
            "shop", 1, MONDAY, "soap - SOLD OUT", edit_date=f"{MONDAY} 06:00:00+00:00"
        ),
        message("shop", 2, MONDAY, "Sold out: soap"),
        message("shop", 3, MONDAY, "soap", edit_date=f"{MONDAY} 20:00:00+00:00"),
        message("shop", 4, MONDAY, "soap and serum"),
    ]
    assert report(market.sold_out_products, rows) == [
        ("Serum", 1, 0, 0.0, None),
        ("Soap", 4, 2, 0.5, 6.0),
    ]


def test_payload_profile_includes_only_top_level_object_keys(report):
    rows = [message("a", 1, scraped=day, views=1) for day in (MONDAY, NEXT_MONDAY)]
    rows += [
        message("a", 2, views="1", media={"views": 1}),
        message("a", 3),
        {"raw_data": "[1]"},
    ]
    assert report(quality.payload_key_profile, rows) == [
        ("media", "object", 1, 0.25, None, None),
        ("views", "number", 2, 0.5, utc(MONDAY), utc(NEXT_MONDAY)),
        ("views", "string", 1, 0.25, None, None),
    ]


def test_freshness_is_relative_to_latest_scrape_across_channels(report):
    days = ["2025-01-01", "2025-01-01 09:00", "2025-01-05", MONDAY]
    rows = [message("shop", None, scraped=day) for day in days]
    rows.append(message("stray", 1, scraped=NEXT_MONDAY))
    assert report(
        quality.scrape_freshness, rows, tracked_channels=TRACKED_CHANNELS
    ) == [
        ("quiet", 0, None, None, None),
        ("shop", 3, utc(MONDAY), 4, 7),
    ]


def test_duplicate_id_report_distinguishes_reloads_rescrapes_and_collisions(report):
    reload = [message("a", 1, scraped=MONDAY)] * 2
    rescrape = [message("a", 2, scraped=MONDAY), message("a", 2)]
    collision = [message("a", 3), message("A", 3), message(None, 3)]
    rows = [
        *reload,
        *rescrape,
        *collision,
        message("a", 4),
        message("a", None),
        message("a", None),
    ]
    assert report(quality.repeated_message_ids, rows) == [
        (1, 2, 1, 1),
        (2, 2, 1, 2),
        (3, 3, 2, 3),
    ]


def test_ambiguous_channel_name_variant_gets_no_suggestion(report):
    tracked = [*TRACKED_CHANNELS, {"channel_name": "Quiet"}]
    rows = [message(name, 1) for name in ["shop", "@Shop ", "@Shop ", "shops", "QUIET"]]
    suggestions = report(quality.respelled_channels, rows, tracked_channels=tracked)
    assert suggestions == [("@Shop ", "shop", 2)]


def test_future_date_cutoff_defaults_to_current_time(report):
    today = datetime.now(UTC).date()
    rows = [message("shop", days, str(today + timedelta(days))) for days in (-1, 2)]
    assert [row[0] for row in report(quality.future_dated_messages, rows)] == [2]


def test_counters_are_parsed_and_validated_only_for_valid_json_objects(report):
    # These payloads are deliberately corrupted for this test.
    payloads = [
        "{'views': 'x'}",
        '{"views":"bad"} x',
        '{"views": 3} x',
        '[{"views": 3}]',
    ]
    payloads += [
        '{"views": 3},"value":{"views": 4}',
        ' {"views": 5} ',
        '{"views": "x"}',
    ]
    rows = [
        message("a", n, MONDAY) | {"raw_data": text} for n, text in enumerate(payloads)
    ]
    assert [row[-2] for row in report(marts.stage_messages, rows)] == [
        *[None] * 5,
        5,
        None,
    ]
    assert report(quality.quarantine_raw_rows, rows) == [(7, "bad_views", "a", 6)]
