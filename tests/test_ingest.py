"""Tests for landing exports, loading the lake and raw table maintenance. Bad input is synthetic."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from channelhouse.models.scrapes import select_channels
from channelhouse.plans import upkeep
from channelhouse.plans.landing import land_messages, store_photos
from channelhouse.plans.loading import LoadReport, RejectedFileError, load_lake
from channelhouse.queries.ingest import land_scraped_messages
from channelhouse.sources.lake import read_lake_files, read_message_lake
from tests.support.rows import (
    collect_unordered_rows,
    read_tree,
    collect_rows,
    table,
    tracked_channels,
    utc,
    collect_values,
    write_tree,
)

PHOTO = {"_": "MessageMediaPhoto"}


def make_fetched_message(channel, run_at, message_id, photo=None, **payload):
    text = json.dumps({"id": message_id, **payload}, indent=1)
    return {
        "channel_name": channel,
        "run_at": utc(run_at),
        "payload": text,
        "photo": photo,
    }


def record(message_id, scrape_date="2025-03-01", channel="shop", **fields):
    scraped_at = scrape_date and f"{scrape_date}T00:00:00+00:00"
    return {
        "channel_name": channel,
        "message_id": message_id,
        "scraped_at": scraped_at,
        **fields,
    }


@pytest.fixture
def run_export(spark, commit, tmp_path):
    """Return a function that runs a landing job on exported rows, writing to ``out``."""

    def run(job, rows, **options):
        source_df = table(spark, "source_messages", rows)
        tracked_df = tracked_channels(spark, shop="Medical", clinic=None)
        return commit(job, source_df, tracked_df, str(tmp_path / "out"), **options)

    return run


def test_landed_record_preserves_nulls_iso_timestamps_and_nested_payload(
    run_export, tmp_path
):
    payload = {
        "date": "2025-03-29 15:00:00+03:00",
        "media": PHOTO,
        "extra": [1.5, "ጤና"],
    }
    log_df = run_export(
        land_messages,
        [make_fetched_message("shop", "2025-03-30 06:00", 7, b"x", **payload)],
    )
    assert json.loads(read_tree(tmp_path / "out")["2025-03-30/shop.json"]) == [
        {
            "raw": {"id": 7, **payload},
            "channel_name": "shop",
            "message_id": 7,
            "message_date": "2025-03-29T12:00:00+00:00",
            "message_text": None,
            "has_image": True,
            "image_path": "data/raw/images/shop/7.jpg",
            "scraped_at": "2025-03-30T06:00:00+00:00",
        }
    ]
    assert collect_rows(log_df) == [(date(2025, 3, 30), "shop", 1)]


def test_rerun_overwrites_only_matching_day_and_channel(spark, run_export, tmp_path):
    days = ["2025-03-30", "2025-03-31"]
    initial_rows = [
        make_fetched_message(name, day, 1)
        for name in ("shop", "clinic")
        for day in days
    ]
    run_export(land_messages, initial_rows)
    rerun_rows = [
        make_fetched_message("shop", "2025-03-31 18:00", 2),
        make_fetched_message("clinic", "2025-03-31 18:00", None),
    ]
    run_export(land_messages, rerun_rows)
    lake_df = read_message_lake(spark, str(tmp_path / "out"))
    assert sorted(collect_rows(lake_df, "file_path", "message_id")) == [
        ("2025-03-30/clinic.json", 1),
        ("2025-03-30/shop.json", 1),
        ("2025-03-31/clinic.json", 1),
        ("2025-03-31/shop.json", 2),
    ]


def test_scrape_is_limited_to_500_highest_distinct_ids(spark, run_export, tmp_path):
    rows = [
        make_fetched_message("shop", "2025-03-30", n, b"x", media=PHOTO)
        for n in [*range(503), 502, 502]
    ]
    run_export(land_messages, rows)
    landed_df = read_message_lake(spark, str(tmp_path / "out"))
    assert sorted(collect_values(landed_df, "message_id")) == list(range(3, 503))
    assert sorted(collect_values(run_export(store_photos, rows), "message_id")) == list(
        range(3, 503)
    )


def test_stores_latest_successful_download_and_preserves_it_on_failure(
    run_export, tmp_path
):
    downloads = {"2025-03-29": b"old", "2025-03-30": b"new", "2025-03-31": None}
    rows = [
        make_fetched_message("shop", day, 1, photo, media=PHOTO)
        for day, photo in downloads.items()
    ]
    other_rows = [
        make_fetched_message("shop", "2025-03-30", 2, media=PHOTO),
        make_fetched_message("shop", "2025-03-30", 3, b"x"),
    ]
    log_df = run_export(store_photos, rows + other_rows)
    assert sorted(collect_rows(log_df, "message_id", "is_stored")) == [
        (1, True),
        (2, False),
    ]
    run_export(store_photos, rows[-1:])
    assert read_tree(tmp_path / "out") == {"data/raw/images/shop/1.jpg": b"new"}


def test_select_channels_filters_by_exact_name(spark):
    tracked_df = tracked_channels(spark, shop=None, Shop=None)
    assert collect_values(select_channels(tracked_df, ["shop"]), "channel_name") == [
        "shop"
    ]


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(
    warehouse, commit, tmp_path
):
    records = [
        record(1, unknown="ignored"),
        record(2, has_image=None, raw=None),
        record(3, has_image=True, raw='{"quoted": 1}'),
    ]
    commit(load_lake, write_tree(tmp_path / "lake", {"day/shop.json": records}))
    raw_df = warehouse.read("raw_messages")
    assert sorted(collect_rows(raw_df, "message_id", "has_image", "raw_data")) == [
        (1, False, "{}"),
        (2, None, "null"),
        (3, True, json.dumps('{"quoted": 1}')),
    ]


def test_bad_file_is_fully_rejected_or_fails_strict_load(warehouse, commit, tmp_path):
    files = {
        "day/deep/good.json": [record(1), record(None)],
        "day/none.json": [],
        "day/cut.json": b'[{"message_id": 1}, {"mess',
        "day/empty.json": b"",
        "day/word.json": [record(2), record("three")],
        "day/left.json.tmp": [record(4)],
    }
    lake_dir = write_tree(tmp_path / "lake", files)
    with pytest.raises(RejectedFileError, match="3 file.*day/cut.json"):
        commit(load_lake, lake_dir, strict=True)
    assert warehouse.read("raw_messages").isEmpty()

    assert commit(load_lake, lake_dir) == LoadReport(2, 3, 2, 0)
    assert sorted(collect_rows(warehouse.read("load_log"))) == [
        ("day/cut.json", "malformed", "not a JSON array of objects", 0, 0),
        ("day/deep/good.json", "ok", None, 2, 1),
        ("day/empty.json", "malformed", "not a JSON array of objects", 0, 0),
        ("day/none.json", "ok", None, 0, 0),
        ("day/word.json", "invalid", "a value of message_id does not fit", 0, 0),
    ]


def test_rejects_trailing_content_after_json_array(warehouse, commit, tmp_path):
    suffixes = [
        ',"x":1',
        ',"value":[{"message_id":2}]',
        "}",
        '},"entries":{"value":[]',
        "]",
        " x",
    ]
    files = {
        f"{n}.json": b'[{"message_id":1}]' + suffix.encode()
        for n, suffix in enumerate(suffixes)
    }
    assert commit(load_lake, write_tree(tmp_path / "lake", files)) == LoadReport(
        0, len(suffixes), 0, 0
    )
    assert set(collect_values(warehouse.read("load_log"), "status")) == {"malformed"}


def test_load_preserves_numeric_precision_in_payloads(warehouse, commit, tmp_path):
    payloads = [
        '{"a": 0.12345678901234567890123, "text": "1.50 \\" 2.5", "b": [-1e400, 7, 1.5]}',
        "1E-400",
        '{"id": 123456789012345678901234567890}',
        "null",
    ]
    content = ", ".join(
        f'{{"message_id": {n}, "raw": {raw}}}' for n, raw in enumerate(payloads)
    )
    commit(
        load_lake, write_tree(tmp_path / "lake", {"a.json": f"[{content}]".encode()})
    )
    loaded = collect_values(
        warehouse.read("raw_messages").orderBy("message_id"), "raw_data"
    )
    parse_lossless = partial(json.loads, parse_float=Decimal)
    assert list(map(parse_lossless, loaded)) == list(map(parse_lossless, payloads))


def test_channels_with_long_names_land_in_separate_files(report):
    names = ["ሀ" * 90, "ሀ" * 89 + "ለ", "x" * 101]
    landed_rows = report(
        land_scraped_messages,
        source_messages=[make_fetched_message(name, "2025-03-30", 1) for name in names],
        tracked_channels=[{"channel_name": name} for name in names],
    )
    assert sorted(row[1] for row in landed_rows) == sorted(names)


def test_missing_lake_directory_loads_no_rows(commit, tmp_path):
    assert commit(load_lake, str(tmp_path / "missing"), strict=True) == LoadReport(
        0, 0, 0, 0
    )


def test_reload_appends_duplicates_and_compaction_removes_them(
    warehouse, commit, tmp_path
):
    records = [record(1), record(1, "2025-03-02"), record(None)]
    lake_dir = write_tree(tmp_path / "lake", {"day/shop.json": records})
    commit(load_lake, lake_dir)
    initial_ids = collect_values(warehouse.read("raw_messages"), "id")
    for load_count in (2, 3):
        commit(load_lake, lake_dir)
        assert warehouse.read("raw_messages").count() == 6
        compacted_df = commit(upkeep.compact_raw_messages)
        assert dict(collect_rows(compacted_df, "id", "copies")) == dict.fromkeys(
            initial_ids, load_count
        )


def test_only_new_load_keeps_first_record_per_post(warehouse, commit, tmp_path):
    files = {
        "a.json": [
            record(1, None, message_text="undated"),
            record(None, message_text="no id"),
        ],
        "b.json": [record(1, message_text="first"), record(1, message_text="second")],
    }
    lake_dir = write_tree(tmp_path / "lake", files)
    assert commit(load_lake, lake_dir, only_new=True) == LoadReport(2, 0, 2, 2)
    assert commit(load_lake, lake_dir, only_new=True) == LoadReport(2, 0, 1, 3)
    texts = collect_values(warehouse.read("raw_messages"), "message_text")
    assert Counter(texts) == {"first": 1, "no id": 2}


def test_upsert_updates_existing_post_only_for_newer_scrape(spark, commit, tmp_path):
    existing_records = [record(n, "2025-03-02", raw={"views": 10}) for n in (1, 2, 3)]
    commit(load_lake, write_tree(tmp_path / "loaded", {"shop.json": existing_records}))
    commit(upkeep.rebuild_current_messages)
    scrapes = [record(n, f"2025-03-0{n}", raw={"views": "20"}) for n in (1, 2, 3, 4)]
    lake_df = read_message_lake(
        spark, write_tree(tmp_path / "lake", {"shop.json": scrapes})
    )

    merged_df = commit(upkeep.merge_current_messages, lake_df)
    assert sorted(collect_rows(merged_df, "message_id", "views", "outcome")) == [
        (1, 10, "kept"),
        (2, 10, "kept"),
        (3, 20, "updated"),
        (4, 20, "inserted"),
    ]
    rerun_df = commit(upkeep.merge_current_messages, lake_df)
    assert collect_unordered_rows(rerun_df.drop("outcome")) == collect_unordered_rows(
        merged_df.drop("outcome")
    )


def test_compacted_lake_matches_original_after_partial_rerun(spark, commit, tmp_path):
    advert = record(
        1, message_text="two\r\nlines 💊", has_image=None, raw={"views": [1, None]}
    )
    files = {
        "01/a.json": [advert, advert],
        "01/b.json": [record(None)],
        "02/a.json": [advert],
    }
    lake_dir = write_tree(tmp_path / "lake", {**files, "02/bad.json": b"{}"})
    target_dir = str(tmp_path / "compacted")
    files_df = read_lake_files(spark, lake_dir)
    assert collect_values(
        commit(upkeep.compact_lake, files_df, target_dir), "file_path"
    ) == ["02/bad.json"]
    commit(
        upkeep.compact_lake,
        files_df.filter(files_df.file_path.startswith("01/")),
        target_dir,
    )

    original_df = read_message_lake(spark, lake_dir)
    assert collect_unordered_rows(
        read_message_lake(spark, target_dir, "lines"), *original_df.columns
    ) == collect_unordered_rows(original_df)
    assert len(list((tmp_path / "compacted").glob("scrape_day=01/part-*"))) == 1
