"""Tests for staging, the star schema, quality checks and analytics on nine hand-checked rows."""

import json
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from channelhouse.analytics import messages, overview
from channelhouse.models import quality
from channelhouse.models.staging import STAGING_VIEW, stage_messages
from channelhouse.plans import star_schema
from channelhouse.sources.exports import to_json_records
from channelhouse.sources.warehouse import Transaction, Warehouse
from tests.support.rows import (
    collect_unordered_rows,
    message,
    collect_rows,
    table,
    tracked_channels,
    utc,
    collect_values,
)

AS_OF = utc("2024-10-01")
ROWS = [
    message(
        "Clinic",
        1,
        "2021-01-01 08:00",
        "Tablets 500mg",
        photo=True,
        views=10,
        forwards=1,
    ),
    message("Clinic", 2, "2024-01-06 22:30", "መድሃኒት 💊", views=20, forwards=None),
    message("Clinic", 2, "2024-01-06 22:30", "መድሃኒት 💊", views=25, forwards=0),
    message("beauty", 1, "2024-01-07 09:00", "50% off CREAM", photo=True, views="12"),
    message("beauty", 3, "2024-09-04 12:00", "cream 50 ml"),
    message("pharmacy", 4, None, "no date"),
    message("unknown", 5, "2024-12-30 00:00", None, photo=None),
    message("pharmacy", None, "2024-01-07 10:00", "no id"),
    message(None, 6, "2024-01-07 11:00", "no channel"),
]


@pytest.fixture(scope="module")
def tracked(spark):
    return tracked_channels(
        spark,
        Clinic="Medical",
        beauty="Cosmetics",
        pharmacy="Pharmaceutical",
        idle="Medical",
    )


@pytest.fixture(scope="module")
def star(spark, tracked, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("star"))
    with warehouse.transaction() as transaction:
        transaction.append("raw_messages", table(spark, "raw_messages", ROWS))
        star_schema.rebuild_star_schema(transaction, tracked)
    return warehouse


@pytest.fixture
def fact(star):
    return star.read("fct_messages")


def test_channel_keys_follow_binary_name_order_with_nulls_last(star):
    columns = [
        "channel_key",
        "channel_name",
        "channel_type",
        "total_posts",
        "total_images",
    ]
    assert sorted(collect_rows(star.read("dim_channels"), *columns)) == [
        (1, "Clinic", "Medical", 3, 1),
        (2, "beauty", "Cosmetics", 2, 1),
        (3, "pharmacy", "Pharmaceutical", 1, 0),
        (4, "unknown", "Other", 1, None),
        (5, None, "Other", 1, 0),
    ]


def test_date_dimension_has_iso_weeks_and_padded_names(star):
    assert sorted(collect_rows(star.read("dim_dates"))) == [
        (1, datetime(2021, 1, 1), 2021, 1, 1, 53, 5, "Friday   ", "January  ", False),
        (2, datetime(2024, 1, 6), 2024, 1, 6, 1, 6, "Saturday ", "January  ", True),
        (3, datetime(2024, 1, 7), 2024, 1, 7, 1, 0, "Sunday   ", "January  ", True),
        (4, datetime(2024, 9, 4), 2024, 9, 4, 36, 3, "Wednesday", "September", False),
        (
            5,
            datetime(2024, 12, 30),
            2024,
            12,
            30,
            1,
            1,
            "Monday   ",
            "December ",
            False,
        ),
        (6, *[None] * 8, False),
    ]


def test_fact_table_keeps_duplicates_and_has_null_keys_for_null_dimension_values(fact):
    columns = [
        "message_id",
        "channel_key",
        "date_key",
        "text_length",
        "views",
        "forwards",
    ]
    assert sorted(collect_rows(fact, *columns)) == [
        (1, 1, 1, 13, 10, 1),
        (1, 2, 3, 13, 12, None),
        (2, 1, 2, 7, 20, None),
        (2, 1, 2, 7, 25, 0),
        (3, 2, 4, 11, None, None),
        (4, 3, None, 7, None, None),
        (5, 4, 5, None, None, None),
        (6, None, 3, 10, None, None),
    ]


def test_staging_casts_raw_columns_to_expected_types(spark):
    raw_df = table(spark, "raw_messages", ROWS)
    string_id_df = raw_df.withColumn("message_id", F.col("message_id").cast("string"))
    assert collect_unordered_rows(
        stage_messages(string_id_df)
    ) == collect_unordered_rows(stage_messages(raw_df))


def test_strict_rebuild_fails_on_invalid_view_count_and_preserves_existing_tables(
    spark, tracked, warehouse, commit
):
    commit(Transaction.append, "raw_messages", table(spark, "raw_messages", ROWS))
    commit(star_schema.rebuild_star_schema, tracked, strict=True)
    assert spark.table(STAGING_VIEW).count() == 8
    invalid_df = table(spark, "raw_messages", [message("another", 1, views="1.2K")])
    commit(Transaction.append, "raw_messages", invalid_df)
    with pytest.raises(PySparkException, match="views is not a 32-bit integer: 1.2K"):
        commit(star_schema.rebuild_star_schema, tracked, strict=True)
    assert [
        warehouse.read(name).count() for name in ("dim_channels", "fct_messages")
    ] == [5, 8]


def test_incremental_load_preserves_keys_and_is_idempotent(
    spark, tracked, warehouse, commit
):
    commit(Transaction.append, "raw_messages", table(spark, "raw_messages", ROWS))
    commit(star_schema.rebuild_star_schema, tracked)
    rows = [message("Apothecary", 8, "2020-05-05"), message("beauty", 9, "2024-01-07")]
    batch_df = table(spark, "raw_messages", rows)
    applied = [
        star_schema.extend_star_schema(warehouse, batch_df, tracked, 1)
        for _ in range(2)
    ]
    assert applied == [True, False]
    inserted_df = warehouse.read("fct_messages").filter("message_id >= 8")
    assert sorted(
        collect_rows(inserted_df, "message_id", "channel_key", "date_key")
    ) == [(8, 6, 7), (9, 2, 3)]
    totals = dict(
        collect_rows(warehouse.read("dim_channels"), "channel_key", "total_posts")
    )
    assert totals == {1: 3, 2: 3, 3: 1, 4: 1, 5: 1, 6: 1}


def test_quality_failures_are_reported_and_raise_only_when_enforced(star, tracked):
    with star.transaction() as transaction:
        report_df = star_schema.check_warehouse(transaction, tracked, AS_OF)
    assert report_df.count() == 18
    assert sorted(collect_rows(report_df.filter("status = 'fail'").drop("status"))) == [
        ("accepted_values", "raw_messages", "channel_name", 1),
        ("no_future_dates", "fct_messages", "message_date", 1),
        ("not_null", "dim_channels", "channel_name", 1),
        ("not_null", "dim_dates", "full_date", 1),
        ("not_null", "fct_messages", "channel_key", 1),
        ("not_null", "fct_messages", "date_key", 1),
        ("not_null", "raw_messages", "channel_name", 1),
        ("not_null", "raw_messages", "message_date", 1),
        ("not_null", "raw_messages", "message_id", 1),
        ("unique", "fct_messages", "message_id", 2),
    ]
    with pytest.raises(
        quality.QualityGateError, match=r"unique on fct_messages.message_id \(2\)"
    ):
        quality.require_passing(report_df)


def test_quality_checks_return_violations_and_value_checks_ignore_nulls(fact):
    assert collect_values(quality.check_not_null(fact, "date_key"), "message_id") == [4]
    assert collect_unordered_rows(quality.check_unique(fact, "message_id")) == {
        (1, 2): 1,
        (2, 2): 1,
    }
    assert quality.check_unique(fact, "channel_name", "message_id").count() == 1
    violations_df = quality.check_accepted_values(
        fact, "channel_name", ["beauty", "pharmacy", "clinic"]
    )
    assert sorted(collect_rows(violations_df)) == [("Clinic", 3), ("unknown", 1)]
    assert collect_values(quality.check_no_future_dates(fact, AS_OF), "message_id") == [
        5
    ]
    assert quality.check_no_future_dates(fact, utc("2024-12-30")).isEmpty()
    assert quality.check_no_future_dates(fact).isEmpty()


def test_recent_messages_sorts_null_dates_first(fact):
    page = collect_rows(messages.recent_messages(fact, 7), "message_id", "views")
    assert page == [
        (4, None),
        (5, None),
        (3, None),
        (6, None),
        (1, 12),
        (2, 20),
        (2, 25),
    ]


def test_channel_filter_is_case_sensitive(fact):
    assert collect_values(messages.channel_messages(fact, "Clinic"), "views") == [
        20,
        25,
        10,
    ]
    assert messages.channel_messages(fact, "clinic").isEmpty()


@pytest.mark.parametrize(
    ("term", "ids"),
    [
        ("cream", [3, 1]),
        ("50%", [3, 1, 1]),
        ("50\\%", [1]),
        ("n_ d", [4]),
        ("'; --", []),
    ],
)
def test_search_supports_like_wildcards(fact, term, ids):
    assert collect_values(messages.search_messages(fact, term), "message_id") == ids


def test_page_sizes_outside_0_to_100_are_rejected(star, fact):
    assert messages.recent_messages(fact, 0).isEmpty()
    for limit in (-1, 101):
        with pytest.raises(ValueError, match="limit"):
            messages.channel_messages(fact, "Clinic", limit)
        with pytest.raises(ValueError, match="limit"):
            overview.top_detections(star.read("image_detections"), limit)


def test_channels_are_sorted_by_post_count_descending(star):
    channels_df = overview.list_channels(star.read("dim_channels"))
    assert collect_values(channels_df, "channel_name") == [
        "Clinic",
        "beauty",
        "pharmacy",
        "unknown",
        None,
    ]


def test_warehouse_stats_count_photo_flags_and_non_null_channels(star, fact):
    assert collect_rows(
        overview.warehouse_stats(fact, star.read("image_detections"))
    ) == [(8, 2, 0, 4)]
    assert messages.filter_with_image(fact).count() == 2


def test_json_records_include_nulls_and_iso_timestamps(fact):
    message_df = fact.filter("message_id = 5").select("message_date", "views")
    [json_text] = collect_values(to_json_records(message_df), "json")
    assert json.loads(json_text) == {
        "message_date": "2024-12-30T00:00:00+00:00",
        "views": None,
    }
