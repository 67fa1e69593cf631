"""Tests for JDBC reads and writes, using a Derby database embedded in the Spark process."""

import pytest

from channelhouse.plans.loading import import_table
from channelhouse.sources.catalog import read_table
from channelhouse.sources.jdbc import SETTING_PREFIX, Database
from tests.support.rows import collect_unordered_rows, message, table

LAST_SCRAPE = "2025-01-01 12:00:00.000001"
ROWS = [
    message("shop", 1, "2024-12-01", "ጤና 💊", LAST_SCRAPE, photo=True, views=3),
    message("shop", 2, text="", scraped="2025-01-01"),
    message("shop ", 1, photo=None),
    message(None, 1, text="two  "),
    message("no ids", None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return table(spark, "raw_messages", ROWS)


@pytest.fixture(scope="module")
def database(raw, tmp_path_factory):
    database = Database(
        f"jdbc:derby:{tmp_path_factory.mktemp('database')}/derby;create=true"
    )
    database.replace("raw_messages", raw)
    return database


def test_table_round_trips_with_unpartitioned_and_partitioned_reads(
    spark, raw, database
):
    assert collect_unordered_rows(
        read_table(spark, "raw_messages", database)
    ) == collect_unordered_rows(raw)
    assert collect_unordered_rows(
        database.read(spark, "raw_messages", split_by="id")
    ) == collect_unordered_rows(raw)


def test_import_table_preserves_ids(raw, database, warehouse, commit):
    commit(import_table, "raw_messages", database, "raw_messages")
    assert collect_unordered_rows(
        warehouse.read("raw_messages")
    ) == collect_unordered_rows(raw)


def test_connection_is_built_from_settings_and_repr_hides_password(spark, settings):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:postgresql://db.example/x",
        "password": "sesame",
        "numPartitions": "3",
    }
    settings({SETTING_PREFIX + key: value for key, value in options.items()})
    database = Database.from_settings(spark)
    assert database == Database(options["url"], {"password": "sesame"}, 3)
    assert "sesame" not in repr(database)
