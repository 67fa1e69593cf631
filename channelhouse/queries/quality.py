"""Data quality checks and completeness reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.analytics import audits
from channelhouse.models import quality
from channelhouse.models.staging import drop_null_ids
from channelhouse.plans import star_schema, upkeep
from channelhouse.queries.workspace import Workspace
from channelhouse.schemas import POST_KEY
from channelhouse.sources.datasets import load_table


def run_quality_suite(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Build the star schema, run the 18 checks on it and the raw table, and return the report."""
    ws = Workspace(spark, data_dir, "raw_messages")
    tracked = ws.table("tracked_channels")
    ws.run(star_schema.rebuild_star_schema, tracked)
    return ws.run(star_schema.check_warehouse, tracked, as_of, fail_on_error)


def failed_mart_rows(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the star schema and store the dimension and fact rows that fail each check."""
    ws = Workspace(spark, data_dir, "raw_messages")
    tracked = ws.table("tracked_channels")
    ws.run(star_schema.rebuild_star_schema, tracked)
    return ws.run(star_schema.list_failed_rows, tracked, as_of)


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with missing keys or malformed counters; return one row per violation."""
    quarantined = Workspace(spark, data_dir, "raw_messages").run(
        upkeep.quarantine_raw_rows
    )
    return quarantined.select("id", F.explode("rules").alias("rule_name"), *POST_KEY)


def repeated_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate message ids, separating reloads and rescrapes from cross-channel collisions."""
    return quality.find_duplicate_message_ids(
        load_table(spark, data_dir, "raw_messages")
    )


def unlisted_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untracked channel names in the raw table, with their row counts."""
    raw = load_table(spark, data_dir, "raw_messages")
    tracked_names = load_table(spark, data_dir, "tracked_channels").select(
        "channel_name"
    )
    return quality.check_accepted_values(raw, "channel_name", tracked_names)


def respelled_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untracked channel names that are spelling variants of a tracked channel."""
    tracked = load_table(spark, data_dir, "tracked_channels")
    return audits.match_channel_name_variants(
        unlisted_channels(spark, data_dir), tracked
    )


def future_dated_messages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find messages dated after the run timestamp."""
    messages = drop_null_ids(load_table(spark, data_dir, "raw_messages"))
    return quality.check_no_future_dates(messages, as_of)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys, their value types and first occurrence to detect schema drift."""
    return audits.payload_key_profile(load_table(spark, data_dir, "raw_messages"))


def scrape_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scrape frequency and freshness for each tracked channel."""
    tracked = load_table(spark, data_dir, "tracked_channels")
    return audits.scrape_freshness(load_table(spark, data_dir, "raw_messages"), tracked)


def message_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of message ids that were never collected, to plan backfill scrapes."""
    return audits.message_id_gaps(load_table(spark, data_dir, "raw_messages"))
