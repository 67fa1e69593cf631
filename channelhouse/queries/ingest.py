"""Ingestion of posts and photos into the lake, the image store and the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.analytics import audits
from channelhouse.functions.text import text_length
from channelhouse.plans import landing, loading, upkeep
from channelhouse.queries.workspace import Workspace
from channelhouse.schemas import POST_KEY
from channelhouse.sources import lake
from channelhouse.sources.datasets import load_packed_files
from channelhouse.sources.image_store import read_images


def land_scraped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land tracked channels' exported messages by day and channel, and return the lake's rows."""
    ws = Workspace(spark, data_dir)
    exported = ws.table("source_messages")
    tracked = ws.table("tracked_channels")
    ws.run(landing.land_messages, exported, tracked, ws.lake_root)
    return lake.read_message_lake(spark, ws.lake_root).select(
        F.col("scrape_day").cast("date").alias("scrape_date"),
        *POST_KEY,
        "message_date",
        "message_text",
        "has_image",
        "image_path",
        "scraped_at",
        F.col("raw_data").alias("raw"),
    )


def store_message_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exported photos to files and return the file size and checksum per photo post."""
    ws = Workspace(spark, data_dir)
    exported = ws.table("source_messages")
    tracked = ws.table("tracked_channels")
    results = ws.run(landing.store_photos, exported, tracked, ws.store_root)
    return read_images(spark, ws.store_root, results).select(
        *POST_KEY,
        "is_stored",
        "image_path",
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def load_message_lake(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load every JSON file in the lake into an empty raw table and return the table."""
    ws = Workspace(spark, data_dir)
    ws.run(loading.load_lake, ws.restore_lake(), strict)
    return ws.warehouse.read("raw_messages").drop("file_path")


def load_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load lake posts missing from the raw table and return the inserted rows."""
    ws = Workspace(spark, data_dir, "raw_messages")
    ws.run(loading.load_files, ws.files("lake_files"), only_new=True)
    return (
        ws.warehouse.snapshot()
        .read_last_write("raw_messages")
        .drop("raw_data", "file_path")
    )


def upsert_current_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lake scrapes into the table of each post's current text and views, and return it."""
    ws = Workspace(spark, data_dir, "raw_messages")
    ws.run(upkeep.rebuild_current_messages)
    lake_rows = lake.to_raw_rows(lake.parse_lake_files(ws.files("lake_files")))
    return ws.run(upkeep.merge_current_messages, lake_rows)


def lake_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each lake file would load and how many records it contains."""
    return audits.lake_load_audit(load_packed_files(spark, data_dir, "lake_files"))


def compact_message_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into JSON Lines partitioned by day, and summarize it per day and channel."""
    ws = Workspace(spark, data_dir)
    ws.run(upkeep.compact_lake, ws.files("lake_files"), ws.lake_root)
    return (
        lake.read_message_lake(spark, ws.lake_root, layout="lines")
        .groupBy("scrape_day", "channel_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_path").alias("n_files"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
            F.coalesce(F.sum(text_length("message_text")), F.lit(0)).alias(
                "text_characters"
            ),
        )
    )


def compact_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded raw rows and return each remaining row with its copy count."""
    compacted = Workspace(spark, data_dir, "raw_messages").run(
        upkeep.compact_raw_messages
    )
    return compacted.select("id", *POST_KEY, "scraped_at", "copies")
