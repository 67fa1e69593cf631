"""Queries for staging, the star schema and the end-to-end refresh."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.functions.times import instant, utc_day
from channelhouse.models import dimensions, facts, staging
from channelhouse.operators.frames import union_batches
from channelhouse.operators.skew import lookup
from channelhouse.plans import purging, refresh, star_schema
from channelhouse.queries.workspace import Workspace, load_posts
from channelhouse.sources.catalog import materialize_view
from channelhouse.sources.datasets import load_table
from channelhouse.sources.warehouse import Transaction


def stage_messages(
    spark: SparkSession, data_dir: str, tz: str = "UTC", strict: bool = False
) -> DataFrame:
    """Publish the staging view: raw rows with an id, plus day, hour, length and counters."""
    staged = staging.stage_messages(
        load_table(spark, data_dir, "raw_messages"), tz, strict
    )
    return materialize_view(staged, staging.STAGING_VIEW)


def build_dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the channel dimension: keys, types and posting totals."""
    ws = Workspace(spark, data_dir)
    staged = staging.stage_messages(ws.table("raw_messages"))
    channels = dimensions.build_dim_channels(staged, ws.table("tracked_channels"))
    return ws.run(Transaction.replace, "dim_channels", channels)


def build_dim_dates(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Build and store the date dimension from the distinct message dates."""
    ws = Workspace(spark, data_dir)
    staged = staging.stage_messages(ws.table("raw_messages"), tz)
    return ws.run(Transaction.replace, "dim_dates", dimensions.build_dim_dates(staged))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish both dimensions and the message fact table; return the fact table."""
    ws = Workspace(spark, data_dir, "raw_messages")
    ws.run(star_schema.rebuild_star_schema, ws.table("tracked_channels"))
    return ws.warehouse.read("fct_messages")


def extend_star_schema(
    spark: SparkSession, data_dir: str, second_from: datetime
) -> DataFrame:
    """Load the star schema in two scrape batches split at ``second_from``; return the fact keys."""
    ws = Workspace(spark, data_dir)
    raw = ws.table("raw_messages")
    tracked = ws.table("tracked_channels")
    is_later = F.col("scraped_at") >= instant(second_from)
    for batch, predicate in enumerate(
        [F.col("scraped_at").isNull() | ~is_later, is_later], start=1
    ):
        star_schema.extend_star_schema(
            ws.warehouse, raw.filter(predicate), tracked, batch
        )

    snapshot = ws.warehouse.snapshot()
    channel_totals = snapshot.read("dim_channels").select("channel_key", "total_posts")
    return lookup(
        snapshot.read("fct_messages"), channel_totals, ["channel_key"]
    ).select(
        "id",
        "channel_name",
        utc_day("message_date").alias("message_day"),
        "batch",
        "channel_key",
        "date_key",
        F.col("total_posts").alias("channel_posts"),
    )


def fct_image_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the detection fact: each bounding box with its post and running category."""
    ws = Workspace(spark, data_dir)
    fact = facts.build_fct_image_detections(
        ws.table("image_detections"),
        load_posts(spark, data_dir, "views"),
        ws.table("tracked_channels"),
    )
    return ws.run(Transaction.replace, "fct_image_detections", fact)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Land, load, rebuild, validate and enrich in one run, and return the resulting totals."""
    ws = Workspace(spark, data_dir, "raw_messages", "image_detections")
    config = refresh.RefreshConfig(
        as_of=as_of or datetime.now(UTC),
        tracked=ws.table("tracked_channels"),
        lake_root=ws.restore_lake(),
        store_root=ws.restore_images(),
        exported=ws.table("source_messages"),
        detector=ws.detector(),
    )
    refresh.refresh_warehouse(ws.warehouse, config)
    return refresh.refresh_totals(ws.warehouse.snapshot())


def resume_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Stop a refresh after its load step, resume it and count raw and fact rows per channel."""
    ws = Workspace(spark, data_dir, "raw_messages")
    tracked = ws.table("tracked_channels")
    config = refresh.RefreshConfig(
        as_of or datetime.now(UTC), tracked, ws.restore_lake()
    )
    ws.run(star_schema.rebuild_star_schema, tracked)
    refresh.refresh_warehouse(ws.warehouse, config, ["load"])
    refresh.refresh_warehouse(ws.warehouse, config, ["load", "build"])

    snapshot = ws.warehouse.snapshot()
    combined = union_batches(
        snapshot.read("raw_messages").select(
            "channel_name", F.lit(True).alias("is_raw")
        ),
        snapshot.read("fct_messages").select("channel_name", "message_date"),
    )
    return combined.groupBy("channel_name").agg(
        F.count("is_raw").alias("raw_rows"),
        F.count_if(F.col("is_raw").isNull()).alias("fact_rows"),
        F.max("message_date").alias("last_post_date"),
    )


def purge_channel(spark: SparkSession, data_dir: str, channel_name: str) -> DataFrame:
    """Delete a channel's rows and blocklist its files.

    Return each store's active item count before and after the purge. Blocklisted files are
    marked for deletion but not deleted.
    """
    ws = Workspace(spark, data_dir, "raw_messages", "image_detections")
    tracked = ws.table("tracked_channels")
    store_roots = (ws.restore_lake(), ws.restore_images())
    ws.run(star_schema.rebuild_star_schema, tracked)
    return ws.run(purging.purge_channel, channel_name, tracked, *store_roots)
