"""Ingestion audits: what was scraped, loaded and stored, and what is missing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.images import parse_image_path, photo_path
from channelhouse.functions.payload import json_type, parse_json_strict
from channelhouse.functions.times import MICROS_PER_HOUR, micros_between, utc_day
from channelhouse.imaging.pictures import pgm_size
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import union_batches
from channelhouse.operators.sequences import OrderedGroups
from channelhouse.schemas import POST_KEY
from channelhouse.scratch import materialize
from channelhouse.sources.image_store import filter_image_files
from channelhouse.sources.lake import file_report, parse_lake_files

# Message ids are grouped into blocks of 2**10 consecutive values.
_ID_BLOCK_BITS = 10


def lake_load_audit(files: DataFrame) -> DataFrame:
    """Dry-run the load, returning each file's status and record count plus the overall total."""
    report = materialize(file_report(parse_lake_files(files)).drop("reason"))
    return report.withColumn(
        "total_records", report.select(F.sum("n_records")).scalar()
    )


def image_store_inventory(files: DataFrame) -> DataFrame:
    """List each ``(image_path, content)`` image's post key, byte size and dimensions if readable."""
    images = filter_image_files(files)
    parsed = images.withColumns(
        {**parse_image_path("image_path"), "size": pgm_size(images.content)}
    )
    return parsed.select(
        "image_path",
        *POST_KEY,
        F.length("content").cast("long").alias("size_bytes"),
        F.col("size").isNotNull().alias("is_readable"),
        "size.*",
    )


def reconcile_images(
    raw: DataFrame, files: DataFrame, detections: DataFrame
) -> DataFrame:
    """Reconcile image paths across messages, the image store and detections.

    A photo post without a path falls back to its expected path. The three tables are unioned and
    aggregated, which takes one shuffle where outer joins would take three.
    """
    expected_path = F.when(
        F.col("has_image"), photo_path("channel_name", F.col("message_id"))
    )
    referenced_paths = raw.select(
        F.coalesce("image_path", expected_path).alias("image_path")
    )
    all_paths = union_batches(
        referenced_paths.withColumn("claimed", F.lit(True)),
        files.select("image_path", F.lit(True).alias("stored")),
        detections.select("image_path", F.lit(True).alias("scored")),
    )
    path_counts = (
        filter_not_null(all_paths, "image_path")
        .groupBy("image_path")
        .agg(
            F.count("claimed").alias("message_rows"),
            (F.count("stored") > 0).alias("has_file"),
            F.count("scored").alias("detection_rows"),
        )
    )
    status = (
        F.when(~F.col("has_file"), "missing_file")
        .when(F.col("message_rows") == 0, "stray_file")
        .when(F.col("detection_rows") == 0, "unscored")
        .otherwise("ok")
    )
    return path_counts.withColumn("status", status)


def enrichment_lag(files: DataFrame, detections: DataFrame) -> DataFrame:
    """Return stored, unscored and stale image counts and the scoring lag per UTC day.

    An image is stale if its file was replaced after it was last scored. An image scored at an
    unknown time is neither unscored nor stale, and its lag is null.
    """
    scoring_stats = detections.groupBy("image_path").agg(
        F.count("*").alias("detection_rows"),
        F.min("created_at").alias("first_scored"),
        F.max("created_at").alias("last_scored"),
    )
    elapsed_hours = micros_between("modified_at", "first_scored") / MICROS_PER_HOUR
    lag_hours = F.when(elapsed_hours >= 0, elapsed_hours)
    return (
        filter_image_files(files)
        .join(scoring_stats, "image_path", "left")
        .groupBy(utc_day("modified_at").alias("stored_day"))
        .agg(
            F.count("*").alias("images"),
            F.count_if(F.col("detection_rows").isNull()).alias("unscored_images"),
            F.count_if(F.col("last_scored") < F.col("modified_at")).alias(
                "stale_images"
            ),
            F.avg(lag_hours).alias("avg_lag_hours"),
            F.max(lag_hours).alias("max_lag_hours"),
        )
    )


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Profile top-level payload keys by JSON type, with frequency and first and last seen times.

    Payloads have few distinct schemas, so rows are counted per schema before exploding the keys.
    """
    payload = parse_json_strict(F.col("raw_data"), "map<string, variant>")
    payload_schema = F.map_entries(
        F.transform_values(payload, lambda _, value: json_type(value))
    )
    schema_counts = raw.groupBy(payload_schema.alias("shape")).agg(
        F.count("*").alias("n_rows"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
    )
    schemas = filter_not_null(materialize(schema_counts), "shape")
    key_stats = (
        schemas.select(
            "*", F.inline(F.array_distinct("shape")).alias("payload_key", "json_type")
        )
        .groupBy("payload_key", "json_type")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    share = F.col("n_rows") / schemas.select(F.sum("n_rows")).scalar()
    return key_stats.select(
        "payload_key",
        "json_type",
        "n_rows",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def scrape_freshness(raw: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return scrape frequency and recency per tracked channel, including those never loaded."""
    daily_scrapes = (
        filter_not_null(raw, "channel_name", "scraped_at")
        .groupBy("channel_name", utc_day("scraped_at").alias("day"))
        .agg(F.max("scraped_at").alias("scraped_at"))
    )
    # Window partitions stay small: at most one row per channel and day, regardless of volume.
    previous_day = F.lag("day").over(Window.partitionBy("channel_name").orderBy("day"))
    channel_stats = (
        daily_scrapes.withColumn("gap", F.datediff("day", previous_day))
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("scrape_days"),
            F.max("scraped_at").alias("last_scraped_at"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    latest_day = raw.select(utc_day(F.max("scraped_at"))).scalar()
    return (
        tracked.select("channel_name")
        .join(channel_stats, "channel_name", "left")
        .fillna({"scrape_days": 0})
        .withColumn("days_behind", F.datediff(latest_day, utc_day("last_scraped_at")))
    )


def message_id_gaps(raw: DataFrame) -> DataFrame:
    """Find the ranges of missing message ids between each channel's minimum and maximum id."""
    blocks = (
        filter_not_null(raw, *POST_KEY)
        .groupBy(
            "channel_name", F.shiftright("message_id", _ID_BLOCK_BITS).alias("block")
        )
        .agg(F.sort_array(F.collect_set("message_id")).alias("ids"))
        .withColumn("last_id", F.array_max("ids"))
    )
    with_previous = OrderedGroups(["channel_name"], ["block"]).with_neighbors(
        blocks, behind={"id_before": F.lag("last_id").over}
    )
    id_pairs = F.arrays_zip(
        F.array_prepend("ids", F.col("id_before")).alias("before"), "ids"
    )
    gaps = F.filter(id_pairs, lambda pair: F.try_add(pair.before, F.lit(1)) < pair.ids)
    return with_previous.select(
        "channel_name", F.inline(gaps).alias("before", "after")
    ).select(
        "channel_name",
        (F.col("before") + 1).alias("gap_start"),
        (F.col("after") - 1).alias("gap_end"),
        F.try_subtract(F.col("after") - 1, "before").alias("missing_ids"),
    )


def match_channel_name_variants(untracked: DataFrame, tracked: DataFrame) -> DataFrame:
    """Match names to tracked channels, ignoring case, surrounding whitespace and a leading ``@``.

    ``untracked`` is the result of the accepted-values check. A name that matches several tracked
    channels is ambiguous and gets no suggestion.
    """

    def normalize_name(column: str):
        return F.regexp_replace(F.lower(column), r"\A[\s\h@]+|[\s\h]+\z", "").alias(
            "spelling"
        )

    name_lookup = tracked.groupBy(normalize_name("channel_name")).agg(
        F.when(F.count("*") == 1, F.min("channel_name")).alias("tracked_name")
    )
    untracked_names = untracked.select(
        F.col("value_field").alias("channel_name"),
        "n_records",
        normalize_name("value_field"),
    )
    matched = untracked_names.join(
        filter_not_null(name_lookup, "tracked_name"), "spelling"
    )
    return matched.select("channel_name", "tracked_name", "n_records")
