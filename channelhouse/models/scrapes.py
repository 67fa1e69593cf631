"""Transform exported source messages into lake records and photos."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.images import photo_path
from channelhouse.functions.payload import variant_as_exact_type, parse_json_strict
from channelhouse.functions.times import parse_timestamp, utc_day
from channelhouse.operators.frames import with_columns_no_pushdown
from channelhouse.operators.ranking import first_per_group, top_per_group
from channelhouse.operators.skew import lookup
from channelhouse.schemas import POST_KEY
from channelhouse.scratch import materialize

# Maximum number of messages per channel in one scrape, newest first.
SCRAPE_LIMIT = 500
# The source's media type for photos.
PHOTO_MEDIA = "MessageMediaPhoto"

_PAYLOAD_SCHEMA = "struct<id: variant, date: string, message: variant, media: variant>"
_RUN_KEY = ["channel_name", "run_at"]
_DAY_KEY = ["channel_name", "scrape_date"]


def select_channels(df: DataFrame, channels: DataFrame | Iterable[str]) -> DataFrame:
    """Filter to ``channels``, given as a DataFrame with ``channel_name`` or a list of names."""
    if isinstance(channels, DataFrame):
        return lookup(
            df, channels.select("channel_name"), ["channel_name"], "left_semi"
        )
    return df.filter(F.col("channel_name").isin(list(channels)))


def normalize_messages(exported: DataFrame) -> DataFrame:
    """Extract the ID, date, text and photo flag from ``payload``, and rename it to ``raw_data``.

    Rows whose payload is not a JSON object with an integer ID are dropped.
    """
    parsed = with_columns_no_pushdown(
        exported, document=parse_json_strict(F.col("payload"), _PAYLOAD_SCHEMA)
    )
    document = F.col("document")
    messages = parsed.withColumnRenamed("payload", "raw_data").withColumns(
        {
            "message_id": variant_as_exact_type(document.id, "bigint"),
            "message_date": parse_timestamp(document.date),
            "message_text": variant_as_exact_type(document.message, "string"),
            "has_image": F.try_variant_get(document.media, "$._", "string").eqNullSafe(
                PHOTO_MEDIA
            ),
        }
    )
    return messages.filter(F.col("message_id").isNotNull()).drop("document")


def attach_image_path(records: DataFrame) -> DataFrame:
    """Set ``image_path`` for posts whose photo was ``downloaded``. ``has_image`` is unchanged."""
    path = photo_path("channel_name", F.col("message_id"))
    return records.withColumn(
        "image_path", F.when(F.col("has_image") & F.col("downloaded"), path)
    )


def latest_per_channel(
    messages: DataFrame,
    limit: int = SCRAPE_LIMIT,
    group_by: Sequence[str] = ("channel_name",),
) -> DataFrame:
    """Return the ``limit`` messages with the highest IDs per group, with their rank in ``place``."""
    return top_per_group(messages, group_by, [F.desc("message_id")], limit)


def lake_records(
    exported: DataFrame, tracked: DataFrame, limit: int = SCRAPE_LIMIT
) -> DataFrame:
    """Build lake records from the latest messages in each tracked channel's last run per UTC day.

    When deduplicating messages within a run, the record with a downloaded photo is preferred.
    """
    deduped = first_per_group(
        _prepare_tracked_messages(exported, tracked),
        [*_DAY_KEY, "message_id"],
        [F.desc("run_at"), F.desc("downloaded"), F.desc("raw_data")],
    )
    # The day's last run sorts first, so the limit can be applied early to keep the window small.
    latest = top_per_group(
        deduped, _DAY_KEY, [F.desc("run_at"), F.desc("message_id")], limit
    )
    last_run = latest.withColumn(
        "scraped_at", F.max("run_at").over(Window.partitionBy(*_DAY_KEY))
    )
    return _to_lake_records(last_run.filter(F.col("run_at") == F.col("scraped_at")))


def run_records(
    exported: DataFrame, tracked: DataFrame, limit: int = SCRAPE_LIMIT
) -> DataFrame:
    """Build ``lake_records`` for every run. ``turn`` numbers the runs per channel and day."""
    dedup_order = [F.desc("downloaded"), F.desc("raw_data")]
    deduped = first_per_group(
        _prepare_tracked_messages(exported, tracked),
        [*_RUN_KEY, "message_id"],
        dedup_order,
    )
    run_number = F.dense_rank().over(Window.partitionBy(*_DAY_KEY).orderBy("run_at"))
    latest = latest_per_channel(deduped, limit, _RUN_KEY)
    return _to_lake_records(
        latest.withColumns({"scraped_at": F.col("run_at"), "turn": run_number}), "turn"
    )


def _prepare_tracked_messages(exported: DataFrame, tracked: DataFrame) -> DataFrame:
    without_photos = exported.withColumn("downloaded", F.col("photo").isNotNull()).drop(
        "photo"
    )
    messages = normalize_messages(select_channels(without_photos, tracked))
    return messages.withColumn("scrape_date", utc_day("run_at"))


def _to_lake_records(messages: DataFrame, *extra_columns: str) -> DataFrame:
    return attach_image_path(messages).select(
        "scrape_date",
        *POST_KEY,
        "message_date",
        "message_text",
        "has_image",
        "image_path",
        "scraped_at",
        "raw_data",
        *extra_columns,
    )


def photos_to_store(
    exported: DataFrame, tracked: DataFrame, limit: int = SCRAPE_LIMIT
) -> DataFrame:
    """Return ``(channel_name, message_id, content)`` for each scraped photo post.

    ``content`` is the latest successful download, or null if every download failed. Each run's
    ``limit`` cutoff is computed from message IDs alone, so the photos are shuffled only once.
    """
    messages = normalize_messages(select_channels(exported, tracked))
    ranked_ids = latest_per_channel(
        messages.select(*_RUN_KEY, "message_id").distinct(), limit, _RUN_KEY
    )
    cutoffs = materialize(
        ranked_ids.filter(F.col("place") == limit).select(
            *_RUN_KEY, F.col("message_id").alias("cutoff")
        )
    )
    scraped = lookup(
        messages.filter("has_image"), cutoffs, _RUN_KEY, sample_from=exported
    ).filter(F.col("cutoff").isNull() | (F.col("message_id") >= F.col("cutoff")))
    download = F.when(F.col("photo").isNotNull(), F.struct("run_at", "photo"))
    return scraped.groupBy(*POST_KEY).agg(F.max(download).photo.alias("content"))
