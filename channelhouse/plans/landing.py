"""Land an export of scraped messages in the data lake and the image store."""

from pyspark.sql import DataFrame

from channelhouse.models.scrapes import SCRAPE_LIMIT, lake_records, photos_to_store
from channelhouse.sources.image_store import write_media
from channelhouse.sources.lake import write_message_lake
from channelhouse.sources.warehouse import Transaction


def land_messages(
    transaction: Transaction,
    exported: DataFrame,
    tracked: DataFrame,
    lake_root: str,
    limit: int = SCRAPE_LIMIT,
) -> DataFrame:
    """Write an export to the lake; log and return the record counts per day and channel."""
    write_counts = write_message_lake(lake_records(exported, tracked, limit), lake_root)
    return transaction.append("landing_log", write_counts)


def store_photos(
    transaction: Transaction,
    exported: DataFrame,
    tracked: DataFrame,
    store_root: str,
    limit: int = SCRAPE_LIMIT,
) -> DataFrame:
    """Write an export's photos to the image store; log and return each post's storage status."""
    write_results = write_media(photos_to_store(exported, tracked, limit), store_root)
    return transaction.append("photo_log", write_results)
