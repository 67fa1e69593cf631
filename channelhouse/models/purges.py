"""Filters that prevent data from purged channels from being re-ingested."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.images import photo_folder
from channelhouse.operators.frames import collect_at_most
from channelhouse.sources.lake import lake_file_name
from channelhouse.sources.warehouse import Snapshot

PURGED_CHANNELS = "purged_channels"
MAX_PURGED_CHANNELS = 10_000


def purged_channels(snapshot: Snapshot) -> list[str]:
    if PURGED_CHANNELS not in snapshot.tables:
        return []
    rows = collect_at_most(
        snapshot.read(PURGED_CHANNELS), MAX_PURGED_CHANNELS, "purged channels"
    )
    return [row.channel_name for row in rows]


def is_channel_lake_file(channels: Sequence[str]) -> Column:
    """Return whether ``file_path`` is a lake file or leftover temp file for any of ``channels``."""
    name = F.regexp_replace(F.substring_index("file_path", "/", -1), r"\.tmp\z", "")
    lake_names = F.transform(F.lit(list(channels)), lake_file_name)
    return name.isin([f"{channel}.json" for channel in channels]) | F.array_contains(
        lake_names, name
    )


def is_channel_row(channels: Sequence[str], columns: Sequence[str]) -> Column:
    """Return whether a row matches ``channels`` by name or image folder. Nulls never match."""
    is_match = F.lit(False)
    if "channel_name" in columns:
        is_match |= F.col("channel_name").isin(list(channels))
    if "image_path" in columns:
        path = F.col("image_path")
        is_match |= F.exists(
            F.lit(list(channels)), lambda name: path.startswith(photo_folder(name))
        )
    return F.coalesce(is_match, F.lit(False))


def exclude_purged_rows(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    channels = purged_channels(snapshot)
    return df.filter(~is_channel_row(channels, df.columns)) if channels else df


def exclude_purged_lake_files(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    channels = purged_channels(snapshot)
    return files.filter(~is_channel_lake_file(channels)) if channels else files
