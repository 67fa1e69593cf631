"""Permanently purge a channel from the warehouse.

The library never deletes files that it did not create. Instead, a channel's lake files and images
are excluded from all later loads and listed in ``purged_files`` for the storage owner to delete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.models import purges
from channelhouse.operators.frames import union_batches
from channelhouse.plans.star_schema import rebuild_star_schema
from channelhouse.sources.files import list_files
from channelhouse.sources.filesystem import Folder
from channelhouse.sources.warehouse import Snapshot, Transaction

_STAR_TABLES = ("dim_channels", "dim_dates", "fct_messages")


def purge_channel(
    transaction: Transaction,
    channel_name: str,
    tracked: DataFrame,
    lake_root: str,
    store_root: str,
) -> DataFrame:
    """Delete a channel's rows from all tables, rebuild the star schema and blocklist its files.

    Returns the row counts of the core tables and the non-purged file counts of both stores as
    ``(store, items_before, items_after)``. The purge is idempotent. The replaced Parquet data
    stays on disk until the ``unused_folders`` are deleted.
    """
    spark = transaction.spark
    lake = list_files(spark, lake_root).toDF("file_path", "size_bytes")
    images = list_files(spark, store_root).toDF("image_path", "size_bytes")
    counts_before = _count_items(transaction, lake, images, "items_before")

    channels = sorted({*purges.purged_channels(transaction), channel_name})
    for table in sorted(
        transaction.tables.keys() - {*_STAR_TABLES, purges.PURGED_CHANNELS}
    ):
        transaction.remove_rows(
            table, purges.is_channel_row(channels, transaction.read(table).columns)
        )
    rebuild_star_schema(transaction, tracked)
    channels_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(channels)).alias("channel_name")
    )
    transaction.replace(purges.PURGED_CHANNELS, channels_df)

    def to_uris(files: DataFrame, root: str) -> DataFrame:
        return files.select(
            F.concat(F.lit(f"{Folder(spark, root).uri}/"), files[0]).alias("uri")
        )

    purged_lake = to_uris(lake.filter(purges.is_channel_lake_file(channels)), lake_root)
    purged_images = to_uris(
        images.filter(purges.is_channel_row(channels, images.columns)), store_root
    )
    transaction.replace("purged_files", purged_lake.union(purged_images))
    return counts_before.join(
        _count_items(transaction, lake, images, "items_after"), "store"
    )


def _count_items(
    snapshot: Snapshot, lake: DataFrame, images: DataFrame, count_col: str
) -> DataFrame:
    stores = {
        "lake_files": purges.exclude_purged_lake_files(lake, snapshot),
        "image_files": purges.exclude_purged_rows(images, snapshot),
        **{
            name: snapshot.read(name)
            for name in ("raw_messages", "image_detections", *_STAR_TABLES)
        },
    }
    counts = (
        df.agg(F.lit(name).alias("store"), F.count("*").alias(count_col))
        for name, df in stores.items()
    )
    return union_batches(*counts)
