"""Table and lake maintenance jobs: compaction, quarantine and upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.models.quality import find_invalid_raw_rows
from channelhouse.models.staging import filter_not_null, latest_posts, with_payload_keys
from channelhouse.operators.frames import cached
from channelhouse.operators.ranking import first_per_group
from channelhouse.schemas import POST_KEY, RECORD_COLUMNS
from channelhouse.sources.lake import (
    parse_lake_files,
    to_raw_rows,
    write_compacted_lake,
)
from channelhouse.sources.warehouse import Transaction

_CURRENT_VALUES = ["message_date", "message_text", "views", "scraped_at"]


def compact_raw_messages(transaction: Transaction) -> DataFrame:
    """Deduplicate the raw table, removing the duplicate records created by reloads.

    The row with the lowest id is kept, and ``copies`` counts the rows it represents. A rescrape
    has a different ``scraped_at``, so it is not a duplicate.
    """
    raw = transaction.read("raw_messages")
    copy_count = F.coalesce("copies", F.lit(1)) if "copies" in raw.columns else F.lit(1)
    agg_exprs = [F.min("id").alias("id"), F.sum(copy_count).alias("copies")]
    if "file_path" in raw.columns:
        agg_exprs.append(F.min_by("file_path", "id").alias("file_path"))
    deduplicated = raw.groupBy(*RECORD_COLUMNS).agg(*agg_exprs)
    columns = [*raw.drop("copies").columns, "copies"]
    return transaction.replace("raw_messages", deduplicated.select(*columns))


def quarantine_raw_rows(transaction: Transaction) -> DataFrame:
    """Overwrite ``quarantined_messages`` with the invalid raw rows, for manual review."""
    invalid_rows = find_invalid_raw_rows(transaction.read("raw_messages"))
    return transaction.replace("quarantined_messages", invalid_rows)


def compact_lake(
    transaction: Transaction, files: DataFrame, target_root: str
) -> DataFrame:
    """Compact ``(file_path, content)`` lake files into a few splittable files per scrape day.

    Skipped files are recorded in ``uncompacted_files``, with the reason, and returned.
    """
    with cached(parse_lake_files(files)) as parsed:
        write_compacted_lake(to_raw_rows(parsed), target_root)
        skipped_files = parsed.filter(F.col("status") != "ok").drop("records")
        return transaction.replace("uncompacted_files", skipped_files)


def rebuild_current_messages(transaction: Transaction) -> DataFrame:
    """Rebuild ``current_messages`` (each post's latest text and views) from the raw table."""
    posts = latest_posts(transaction.read("raw_messages"), "views")
    return transaction.replace(
        "current_messages", posts.select(*POST_KEY, *_CURRENT_VALUES)
    )


def merge_current_messages(transaction: Transaction, lake_rows: DataFrame) -> DataFrame:
    """Upsert lake rows into ``current_messages``; only a strictly newer scrape updates a post.

    The ``outcome`` of each post in this merge is ``inserted``, ``updated`` or ``kept``.
    """
    newest_first = [
        F.desc_nulls_last("scraped_at"),
        F.desc("file_path"),
        F.desc("position"),
    ]
    scraped = with_payload_keys(filter_not_null(lake_rows, *POST_KEY), "views")
    incoming = first_per_group(scraped, POST_KEY, newest_first)

    def nest_values(posts: DataFrame, struct_name: str) -> DataFrame:
        return posts.select(*POST_KEY, F.struct(*_CURRENT_VALUES).alias(struct_name))

    existing = nest_values(transaction.read("current_messages"), "old")
    joined = existing.join(nest_values(incoming, "new"), POST_KEY, "full")
    old, new = F.col("old"), F.col("new")
    is_newer = F.coalesce(new.scraped_at > old.scraped_at, new.scraped_at.isNotNull())
    outcome = (
        F.when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    )
    latest_values = F.when(outcome == "kept", old).otherwise(new)
    merged = joined.select(
        *POST_KEY, latest_values.alias("winner"), outcome.alias("outcome")
    )
    return transaction.replace(
        "current_messages", merged.select(*POST_KEY, "winner.*", "outcome")
    )
