"""Listings of the newest messages. ``messages`` is the message fact table or the staging view."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.search import isin_null_safe, matches_term
from channelhouse.operators.ranking import top_per_group

MAX_PAGE_SIZE = 100
RECENT_PAGE_SIZE = 10
CHANNEL_PAGE_SIZE = 20
SEARCH_PAGE_SIZE = 50

SEARCH_COLUMNS = ("message_id", "channel_name", "message_date", "message_text")
MESSAGE_COLUMNS = (*SEARCH_COLUMNS, "has_image", "views", "forwards")


def validate_limit(limit: int) -> int:
    """Return the page size, raising ``ValueError`` instead of clamping if it is out of range."""
    if not 0 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"limit must be from 0 to {MAX_PAGE_SIZE}, not {limit}")
    return limit


def newest_first_order(columns: Sequence[str] = MESSAGE_COLUMNS) -> list[Column]:
    """Return a deterministic sort order: date descending, nulls first, then the other columns."""
    sort_keys = ["message_date", "channel_name", "message_id"]
    tie_breakers = [
        *sort_keys[1:],
        *[name for name in columns if name not in sort_keys],
    ]
    return [F.desc_nulls_first("message_date"), *map(F.asc_nulls_last, tie_breakers)]


def filter_keyword(messages: DataFrame, term: str) -> DataFrame:
    """Keep messages whose text contains the term, ignoring case; ``%`` and ``_`` are wildcards."""
    if term is None:
        raise ValueError("a search term is required")
    return messages.filter(matches_term(F.lower("message_text"), term))


def filter_channel(messages: DataFrame, channel_name: str) -> DataFrame:
    return messages.filter(F.col("channel_name") == channel_name)


def filter_with_image(messages: DataFrame) -> DataFrame:
    """Keep messages flagged ``has_image``, including failed downloads that have no path."""
    return messages.filter("has_image")


def recent_messages(messages: DataFrame, limit: int = RECENT_PAGE_SIZE) -> DataFrame:
    """Return the newest messages across all channels.

    The page is first selected using only the three sort columns. Its keys are then pushed down to
    the scan as a filter, so text and counters are computed only for the few candidate rows.
    """
    sort_keys = ["message_date", "channel_name", "message_id"]
    page = (
        messages.select(*sort_keys)
        .orderBy(*newest_first_order(sort_keys))
        .take(validate_limit(limit))
    )
    for column in sort_keys[1:]:
        messages = messages.filter(
            isin_null_safe(column, {row[column] for row in page})
        )
    return messages.select(*MESSAGE_COLUMNS).orderBy(*newest_first_order()).limit(limit)


def channel_messages(
    messages: DataFrame, channel_name: str, limit: int = CHANNEL_PAGE_SIZE
) -> DataFrame:
    """Return the newest messages of one channel, matched by exact name."""
    return recent_messages(filter_channel(messages, channel_name), limit)


def search_messages(messages: DataFrame, term: str) -> DataFrame:
    """Return the 50 newest messages that match a search term."""
    matches = filter_keyword(messages, term).select(*SEARCH_COLUMNS)
    return matches.orderBy(*newest_first_order(SEARCH_COLUMNS)).limit(SEARCH_PAGE_SIZE)


def channel_feeds(messages: DataFrame, limit: int = CHANNEL_PAGE_SIZE) -> DataFrame:
    """Return ``channel_messages`` for every non-null channel, with each row's rank in ``place``."""
    valid_messages = messages.filter(F.col("channel_name").isNotNull()).select(
        *MESSAGE_COLUMNS
    )
    return top_per_group(
        valid_messages, ["channel_name"], newest_first_order(), validate_limit(limit)
    )
