"""Batch evaluation of saved searches, with all searches sharing each scan of the messages."""

import json
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.analytics.messages import (
    SEARCH_COLUMNS,
    SEARCH_PAGE_SIZE,
    newest_first_order,
)
from channelhouse.functions.search import isin_null_safe, build_term_predicate
from channelhouse.functions.times import utc_day
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import collect_at_most, with_columns_no_pushdown
from channelhouse.operators.ranking import top_per_group
from channelhouse.scratch import materialize

MAX_SEARCHES = 100_000
_SEARCH_PREDICATES_SCHEMA = (
    "array<struct<search_id: bigint, literal: string, regex: string>>"
)


def search_matches(messages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per message and matching ``(search_id, term)``, tagged with ``search_id``.

    The searches are embedded in the plan as a literal, so messages are matched without a shuffle.
    More than ``MAX_SEARCHES`` searches raise an error; split larger lists into batches.
    """
    search_rows = collect_at_most(
        filter_not_null(searches, "term"), MAX_SEARCHES, "saved searches"
    )
    predicates = [
        {"search_id": row.search_id, **build_term_predicate(row.term)._asdict()}
        for row in search_rows
    ]
    normalized = with_columns_no_pushdown(
        filter_not_null(messages, "message_text"), _text=F.lower("message_text")
    )
    text, predicate = F.col("_text"), F.col("_test")
    return (
        normalized.withColumn(
            "_test",
            F.explode(
                F.from_json(F.lit(json.dumps(predicates)), _SEARCH_PREDICATES_SCHEMA)
            ),
        )
        .filter(text.contains(predicate.literal))
        .filter(F.coalesce(F.regexp_like(text, predicate.regex), F.lit(True)))
        .select(*messages.columns, "_test.search_id")
    )


def run_saved_searches(messages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each search's 50 newest matches, with their rank (``place``) and ``total_matches``.

    Matches are first counted per day. The counts identify the days that contain each search's
    newest matches, so only messages from those days need to be sorted.
    """
    messages = messages.select(*SEARCH_COLUMNS, utc_day("message_date").alias("day"))
    daily_counts = materialize(
        search_matches(messages, searches).groupBy("search_id", "day").count()
    )
    totals = daily_counts.groupBy("search_id").agg(
        F.sum("count").alias("total_matches")
    )
    recent_matches = search_matches(
        messages.filter(isin_null_safe("day", _get_result_page_dates(daily_counts))),
        searches,
    )
    pages = top_per_group(
        recent_matches,
        ["search_id"],
        newest_first_order(SEARCH_COLUMNS),
        SEARCH_PAGE_SIZE,
    )
    return pages.join(totals, "search_id").select(
        "search_id", "place", *SEARCH_COLUMNS, "total_matches"
    )


def _get_result_page_dates(daily_counts: DataFrame) -> set[date | None]:
    """Return the dates needed to fill every search's page, collecting at most one row per day."""
    cumulative_window = Window.partitionBy("search_id").orderBy(
        F.desc_nulls_first("day")
    )
    cumulative_counts = daily_counts.withColumn(
        "newer", F.sum("count").over(cumulative_window) - F.col("count")
    )
    page_dates = (
        cumulative_counts.filter(F.col("newer") < SEARCH_PAGE_SIZE)
        .select("day")
        .distinct()
    )
    return {row.day for row in page_dates.collect()}
