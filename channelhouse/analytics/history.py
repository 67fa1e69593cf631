"""Post history derived from repeated scrapes: edits, deletions and view growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.payload import json_int
from channelhouse.functions.times import MICROS_PER_HOUR, micros_between, utc_day
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import with_columns_no_pushdown
from channelhouse.operators.ranking import first_per_group
from channelhouse.operators.sequences import OrderedGroups, apply_by_group_size
from channelhouse.operators.skew import lookup
from channelhouse.schemas import POST_KEY

WEEK_MICROS = 168 * MICROS_PER_HOUR

_SCRAPE_KEY = [*POST_KEY, "scraped_at"]


def _deduplicate_scrapes(df: DataFrame, timelines: OrderedGroups) -> DataFrame:
    """Remove duplicates caused by reloads, keeping the last loaded row per post and scrape."""
    if not timelines.sliced:
        # Partition by post key so the timeline windows can reuse this shuffle.
        df = df.repartition(*POST_KEY)
    return first_per_group(df, _SCRAPE_KEY, [F.desc("id")])


def message_edit_history(raw: DataFrame) -> DataFrame:
    """Return one row per text version of a post, valid from its first scrape to the next version."""
    return apply_by_group_size(
        filter_not_null(raw, *_SCRAPE_KEY),
        POST_KEY,
        ["scraped_at"],
        _build_text_versions,
    )


def _build_text_versions(raw: DataFrame, timelines: OrderedGroups) -> DataFrame:
    scrapes = _deduplicate_scrapes(raw, timelines).select(*_SCRAPE_KEY, "message_text")
    # Wrap the text in a struct to distinguish null text from a missing previous row.
    text = F.struct("message_text")
    flagged = timelines.with_neighbors(
        scrapes,
        behind={"is_new": lambda window: ~F.lag(text).over(window).eqNullSafe(text)},
        ahead={"next_scraped_at": F.lead("scraped_at").over},
    )
    sparse_text = flagged.withColumn(
        "message_text", F.when(F.col("is_new"), F.col("message_text"))
    )
    return (
        timelines.with_running_total(sparse_text, F.col("is_new"))
        .groupBy(*POST_KEY, F.col("running_total").cast("int").alias("version_number"))
        .agg(
            F.max("message_text").alias("message_text"),
            F.min("scraped_at").alias("valid_from"),
            F.max_by("next_scraped_at", "scraped_at").alias("valid_to"),
            F.count("*").alias("n_scrapes"),
        )
    )


def view_growth(raw: DataFrame) -> DataFrame:
    """Return the views each post gained between consecutive scrapes with a valid view count."""
    return apply_by_group_size(
        filter_not_null(raw, *_SCRAPE_KEY),
        POST_KEY,
        ["scraped_at"],
        _compute_view_deltas,
    )


def _with_valid_views(raw: DataFrame) -> DataFrame:
    return filter_not_null(
        with_columns_no_pushdown(raw, views=json_int("raw_data", "views")), "views"
    )


def _compute_view_deltas(raw: DataFrame, timelines: OrderedGroups) -> DataFrame:
    with_previous = timelines.with_neighbors(
        _deduplicate_scrapes(_with_valid_views(raw), timelines).select(
            *_SCRAPE_KEY, "views"
        ),
        behind={"previous": F.lag(F.struct("scraped_at", "views")).over},
    )
    view_delta = F.col("views").cast("long") - F.col("previous.views")
    elapsed_hours = (
        micros_between("previous.scraped_at", "scraped_at") / MICROS_PER_HOUR
    )
    return filter_not_null(with_previous, "previous").select(
        *_SCRAPE_KEY,
        F.col("previous.scraped_at").alias("previous_scraped_at"),
        "views",
        view_delta.alias("views_gained"),
        (view_delta / elapsed_hours).alias("views_per_hour"),
    )


def first_week_views(raw: DataFrame) -> DataFrame:
    """Estimate each post's views after one week by interpolating between the surrounding scrapes.

    A post with no scrape in its first week is interpolated from 0 views at publication.
    """
    age = F.col("age")
    observations = (
        _with_valid_views(filter_not_null(raw, *POST_KEY))
        .withColumn("age", micros_between("message_date", "scraped_at"))
        .filter(age > 0)
    )
    # Break ties on age by highest id. Bitwise NOT reverses the id order for the min aggregate.
    before_sort_key = F.struct("age", "id", "views")
    after_sort_key = F.struct("age", F.bitwise_not("id"), "views")
    bounds = observations.groupBy(*POST_KEY).agg(
        F.max(F.when(age < WEEK_MICROS, before_sort_key)).alias("before"),
        F.min(F.when(age >= WEEK_MICROS, after_sort_key)).alias("after"),
    )
    age_before, views_before = (
        F.coalesce(f"before.{name}", F.lit(0)) for name in ("age", "views")
    )
    fraction = (WEEK_MICROS - age_before) / (F.col("after.age") - age_before)
    view_delta = F.col("after.views").cast("long") - views_before
    return filter_not_null(bounds, "after").select(
        *POST_KEY,
        views_before.alias("views_before"),
        F.col("after.views").alias("views_after"),
        (views_before + view_delta * fraction).alias("week_views"),
    )


def deleted_messages(raw: DataFrame) -> DataFrame:
    """Find posts missing from a later day's scrape of their channel whose id range covers them.

    For each channel and day, first collect the later scrapes with an overlapping id range, a list
    bounded by the number of days. Each post is then checked only against its last seen day's list.
    """
    observations = filter_not_null(raw, *_SCRAPE_KEY).select(
        *POST_KEY, utc_day("scraped_at").alias("last_seen")
    )
    join_keys = ["channel_name", "last_seen"]
    id_ranges = observations.groupBy(*join_keys).agg(
        F.min("message_id").alias("low"), F.max("message_id").alias("high")
    )
    later_days_window = (
        Window.partitionBy("channel_name")
        .orderBy(F.desc("last_seen"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    id_range = F.struct(F.col("last_seen").alias("day"), "low", "high")
    later_ranges = F.collect_list(id_range).over(later_days_window)
    overlapping = F.filter(
        "later", lambda r: (r.low < F.col("high")) & (r.high > F.col("low"))
    )
    range_lookup = id_ranges.withColumn("later", later_ranges).select(
        *join_keys, overlapping.alias("later")
    )

    posts = observations.groupBy(*POST_KEY).agg(F.max("last_seen").alias("last_seen"))
    message_id = F.col("message_id")
    covering_ranges = F.filter(
        "later", lambda r: (r.low < message_id) & (message_id < r.high)
    )
    candidates = lookup(
        posts, range_lookup, join_keys, "inner", sample_from=observations
    ).select(
        *POST_KEY, "last_seen", F.array_min(covering_ranges.day).alias("missing_since")
    )
    return filter_not_null(candidates, "missing_since")
