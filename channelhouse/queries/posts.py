"""Reports on post history, activity, engagement, text and networks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from channelhouse.analytics import (
    activity,
    engagement,
    estimates,
    history,
    networks,
    wording,
)
from channelhouse.functions.payload import COUNTERS
from channelhouse.queries.workspace import Workspace, load_posts
from channelhouse.sources.datasets import load_table
from channelhouse.sources.warehouse import Transaction


def _load_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_messages")


def _load_tracked_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tracked_channels")


def message_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each post's text, with the interval in which it was observed."""
    return history.message_edit_history(_load_raw_messages(spark, data_dir))


def deleted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deleted posts, inferred from their absence in later scrapes."""
    return history.deleted_messages(_load_raw_messages(spark, data_dir))


def view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's view growth between consecutive scrapes."""
    return history.view_growth(_load_raw_messages(spark, data_dir))


def first_week_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's views after one week, so posts of different ages are comparable."""
    return history.first_week_views(_load_raw_messages(spark, data_dir))


def channel_daily_activity(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build a daily time series of posts per channel, with weekly and running totals."""
    return activity.channel_daily_activity(load_posts(spark, data_dir, "views"), as_of)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posts and reach by channel type, year and month, with subtotals."""
    posts = load_posts(spark, data_dir, *COUNTERS)
    return activity.rollup_activity(posts, _load_tracked_channels(spark, data_dir))


def posting_hours(
    spark: SparkSession, data_dir: str, tz: str = activity.AUDIENCE_ZONE
) -> DataFrame:
    """Aggregate posts and views by channel type, local weekday and hour."""
    posts = load_posts(spark, data_dir, "views")
    return activity.activity_by_weekday_and_hour(
        posts, _load_tracked_channels(spark, data_dir), tz
    )


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize photo albums and announcements per channel, counting each album once."""
    return activity.album_summary(load_posts(spark, data_dir, "grouped_id"))


def top_posts_by_views(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most viewed posts for each channel."""
    return engagement.top_posts_by_views(load_posts(spark, data_dir, *COUNTERS), limit)


def breakout_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts whose views far exceed their channel's recent baseline."""
    return engagement.breakout_posts(load_posts(spark, data_dir, "views"))


def reaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of emoji reactions for each channel."""
    return engagement.reaction_mix(load_posts(spark, data_dir, "reactions"))


def top_terms(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top terms per channel type, ranked by the number of posts containing them."""
    return wording.top_terms(
        load_posts(spark, data_dir), _load_tracked_channels(spark, data_dir), limit
    )


def weekly_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uses of each hashtag per week."""
    return wording.weekly_hashtags(load_posts(spark, data_dir, "entities"))


def copied_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts duplicated across channels, excluding forwards, and who posted each first."""
    return wording.duplicate_adverts(load_posts(spark, data_dir, "fwd_from"))


def channel_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels by forwards of their posts, weighted by the forwarding channel's influence."""
    return networks.channel_influence(load_posts(spark, data_dir, "fwd_from"))


def forward_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root post and size of each post's forward cascade."""
    return networks.forward_cascades(load_posts(spark, data_dir, "fwd_from"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that channels follow up with replies, and the length of each thread."""
    return networks.reply_threads(load_posts(spark, data_dir, "reply_to"))


def seller_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels that share order contact handles and so likely belong to one seller."""
    return networks.seller_networks(load_posts(spark, data_dir, "fwd_from"))


def approx_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches by scrape day; use them to estimate distinct posts and channels per period."""
    summaries = estimates.daily_summaries(_load_raw_messages(spark, data_dir))
    stored = Workspace(spark, data_dir).run(
        Transaction.replace, "daily_summaries", summaries
    )
    return estimates.approx_post_counts(stored)


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of post views for each channel."""
    return estimates.approx_view_quantiles(load_posts(spark, data_dir, "views"))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams in adverts, with approximate counts."""
    return estimates.approx_frequent_phrases(load_posts(spark, data_dir))
