"""Forecast post volume per channel for scrape planning."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.times import utc_day
from channelhouse.scratch import materialize

# Pseudocount added to each weekday, so sparse data yields flat weekly seasonality.
_PRIOR_WEEKDAY_POSTS = 10.0


def forecast_channel_posts(
    posts: DataFrame, start: date, days: int = 14, half_life_weeks: float = 4
) -> DataFrame:
    """Return forecast and actual post counts per channel and UTC day, beginning at ``start``.

    Only earlier posts are used for training. The forecast is the channel's daily rate since its
    first post, exponentially decayed by week, times a weekday factor shared by all channels.
    """
    daily = materialize(
        posts.withColumn("offset", F.datediff(utc_day("message_date"), F.lit(start)))
        .filter(F.col("offset") < days)
        .groupBy("channel_name", "offset")
        .count()
    )
    offset = F.col("offset")
    decay = 0.5 ** (1 / half_life_weeks)
    weighted_posts = F.sum(F.col("count") * F.pow(decay, F.floor((-offset - 1) / 7)))
    history = daily.filter(offset < 0)

    by_weekday = dict(
        history.groupBy(F.pmod(offset, F.lit(7))).agg(weighted_posts).collect()
    )
    weekday_posts = [
        by_weekday.get(weekday, 0) + _PRIOR_WEEKDAY_POSTS for weekday in range(7)
    ]
    factors = F.lit([7 * count / sum(weekday_posts) for count in weekday_posts])

    # Count the first post's week in full to avoid overestimating the rate of a new channel.
    weighted_days = 7 * (1 - F.pow(decay, F.ceil(-F.min(offset) / 7))) / (1 - decay)
    rates = history.groupBy("channel_name").agg(
        (weighted_posts / weighted_days).alias("rate")
    )
    horizon = rates.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return horizon.join(
        daily.filter(offset >= 0), ["channel_name", "offset"], "left"
    ).select(
        "channel_name",
        F.date_add(F.lit(start), offset).alias("forecast_day"),
        F.coalesce("count", F.lit(0)).alias("actual_posts"),
        (F.col("rate") * factors[offset % 7]).alias("forecast_posts"),
    )
