"""Predict a post's view count at scrape time."""

from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.times import MICROS_PER_HOUR, instant, micros_between
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.skew import lookup
from channelhouse.schemas import POST_KEY
from channelhouse.scratch import materialize

# Log views are piecewise linear in log age over this many segments, then plateau.
_AGE_SEGMENTS = 7
# Prior weight, in posts, for shrinking each channel's intercept toward the mean intercept.
_PRIOR_POSTS = 0.3
_MAX_LOG_VIEWS = 22.0
# The ridge penalty keeps the coefficients of low-variance features near zero.
_RIDGE_PENALTY = 1.0


def _build_features() -> dict[str, Column]:
    age_hours = micros_between("message_date", "scraped_at") / MICROS_PER_HOUR
    # Assume that views have plateaued if the post's age is unknown.
    log_age = F.when(age_hours > 0, F.log1p(age_hours)).otherwise(_AGE_SEGMENTS)
    return {
        **{
            f"age_{segment}": F.least(
                F.greatest(log_age - segment, F.lit(0.0)), F.lit(1.0)
            )
            for segment in range(_AGE_SEGMENTS)
        },
        "photo": F.col("has_image").eqNullSafe(True).cast("double"),
        "log_length": F.log1p(F.coalesce(F.length("message_text"), F.lit(0))),
    }


def predict_post_views(posts: DataFrame, train_before: datetime) -> DataFrame:
    """Train on posts dated before ``train_before`` and predict views for the remaining posts.

    Log views are modeled as a per-channel intercept plus linear effects of post age, photo presence
    and text length. The effects are fitted on deviations from each channel's means, so the number
    of regression coefficients stays small regardless of the number of channels.
    """
    features = _build_features()
    columns = [*features, "log_views"]
    examples = materialize(
        filter_not_null(posts, "message_date")
        .filter(F.col("views") >= 0)
        .withColumns({**features, "log_views": F.log1p("views")})
        .withColumn("in_training", F.col("message_date") < instant(train_before))
        .select(*POST_KEY, "views", "in_training", *columns)
    )
    training = examples.filter("in_training")
    channels = materialize(
        training.groupBy("channel_name").agg(
            F.count("*").alias("posts"),
            F.struct(*[F.avg(name).alias(name) for name in columns]).alias("mean"),
        )
    )
    weights = _fit_within_channels(training, channels, list(features))

    def sum_effects(values: Column) -> Column:
        return sum(
            (values[name] * weight for name, weight in weights.items()), F.lit(0.0)
        )

    intercept = F.col("mean.log_views") - sum_effects(F.col("mean"))
    baseline = channels.agg(F.avg(intercept)).first()[0] or 0.0
    shrink_factor = F.col("posts") / (F.col("posts") + _PRIOR_POSTS)
    lifts = channels.select(
        "channel_name", (shrink_factor * (intercept - baseline)).alias("lift")
    )
    log_views = (
        baseline + F.coalesce("lift", F.lit(0.0)) + sum_effects(F.struct(*features))
    )
    clipped = F.least(F.greatest(log_views, F.lit(0.0)), F.lit(_MAX_LOG_VIEWS))
    return lookup(examples.filter("not in_training"), lifts, ["channel_name"]).select(
        *POST_KEY, "views", F.expm1(clipped).alias("predicted_views")
    )


def _fit_within_channels(
    training: DataFrame, channels: DataFrame, features: list[str]
) -> dict[str, float]:
    """Fit a ridge regression on each post's deviations from its channel means.

    The within-channel Gram matrix equals that of the posts minus that of the channel means weighted
    by post count, which avoids joining posts to channels.
    """
    columns = [*features, "log_views"]

    def compute_gram(df: DataFrame, weight: str) -> np.ndarray:
        pairs = combinations_with_replacement(columns, 2)
        sums = df.selectExpr(
            *[f"coalesce(sum({weight} * {a} * {b}), 0)" for a, b in pairs]
        )
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices_from(upper)] = sums.first()
        return upper + np.triu(upper, 1).T

    gram = compute_gram(training, "1") - compute_gram(
        channels.select("posts", "mean.*"), "posts"
    )
    weights = np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(features)), gram[:-1, -1]
    )
    return dict(zip(features, weights.tolist()))
