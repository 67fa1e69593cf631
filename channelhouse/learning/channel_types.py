"""Predict a channel's type from the text of its posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.text import words
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import collect_at_most
from channelhouse.operators.skew import lookup
from channelhouse.scratch import materialize

MAX_TYPES = 100
# Sentinel added once per post so the word count also counts posts. Real words are never empty.
_ALL_POSTS_TOKEN = ""


def predict_channel_type(
    posts: DataFrame, tracked: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Return the known type, if any, and the naive Bayes prediction for each channel with text.

    The model consists only of counts, so a channel's own counts can be subtracted when scoring it.
    This gives leave-one-out predictions from a single fit. Since a channel's label never leaks into
    its own prediction, a mismatch with the known type is worth reviewing.
    """
    tokens = F.array_append(F.array_distinct(words("message_text")), _ALL_POSTS_TOKEN)
    counts = (
        posts.filter(F.col("message_text") != "")
        .select("channel_name", F.explode(tokens).alias("word"))
        .groupBy("channel_name", "word")
        .agg(F.count("*").alias("uses"))
    )
    labels = tracked.select("channel_name", F.col("channel_type").alias("known_type"))
    word_counts = materialize(
        lookup(counts, labels, ["channel_name"], sample_from=posts)
    )

    freq = F.col("uses")
    type_totals = (
        filter_not_null(word_counts, "known_type")
        .groupBy("known_type")
        .agg(F.sum(freq))
    )
    totals = dict(collect_at_most(type_totals, MAX_TYPES, "channel types"))
    own_freqs = {
        name: F.when(F.col("known_type") == name, freq).otherwise(0) for name in totals
    }
    type_freqs = F.array(*[F.sum(col) for col in own_freqs.values()]).cast(
        "array<bigint>"
    )
    model = materialize(word_counts.groupBy("word").agg(type_freqs.alias("type_uses")))
    total_smoothing = smoothing * model.count()

    candidates = []
    for index, (name, own_freq) in enumerate(own_freqs.items()):
        others_total = totals[name] - F.sum(own_freq)
        log_numerator = F.sum(
            freq * F.log(F.col("type_uses")[index] - own_freq + smoothing)
        )
        log_likelihood = log_numerator - F.sum(freq) * F.log(
            others_total + total_smoothing
        )
        scored = F.struct(
            F.round(log_likelihood, 6).alias("score"), F.lit(name).alias("type")
        )
        candidates.append(F.when(others_total > 0, scored))
    best_type = (
        F.array_max(F.array(*candidates)).type
        if candidates
        else F.lit(None).cast("string")
    )
    return (
        lookup(word_counts, model, ["word"])
        .groupBy("channel_name", "known_type")
        .agg(
            F.sum(F.when(F.col("word") == _ALL_POSTS_TOKEN, freq)).alias("posts"),
            best_type.alias("predicted_type"),
        )
        .select("channel_name", "posts", "known_type", "predicted_type")
    )
