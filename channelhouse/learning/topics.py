"""Topic modeling for posts in any writing system, independent of the product list."""

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.text import is_content_word, words
from channelhouse.functions.times import utc_month
from channelhouse.learning.vectors import fit_kmeans
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import union_batches
from channelhouse.operators.ranking import top_per_group
from channelhouse.scratch import materialize

TOPIC_WORDS = 8


def message_topics(
    posts: DataFrame,
    topics: int = 10,
    max_word_share: float = 0.2,
    n_features: int = 2**16,
    iterations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each topic's post count and share of posts with text, per channel and month.

    Topics are spherical k-means clusters over all posts. Words are hashed into ``n_features``
    dimensions, so no vocabulary cutoff can exclude a less common writing system. Words in more than
    ``max_word_share`` of the posts and features in only one post are not discriminative and get no
    weight, which avoids per-language stop word lists. Posts with no remaining words have a null
    topic, and undated posts have a null month.
    """
    documents = materialize(
        filter_not_null(posts, "message_text").select(
            "channel_name",
            utc_month("message_date").alias("month_start"),
            F.filter(F.array_distinct(words("message_text")), is_content_word).alias(
                "words"
            ),
        )
    )
    assigned = documents.withColumn("topic", F.lit(None).cast("int"))
    if n_posts := documents.count():
        points = _with_tfidf_features(documents, max_word_share * n_posts, n_features)
        assigned = _assign_topics(points, topics, iterations, seed)
    labels = F.lit(_label_topics(assigned, topics)).cast("array<string>")
    group_keys = ["channel_name", "month_start"]
    counts = assigned.groupBy(*group_keys, "topic").agg(F.count("*").alias("posts"))
    return counts.select(
        *group_keys,
        "topic",
        F.get(labels, F.col("topic")).alias("topic_words"),
        "posts",
        (F.col("posts") / F.sum("posts").over(Window.partitionBy(*group_keys))).alias(
            "share"
        ),
    )


def _with_tfidf_features(
    documents: DataFrame, max_doc_freq: float, n_features: int
) -> DataFrame:
    """Add a TF-IDF ``features`` column, ignoring words in more than ``max_doc_freq`` posts.

    These stop words are collected to the driver; their number is bounded by post length.
    """
    doc_freqs = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    stop_words = [
        row.word for row in doc_freqs.filter(F.col("count") > max_doc_freq).collect()
    ]
    filtered_words = F.array_except("words", F.lit(stop_words).cast("array<string>"))
    hasher = HashingTF(
        numFeatures=n_features, binary=True, inputCol="words", outputCol="hashed"
    )
    hashed = hasher.transform(documents.withColumn("words", filtered_words))
    idf_model = IDF(minDocFreq=2, inputCol="hashed", outputCol="features").fit(hashed)
    return materialize(idf_model.transform(hashed).drop("hashed"))


def _assign_topics(
    points: DataFrame, topics: int, iterations: int, seed: int
) -> DataFrame:
    has_weight = F.exists(F.unwrap_udt("features")["values"], lambda weight: weight > 0)
    nonzero_points = points.filter(has_weight)
    if topics == 1 or nonzero_points.isEmpty():
        clustered = nonzero_points.withColumn("topic", F.lit(0))
    else:
        params = {
            "distanceMeasure": "cosine",
            "maxIter": iterations,
            "predictionCol": "topic",
        }
        clustered = fit_kmeans(nonzero_points, topics, [seed], **params).transform(
            nonzero_points
        )
    return materialize(
        union_batches(clustered, points.filter(~has_weight)).drop("features")
    )


def _label_topics(assigned: DataFrame, topics: int) -> list[str]:
    """Label each topic with the words that are frequent in it and rare in other topics."""
    tokens = filter_not_null(assigned, "topic").select(
        "topic", F.explode("words").alias("word")
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = (
        tokens.groupBy("topic", "word")
        .count()
        .withColumn("rating", F.col("count") * share)
    )
    top_words = top_per_group(
        scored, ["topic"], [F.desc("rating"), "word"], TOPIC_WORDS
    )
    ranked = sorted(top_words.collect(), key=lambda row: row.place)
    return [
        " ".join(row.word for row in ranked if row.topic == topic)
        for topic in range(topics)
    ]
