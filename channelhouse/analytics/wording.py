"""Word frequency, hashtag and duplicate text analytics. ``posts`` comes from ``latest_posts``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.text import is_content_word, utf16_span, words
from channelhouse.functions.times import utc_week
from channelhouse.models.dimensions import classify_rows
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import with_columns_no_pushdown
from channelhouse.operators.ranking import top_per_group
from channelhouse.schemas import POST_KEY

# The entity type that the source uses for hashtags.
HASHTAG_ENTITY = "MessageEntityHashtag"


def top_terms(posts: DataFrame, tracked: DataFrame, limit: int = 100) -> DataFrame:
    """Return the words that occur in the most posts for each channel type."""
    classified = classify_rows(
        filter_not_null(posts, "message_text"), tracked, sample_from=posts
    )
    tokenized = with_columns_no_pushdown(
        classified, words=F.sort_array(words("message_text"))
    )
    # The array is sorted, so a word's first occurrence in a post differs from the previous element.
    tokens = tokenized.select(
        "channel_type", "words", F.posexplode("words").alias("position", "word")
    )
    is_first_occurrence = ~F.get("words", F.col("position") - 1).eqNullSafe(
        F.col("word")
    )
    word_counts = (
        tokens.filter(is_content_word(F.col("word")))
        .groupBy("channel_type", "word")
        .agg(
            F.count_if(is_first_occurrence).alias("posts"),
            F.count("*").alias("occurrences"),
        )
    )
    top_words = top_per_group(
        word_counts, ["channel_type"], [F.desc("posts"), "word"], limit
    )
    return top_words.select("channel_type", "place", "word", "posts", "occurrences")


def weekly_hashtags(posts: DataFrame) -> DataFrame:
    """Return weekly usage counts for the hashtags identified by the payload's ``entities``."""
    entities = F.try_variant_get(
        F.try_parse_json("entities"),
        "$",
        "array<struct<_:string, offset:string, length:string>>",
    )
    hashtag_entities = (
        filter_not_null(posts, "message_date", "message_text")
        .select(*POST_KEY, "message_date", "message_text", F.inline(entities))
        .filter(F.col("_") == HASHTAG_ENTITY)
    )
    offset = F.col("offset").try_cast("int")
    length = F.col("length").try_cast("int")
    hashtags = with_columns_no_pushdown(
        hashtag_entities, hashtag=F.lower(utf16_span("message_text", offset, length))
    )
    return (
        filter_not_null(hashtags, "hashtag")
        .groupBy(
            utc_week("message_date").alias("week_start"), "hashtag", "channel_name"
        )
        .agg(F.count("*").alias("uses"), F.count_distinct("message_id").alias("posts"))
        .groupBy("week_start", "hashtag")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum("posts").alias("posts"),
            F.count("*").alias("channels"),
        )
    )


def duplicate_adverts(posts: DataFrame) -> DataFrame:
    """Return texts of any length duplicated across channels, with the first channel to post each.

    Texts are compared by their words, ignoring case, whitespace and punctuation; texts without
    words must match exactly apart from whitespace. Posts with a null date sort last. Forwards,
    identified by ``fwd_from``, are excluded because they credit their source.
    """
    tokenized = with_columns_no_pushdown(
        posts.filter(F.col("fwd_from").isNull()), words=words("message_text")
    )
    n_words = F.size("words").cast("long").alias("n_words")
    stripped_text = F.regexp_replace("message_text", r"[\s\p{Z}]+", "")
    normalized_text = F.when(F.size("words") > 0, F.array_join("words", " ")).otherwise(
        stripped_text
    )
    normalized_posts = tokenized.withColumn("wording", normalized_text).filter(
        F.col("wording") != ""
    )
    by_channel = normalized_posts.groupBy("wording", n_words, "channel_name").agg(
        F.count("*").alias("posts"),
        F.min("message_date").alias("first_posted"),
        F.max("message_date").alias("last_posted"),
    )
    sort_key = F.struct(F.isnull("first_posted"), "first_posted", "channel_name")
    adverts = by_channel.groupBy("wording", "n_words").agg(
        F.min(sort_key).channel_name.alias("first_channel"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
        F.count("*").alias("channels"),
        F.sum("posts").alias("posts"),
    )
    return adverts.filter(F.col("channels") > 1)
