"""Approximate reports built on sketches, whose size is independent of data volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.text import words
from channelhouse.functions.times import utc_day
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import with_columns_no_pushdown, union_batches
from channelhouse.schemas import POST_KEY

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Partial phrase sketches are merged in this many groups first, so no task receives them all.
_MERGE_GROUPS = 64


def daily_summaries(raw: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of posts and channels per scrape day."""
    return (
        filter_not_null(raw, *POST_KEY, "scraped_at")
        .groupBy(utc_day("scraped_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*POST_KEY), HLL_PRECISION).alias("posts"),
            F.hll_sketch_agg(F.xxhash64("channel_name"), HLL_PRECISION).alias(
                "channels"
            ),
        )
    )


def approx_post_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct posts and channels per day, per month and overall from daily sketches."""

    def merge_sketches(grain: str, *period_starts: Column) -> DataFrame:
        return summaries.groupBy(
            *[start.alias("period_start") for start in period_starts]
        ).agg(
            F.lit(grain).alias("grain"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("posts")).alias("distinct_posts"),
            F.hll_sketch_estimate(F.hll_union_agg("channels")).alias(
                "distinct_channels"
            ),
        )

    periods = union_batches(
        merge_sketches("day", F.col("day")),
        merge_sketches("month", F.trunc("day", "month")),
        merge_sketches("all"),
    )
    return periods.select(
        "grain", "period_start", "n_rows", "distinct_posts", "distinct_channels"
    )


def approx_view_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of post views per channel."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "views", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_not_null(posts, "views")
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("posts"),
            *[
                quantiles[index].alias(f"views_p{p}")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def approx_frequent_phrases(
    posts: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Estimate counts of the bigrams with a relative frequency of at least ``1 / inverse_support``.

    A frequent-items sketch of m entries has an error of at most 3.5/m of the total, here under a
    quarter of the threshold. A cutoff at three quarters of the threshold therefore returns every
    phrase above the threshold and none below half of it. Only sketches are shuffled, never phrases.
    """
    tokenized = with_columns_no_pushdown(posts, words=words("message_text"))
    tokens = tokenized.select("words", F.posexplode("words").alias("position", "word"))
    bigram = F.concat_ws(" ", F.get("words", F.col("position") - 1), "word")
    bigrams = tokens.filter(F.col("position") > 0).select(
        bigram.alias("phrase"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    capacity = 16 * inverse_support
    sketches = bigrams.groupBy("merge_group").agg(
        F.expr(f"approx_top_k_accumulate(phrase, {capacity})").alias("sketch"),
        F.count("*").alias("phrases"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {2 * inverse_support})"
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(top_k_sql).alias("leaders"), F.sum("phrases").alias("total_phrases")
    )
    estimates = merged.select(
        F.inline("leaders").alias("phrase", "occurrences"), "total_phrases"
    )
    return estimates.filter(
        F.col("occurrences") * inverse_support >= 0.75 * F.col("total_phrases")
    )
