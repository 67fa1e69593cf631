"""Analytics for the products advertised in posts.

``posts`` comes from ``latest_posts``; ``terms`` is the analyst-maintained lookup table of
``(term, product_name)``.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.search import matches_term
from channelhouse.functions.text import words
from channelhouse.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    parse_timestamp,
    utc_week,
)
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.cooccurrence import count_pairs
from channelhouse.operators.frames import with_columns_no_pushdown, union_batches
from channelhouse.operators.skew import lookup_reference_table
from channelhouse.schemas import POST_KEY
from channelhouse.scratch import materialize


def explode_distinct_words(df: DataFrame, text: str = "message_text") -> DataFrame:
    """Explode a text column into one row per distinct ``word`` and drop the text."""
    return df.withColumn("word", F.explode(F.array_distinct(words(text)))).drop(text)


def match_product_terms(
    df: DataFrame, terms: DataFrame, text: str = "message_text"
) -> DataFrame:
    """Return one row per matched term, replacing the text column with its ``product_name``."""
    term_lookup = terms.select(F.col("term").alias("word"), "product_name")
    return lookup_reference_table(
        explode_distinct_words(df, text), term_lookup, ["word"], "inner"
    ).drop("word")


def product_mentions(
    posts: DataFrame, terms: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per post and mentioned product, deduplicated across spellings."""
    return match_product_terms(
        posts.select(*POST_KEY, "message_text", *extra_columns), terms
    ).distinct()


def top_products(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Rank every product in ``terms`` by post count, with its channel count and total views."""
    mention_stats = (
        product_mentions(posts, terms, "message_date", "views")
        .groupBy("product_name")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("channel_name").alias("channels"),
            F.sum("views").alias("total_views"),
            F.max("message_date").alias("last_mentioned"),
        )
    )
    products = (
        terms.select("product_name")
        .distinct()
        .join(mention_stats, "product_name", "left")
    )
    # The unpartitioned window holds one row per product, so it does not grow with post volume.
    rank = F.rank().over(Window.orderBy(F.desc("posts"))).alias("product_rank")
    return products.fillna(0).select(
        "product_name", rank, "posts", "channels", "total_views", "last_mentioned"
    )


def trending_products(
    posts: DataFrame,
    terms: DataFrame,
    weeks: int = 4,
    min_posts: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Return weeks in which a product's post count reaches ``factor`` times its trailing mean."""
    weekly_counts = (
        product_mentions(filter_not_null(posts, "message_date"), terms, "message_date")
        .groupBy("product_name", utc_week("message_date").alias("week_start"))
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("channel_name").alias("channels"),
        )
    )
    trailing_window = (
        Window.partitionBy("product_name")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * weeks, -1)
    )
    baseline = F.coalesce(F.sum("posts").over(trailing_window), F.lit(0)) / weeks
    return weekly_counts.withColumn("baseline_posts", baseline).filter(
        F.col("posts") >= F.greatest(F.lit(min_posts), factor * F.col("baseline_posts"))
    )


def sold_out_products(
    posts: DataFrame, terms: DataFrame, sold_out_term: str = "sold out"
) -> DataFrame:
    """Estimate demand per product from how many adverts are marked sold out, and how quickly.

    Sellers edit an advert to add ``sold_out_term``, so the payload's ``edit_date`` is used as the
    sell-out time.
    """
    is_sold_out = matches_term(F.lower("message_text"), sold_out_term)
    hours = (
        micros_between("message_date", parse_timestamp(F.col("edit_date")))
        / MICROS_PER_HOUR
    )
    flagged_posts = with_columns_no_pushdown(
        posts, is_sold_out=is_sold_out, hours=F.when(is_sold_out & (hours >= 0), hours)
    )
    return (
        product_mentions(flagged_posts, terms, "is_sold_out", "hours")
        .groupBy("product_name")
        .agg(
            F.count("*").alias("posts"),
            F.count_if("is_sold_out").alias("sold_out_posts"),
            (F.count_if("is_sold_out") / F.count("*")).alias("sold_out_share"),
            F.avg("hours").alias("avg_hours_to_sell"),
        )
    )


def misspelled_products(
    posts: DataFrame, terms: DataFrame, min_length: int = 5
) -> DataFrame:
    """Return words that are not in ``terms`` but are at Levenshtein distance 1 from a term.

    Such a pair matches after deleting at most one character from each, so these deletion variants
    are used as the join key to avoid a cross join between words and terms.
    """

    def explode_deletion_variants(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        variants = F.transform(
            positions, lambda position: F.overlay(text, F.lit(""), position, 1)
        )
        return F.explode(F.array_distinct(variants))

    max_term_length = terms.select(F.max(F.length("term"))).scalar()
    vocabulary = (
        explode_distinct_words(posts.select("channel_name", "message_text"))
        .filter(F.length("word").between(min_length, max_term_length + 1))
        .groupBy("word")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("channel_name").alias("channels"),
        )
    )
    fuzzy_matches = (
        vocabulary.withColumn("variant", explode_deletion_variants(F.col("word")))
        .join(
            terms.withColumn("variant", explode_deletion_variants(F.col("term"))),
            "variant",
        )
        .filter(F.levenshtein("word", "term") == 1)
        .select("word", "term", "product_name", "posts", "channels")
        .distinct()
    )
    return fuzzy_matches.join(
        terms.select(F.col("term").alias("word")), "word", "left_anti"
    )


def product_bundles(
    posts: DataFrame, terms: DataFrame, min_posts: int = 5, support_divisor: int = 500
) -> DataFrame:
    """Return frequently co-occurring product pairs and triples, with their lift.

    An itemset must appear in at least ``min_posts`` posts and in at least ``1 / support_divisor``
    of the posts that mention any product. Candidate triples are pruned to products that each form
    a frequent pair with the first, which keeps long price lists cheap without excluding them.
    """
    baskets = materialize(
        match_product_terms(posts.select(*POST_KEY, "message_text"), terms)
        .groupBy(*POST_KEY)
        .agg(F.sort_array(F.collect_set("product_name")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )
    n_posts = baskets.agg(F.sum("weight")).first()[0] or 0
    is_frequent = F.col("weight") >= max(
        min_posts, math.ceil(n_posts / support_divisor)
    )
    is_pair = F.col("item_a") < F.col("item_b")

    frequent_itemsets = materialize(
        count_pairs(baskets.withColumn("scope", F.lit(""))).filter(is_frequent)
    )
    pairs = (
        frequent_itemsets.filter(is_pair)
        .drop("scope")
        .toDF("product_a", "product_b", "posts")
    )
    paired_products = pairs.groupBy(F.col("product_a").alias("scope")).agg(
        F.collect_list("product_b").alias("partners")
    )
    exploded_baskets = baskets.filter(F.size("items") >= 3).withColumn(
        "scope", F.explode("items")
    )
    pruned_baskets = lookup_reference_table(
        exploded_baskets, paired_products, ["scope"], "inner"
    ).withColumn("items", F.array_intersect("items", "partners"))
    triples = count_pairs(pruned_baskets.filter(F.size("items") >= 2)).filter(
        is_pair & is_frequent
    )

    product_columns = ["product_a", "product_b", "product_c"]
    bundles = union_batches(pairs, triples.toDF(*product_columns, "posts"))
    item_support = frequent_itemsets.filter(~is_pair).select(
        "item_a", F.col("weight") / n_posts
    )
    for column in product_columns:
        bundles = bundles.join(
            item_support.toDF(column, f"{column}_share"), column, "left"
        )
    expected_support = math.prod(
        F.coalesce(f"{column}_share", F.lit(1.0)) for column in product_columns
    )
    return bundles.select(
        *product_columns,
        "posts",
        (F.col("posts") / n_posts / expected_support).alias("lift"),
    )
