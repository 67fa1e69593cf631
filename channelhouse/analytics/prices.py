"""Price analytics for adverts. All reports are built on ``product_offers``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.analytics.products import match_product_terms
from channelhouse.functions.text import price
from channelhouse.functions.times import utc_month
from channelhouse.models.staging import filter_not_null
from channelhouse.operators.frames import with_columns_no_pushdown
from channelhouse.operators.ranking import first_per_group, top_per_group
from channelhouse.operators.sequences import (
    OrderedGroups,
    apply_by_group_size,
    exact_medians,
)
from channelhouse.operators.skew import lookup_reference_table
from channelhouse.schemas import POST_KEY
from channelhouse.scratch import materialize

_SELLER_PRODUCT_KEY = ["channel_name", "product_name"]


def product_offers(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per line of a dated post that contains a price and exactly one product."""
    lines = filter_not_null(posts, "message_date").select(
        *POST_KEY,
        "message_date",
        F.posexplode(F.split("message_text", "\n")).alias("line_number", "line"),
    )
    priced_lines = filter_not_null(
        with_columns_no_pushdown(lines, price=price("line")), "price"
    )
    return (
        match_product_terms(priced_lines, terms, text="line")
        .groupBy(*POST_KEY, "line_number", "message_date", "price")
        .agg(
            F.min("product_name").alias("product_name"),
            F.max("product_name").alias("last_name"),
        )
        .filter(F.col("product_name") == F.col("last_name"))
        .drop("last_name")
    )


def product_price_index(offers: DataFrame) -> DataFrame:
    """Return monthly offer and seller counts and exact min, median and max prices per product."""
    group_keys = ["product_name", "month_start"]
    with_month = offers.withColumn("month_start", utc_month("message_date"))
    monthly_offers = materialize(
        with_month.select(*group_keys, "channel_name", "price")
    )
    price_ranges = monthly_offers.groupBy(*group_keys).agg(
        F.count_distinct("channel_name").alias("channels"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return price_ranges.join(
        exact_medians(monthly_offers, group_keys, "price"), group_keys
    ).select(
        *group_keys,
        F.col("n_values").alias("offers"),
        "channels",
        "min_price",
        F.col("median").alias("median_price"),
        "max_price",
    )


def price_changes(offers: DataFrame) -> DataFrame:
    """Return posts whose lowest price for a product differs from the channel's previous price."""
    order_by = ["message_date", "message_id"]
    post_prices = materialize(
        offers.groupBy(*_SELLER_PRODUCT_KEY, *order_by).agg(
            F.min("price").alias("price")
        )
    )
    return apply_by_group_size(
        post_prices, _SELLER_PRODUCT_KEY, order_by, _compute_price_changes
    )


def _compute_price_changes(asked: DataFrame, histories: OrderedGroups) -> DataFrame:
    changes = histories.with_neighbors(
        asked,
        behind={"previous_price": F.lag("price").over},
        where=F.col("price") != F.col("previous_price"),
    )
    return changes.select(
        *_SELLER_PRODUCT_KEY,
        "message_id",
        "message_date",
        "previous_price",
        "price",
        F.try_divide("price", "previous_price").alias("price_ratio"),
    )


def cheapest_sellers(offers: DataFrame, limit: int = 3) -> DataFrame:
    """Return each product's cheapest channels by latest price, with the median of all sellers."""
    latest_first = [F.desc("message_date"), F.desc("message_id"), "price"]
    latest_offers = first_per_group(offers, _SELLER_PRODUCT_KEY, latest_first)
    current_prices = materialize(
        latest_offers.select(*_SELLER_PRODUCT_KEY, "message_id", "price")
    )
    cheapest = top_per_group(
        current_prices, ["product_name"], ["price", "channel_name"], limit
    )
    return cheapest.join(
        exact_medians(current_prices, ["product_name"], "price"), "product_name"
    ).select(
        "product_name",
        "place",
        "channel_name",
        "message_id",
        "price",
        F.col("n_values").alias("sellers"),
        F.col("median").alias("market_price"),
    )


def price_outliers(
    offers: DataFrame, factor: float = 5, min_offers: int = 5
) -> DataFrame:
    """Return offers at least ``factor`` times above or below their product's median price.

    Most are typos with a missing or extra zero, which would distort the cheapest-seller ranking.
    """
    offers = materialize(offers)
    medians = exact_medians(offers, ["product_name"], "price")
    medians = materialize(medians.filter(F.col("n_values") >= min_offers))
    offer_price = F.col("price")
    median = F.col("median")
    return (
        lookup_reference_table(offers, medians, ["product_name"], "inner")
        .filter(
            (median > 0)
            & ((offer_price >= factor * median) | (factor * offer_price <= median))
        )
        .select(
            *POST_KEY,
            (F.col("line_number") + 1).alias("line_number"),
            "product_name",
            "price",
            median.alias("median_price"),
            (offer_price / median).alias("price_ratio"),
        )
    )
