"""Reports on advertised products and their prices."""

from pyspark.sql import DataFrame, SparkSession

from channelhouse.analytics import prices, products
from channelhouse.queries.workspace import load_posts
from channelhouse.sources.datasets import load_table


def _load_product_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "product_terms")


def _load_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.product_offers(
        load_posts(spark, data_dir), _load_product_terms(spark, data_dir)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by the number of posts mentioning them, with channel coverage and views."""
    return products.top_products(
        load_posts(spark, data_dir, "views"), _load_product_terms(spark, data_dir)
    )


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a product's mentions spike relative to the preceding month."""
    return products.trending_products(
        load_posts(spark, data_dir), _load_product_terms(spark, data_dir)
    )


def sold_out_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how quickly each product's adverts are marked as sold out."""
    posts = load_posts(spark, data_dir, "edit_date")
    return products.sold_out_products(posts, _load_product_terms(spark, data_dir))


def misspelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled product names that searches and the term list do not match."""
    return products.misspelled_products(
        load_posts(spark, data_dir), _load_product_terms(spark, data_dir)
    )


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of products that are frequently advertised together."""
    return products.product_bundles(
        load_posts(spark, data_dir), _load_product_terms(spark, data_dir)
    )


def product_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly price range and median for each product."""
    return prices.product_price_index(_load_product_offers(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes in advertised price for each channel and product."""
    return prices.price_changes(_load_product_offers(spark, data_dir))


def cheapest_sellers(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the cheapest sellers of each product, based on each channel's latest price."""
    return prices.cheapest_sellers(_load_product_offers(spark, data_dir), limit)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that deviate so far from the product's median price that a typo is likely."""
    return prices.price_outliers(_load_product_offers(spark, data_dir))
