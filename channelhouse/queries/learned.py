"""Machine learning queries on the input tables: prediction, forecasting and clustering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from channelhouse.learning import (
    calibration,
    channel_types,
    forecasts,
    image_categories,
    product_mix,
    topics,
    views,
)
from channelhouse.queries.workspace import load_posts
from channelhouse.sources.datasets import load_table


def _load_product_mixes(spark: SparkSession, data_dir: str) -> product_mix.ProductMixes:
    terms = load_table(spark, data_dir, "product_terms")
    return product_mix.product_mixes(load_posts(spark, data_dir), terms)


def similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's five closest competitors by product mix similarity."""
    return product_mix.similar_channels(_load_product_mixes(spark, data_dir))


def segment_channels(
    spark: SparkSession, data_dir: str, segments: int = 12
) -> DataFrame:
    """Cluster channels into market segments by their advertised product mix."""
    return product_mix.segment_channels(_load_product_mixes(spark, data_dir), segments)


def predict_channel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each channel's type with a model trained on the other channels' texts and types."""
    tracked = load_table(spark, data_dir, "tracked_channels")
    return channel_types.predict_channel_type(load_posts(spark, data_dir), tracked)


def predict_post_views(
    spark: SparkSession, data_dir: str, train_before: datetime
) -> DataFrame:
    """Train on posts before ``train_before``; return predicted and actual views for later ones."""
    return views.predict_post_views(load_posts(spark, data_dir, "views"), train_before)


def forecast_channel_posts(
    spark: SparkSession, data_dir: str, start: datetime
) -> DataFrame:
    """Return forecast and actual daily post counts per channel over a two-week horizon."""
    return forecasts.forecast_channel_posts(load_posts(spark, data_dir), start.date())


def message_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from posts and return their share per channel and month."""
    return topics.message_topics(load_posts(spark, data_dir))


def learn_image_category(
    spark: SparkSession, data_dir: str, train_before: datetime
) -> DataFrame:
    """Predict each stored image's category with a model trained on earlier hand-labeled images."""
    files = load_table(spark, data_dir, "image_files")
    labels = load_table(spark, data_dir, "image_labels")
    return image_categories.learn_image_category(files, labels, train_before)


def calibrate_person_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a photo is promotional from its person detection confidence."""
    detections = load_table(spark, data_dir, "image_detections")
    labels = load_table(spark, data_dir, "image_labels")
    return calibration.calibrate_person_confidence(detections, labels)
