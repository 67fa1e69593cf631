"""Compare and cluster channels by the mix of products they advertise."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.analytics.products import product_mentions
from channelhouse.learning.vectors import fit_kmeans, sparse_vector
from channelhouse.operators.neighbors import nearest_neighbors
from channelhouse.operators.skew import lookup_reference_table
from channelhouse.scratch import materialize


class ProductMixes(NamedTuple):
    """Sparse unit vectors (``indices``, ``weights``) of posts per product, by channel ``id``."""

    vectors: DataFrame
    n_products: int


def product_mixes(posts: DataFrame, terms: DataFrame) -> ProductMixes:
    """Build a product mix vector for each channel that mentions a product.

    The vector size is bounded by the number of products in ``terms``.
    """
    indexed_terms = materialize(
        terms.withColumn(
            "product_name", F.dense_rank().over(Window.orderBy("product_name")) - 1
        )
    )
    counts = (
        product_mentions(posts, indexed_terms)
        .groupBy("channel_name", "product_name")
        .count()
    )
    weight = F.col("count").cast("double")
    entry = F.struct(F.col("product_name").alias("index"), weight.alias("weight"))
    vectors = counts.groupBy(F.col("channel_name").alias("id")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.sqrt(F.sum(weight * weight)).alias("length"),
    )
    unit_vectors = vectors.select(
        "id",
        F.col("entries.index").alias("indices"),
        F.transform("entries", lambda x: x.weight / F.col("length")).alias("weights"),
    )
    max_index = indexed_terms.agg(F.max("product_name")).first()[0] or 0
    return ProductMixes(materialize(unit_vectors), max_index + 1)


def similar_channels(mixes: ProductMixes, k: int = 5) -> DataFrame:
    """Return each channel's ``k`` approximate nearest neighbors by cosine similarity."""
    return nearest_neighbors(mixes.vectors, k).select(
        F.col("id").alias("channel_name"),
        F.col("neighbor").alias("similar_channel"),
        "place",
        "similarity",
    )


def segment_channels(
    mixes: ProductMixes, n_segments: int = 12, n_init: int = 4
) -> DataFrame:
    """Cluster channels with k-means and return each channel's distance to its segment centroid.

    Keeps the best of ``n_init`` runs, since a single run often merges two clusters and splits
    another.
    """
    features = sparse_vector(mixes.n_products, F.col("indices"), F.col("weights"))
    points = materialize(mixes.vectors.withColumn("features", features))
    if n_segments == 1 or points.isEmpty():
        assigned = points.withColumn("segment", F.lit(0))
    else:
        model = fit_kmeans(
            points, n_segments, range(n_init), maxIter=30, predictionCol="segment"
        )
        assigned = model.transform(points)
    return _compute_centroid_distances(
        materialize(assigned.select("id", "segment", "indices", "weights"))
    )


def _compute_centroid_distances(assigned: DataFrame) -> DataFrame:
    """Compute distances to the exact segment centroids, which k-means only approximates.

    For a unit vector v and a centroid m, the squared distance is 1 - 2 v.m + m.m.
    """
    entries = assigned.select(
        "id", "segment", F.inline(F.arrays_zip("indices", "weights"))
    )
    sums = entries.groupBy("segment", "indices").agg(F.sum("weights").alias("sum"))
    mean = F.col("mean")
    centroids = materialize(
        sums.join(assigned.groupBy("segment").count(), "segment")
        .select("segment", "indices", (F.col("sum") / F.col("count")).alias("mean"))
        .withColumn(
            "mean_square", F.sum(mean * mean).over(Window.partitionBy("segment"))
        )
    )
    squared_distance = 1 - 2 * F.sum(F.col("weights") * mean) + F.max("mean_square")
    return (
        lookup_reference_table(entries, centroids, ["segment", "indices"])
        .groupBy(F.col("id").alias("channel_name"))
        .agg(
            F.count("*").alias("products"),
            F.max("segment").alias("segment"),
            F.sqrt(F.greatest(F.round(squared_distance, 14), F.lit(0.0))).alias(
                "distance"
            ),
        )
    )
