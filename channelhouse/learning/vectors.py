"""MLlib helpers shared by the models."""

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column, using a JSON round trip to stay within the JVM."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()])
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT())).vector


def fit_kmeans(
    points: DataFrame, k: int, seeds: Iterable[int], **kwargs
) -> KMeansModel:
    """Fit k-means on ``features`` once per seed and return the model with the lowest cost."""
    # Spark's block solver fails if there are fewer than k distinct points.
    models = [
        KMeans(k=k, seed=seed, solver="row", **kwargs).fit(points) for seed in seeds
    ]
    return min(models, key=lambda model: model.summary.trainingCost)
