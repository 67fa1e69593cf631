"""Train an image category classifier on human annotations, without an object detector."""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.analytics.photos import unanimous_labels
from channelhouse.functions.times import instant
from channelhouse.imaging.pictures import (
    TILE_PIXELS,
    decode_pgm,
    pgm_size,
    extract_tiles,
)
from channelhouse.learning.vectors import fit_kmeans
from channelhouse.operators.frames import collect_at_most
from channelhouse.scratch import materialize
from channelhouse.sources.image_store import filter_image_files

MAX_CATEGORIES = 100
# Tiles with a pixel standard deviation below this threshold are treated as background.
_MIN_CONTRAST = 12.0


def learn_image_category(
    files: DataFrame,
    annotations: DataFrame,
    train_before: datetime,
    k: int = 48,
    seed: int = 0,
) -> DataFrame:
    """Train on labeled images stored before ``train_before`` and classify all readable images.

    Uses a bag-of-visual-words model. K-means builds a codebook of ``k`` visual words from the
    training tiles, each image is featurized by its maximum tile similarity to each visual word,
    and a random forest predicts the category from those features.
    """
    readable = filter_image_files(files).where(pgm_size(F.col("content")).isNotNull())
    labels = materialize(
        unanimous_labels(annotations).withColumnRenamed("label", "known_category")
    )
    is_before_cutoff = F.col("modified_at") < instant(train_before)
    training = readable.where(is_before_cutoff).join(labels, "image_path", "left_semi")
    codebook = _fit_codebook(training, k, seed)

    @F.pandas_udf("array<double>")
    def featurize(contents: pd.Series) -> pd.Series:
        return contents.map(lambda content: _extract_features(content, codebook))

    featurized = materialize(
        readable.select(
            "image_path", "modified_at", featurize("content").alias("features")
        )
        .join(labels, "image_path", "left")
        .withColumn(
            "in_training", F.col("known_category").isNotNull() & is_before_cutoff
        )
    )
    return _train_and_classify(featurized, seed).select(
        "image_path", "known_category", "in_training", "predicted_category"
    )


def _extract_normalized_tiles(content: bytes) -> np.ndarray:
    """Return foreground tiles as zero-mean unit vectors, normalizing brightness and contrast."""
    tiles = extract_tiles(decode_pgm(content)).astype(float)
    centered = tiles - tiles.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(centered, axis=1)
    is_foreground = norms >= _MIN_CONTRAST * np.sqrt(TILE_PIXELS)
    return centered[is_foreground] / norms[is_foreground, None]


def _fit_codebook(training: DataFrame, k: int, seed: int) -> np.ndarray:
    def extract_batch_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch_tiles = [
                tile
                for content in batch["content"]
                for tile in _extract_normalized_tiles(content)
            ]
            yield pd.DataFrame({"shape": pd.Series(batch_tiles, dtype=object)})

    tiles = materialize(
        training.select("content").mapInPandas(
            extract_batch_tiles, "shape array<double>"
        )
    )
    if tiles.isEmpty():
        return np.zeros((1, TILE_PIXELS))
    points = tiles.select(array_to_vector("shape").alias("features"))
    return np.array(fit_kmeans(points, k, [seed], maxIter=5).clusterCenters())


def _extract_features(content: bytes, codebook: np.ndarray) -> np.ndarray:
    """Return the max similarity per visual word, the overall max and the foreground tile count."""
    tiles = _extract_normalized_tiles(content)
    similarities = (tiles @ codebook.T).max(axis=0, initial=0).round(4)
    return np.append(similarities, [similarities.max(), len(tiles)])


def _train_and_classify(featurized: DataFrame, seed: int) -> DataFrame:
    classes = featurized.where("in_training").select("known_category").distinct()
    names = sorted(
        row[0] for row in collect_at_most(classes, MAX_CATEGORIES, "image categories")
    )
    if len(names) < 2:
        constant_prediction = F.lit(names[0] if names else None).cast("string")
        return featurized.withColumn("predicted_category", constant_prediction)
    examples = featurized.withColumn("features", array_to_vector("features"))
    label = F.array_position(F.lit(names), F.col("known_category")) - 1
    forest = RandomForestClassifier(
        numTrees=20,
        maxDepth=4,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    model = forest.fit(examples.where("in_training").withColumn("label", label))
    predicted = F.lit(names)[F.col("prediction").cast("int")]
    return model.transform(examples).withColumn("predicted_category", predicted)
