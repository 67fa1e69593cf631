"""Calibrate person detection confidence to the probability that an image is promotional."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.analytics.photos import labeled_person_scores
from channelhouse.models.staging import filter_not_null
from channelhouse.scratch import materialize


def calibrate_person_confidence(detections: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labeled image counts and an isotonic regression probability per confidence score.

    The model is fitted on one weighted point per score. Scores are stored to four decimal places,
    so there are at most 10,001 points regardless of the number of images.
    """
    scores = materialize(
        filter_not_null(labeled_person_scores(detections, labels), "confidence_score")
        .groupBy("confidence_score")
        .agg(
            F.count("*").alias("images"),
            F.count_if("is_promotional").alias("promotional_images"),
        )
    )
    points = scores.withColumn("rate", F.col("promotional_images") / F.col("images"))
    if scores.isEmpty():
        return points.withColumnRenamed("rate", "probability")
    isotonic = IsotonicRegression(
        featuresCol="confidence_score",
        labelCol="rate",
        weightCol="images",
        predictionCol="probability",
    )
    return isotonic.fit(points).transform(points).drop("rate")
