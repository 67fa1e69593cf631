"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]

_NUM_SALTS = 1_024


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Each map task limits every group to ``limit`` rows before the shuffle (``WindowGroupLimit`` in
    the plan), so no task receives an entire hot group. Spark applies this optimization only up to
    a threshold; above it, groups are salted and limited per salt first.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        df = _rank_and_limit(_with_salt(df), [*keys, "_lane"], order_by, limit).drop(
            "_lane"
        )
    return _rank_and_limit(df, keys, order_by, limit)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group, deduplicating on the map side before the shuffle."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def top_with_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, amount_col: str
) -> DataFrame:
    """Return ``top_per_group`` with ``group_total``, the whole group's sum of ``amount_col``.

    The input is scanned once: each salted subgroup contributes its top rows and its subtotal.
    """
    salted_keys = [*keys, "_lane"]
    subtotal = F.sum(amount_col).over(Window.partitionBy(*salted_keys))
    salted = _with_salt(df).withColumn("_subtotal", subtotal)
    total = F.sum(F.when(F.col("place") == 1, F.col("_subtotal"))).over(
        Window.partitionBy(*keys)
    )
    candidates = _rank_and_limit(salted, salted_keys, order_by, limit).withColumn(
        "group_total", total
    )
    return _rank_and_limit(candidates, keys, order_by, limit).drop("_lane", "_subtotal")


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", F.spark_partition_id() % _NUM_SALTS)


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)
