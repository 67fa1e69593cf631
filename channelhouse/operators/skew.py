"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.session import parallelism

# Minimum row count for a key to be considered hot.
HOT_KEY_SETTING = "spark.channelhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
# The sample is sized to contain about this many rows of a key at the hot key threshold.
_MIN_HOT_KEY_SAMPLE_ROWS = 100
# Only the most frequent keys get special handling; any other key has under 1/512 of the rows.
MAX_HOT_KEYS = 512
MAX_SALTS = 2_048
MAX_LIST_BYTES = 8 * 1024 * 1024


def hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample ``rows`` and return the hashes of keys with too many rows for one task.

    The hashes only affect how work is distributed, never query results.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _MIN_HOT_KEY_SAMPLE_ROWS / threshold)
    hot_keys = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row.key_hash for row in hot_keys]


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Check that the estimated size is within ``max_bytes`` (default: auto-broadcast threshold)."""
    plan = table._jdf.queryExecution().optimizedPlan()
    limit = plan.conf().autoBroadcastJoinThreshold() if max_bytes is None else max_bytes
    return int(str(plan.stats().sizeInBytes())) <= limit


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a stored table of at most ``MAX_LIST_BYTES``; leave larger ones to be shuffled."""
    return F.broadcast(table) if fits_broadcast(table, MAX_LIST_BYTES) else table


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``table`` that has few rows per key.

    Rows with a hot key are salted, and the table's rows for that key are replicated for every salt.
    Adaptive query execution alone is not enough, as it does not split a skewed join whose other
    side is an aggregate on the same key.

    ``how`` is left, inner, left_semi or left_anti. Pass ``sample_from`` to detect hot keys on a
    DataFrame that has the same keys as ``rows`` and is cheaper to compute.
    """
    return make_salted_joiner(rows, keys, how, sample_from)(table)


def make_salted_joiner(
    rows: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``salted_join`` function for ``rows``, detecting hot keys only once."""
    hot_hashes = hot_key_hashes(rows if sample_from is None else sample_from, keys)

    def join(table: DataFrame) -> DataFrame:
        salted, replicated, salt_cols = _salt_hot_keys(
            rows, table, keys, dict.fromkeys(hot_hashes, _num_salts(rows))
        )
        return salted.join(replicated, [*keys, *salt_cols], how).drop(*salt_cols)

    return join


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join with ``salted_join``, unless ``rows`` is streaming or Spark will broadcast ``table``."""
    if rows.isStreaming or fits_broadcast(table):
        return rows.join(table, list(keys), how)
    return salted_join(rows, table, keys, how, sample_from)


def lookup_reference_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a stored reference table that does not grow with the data, such as the product list.

    The table is broadcast regardless of the session's threshold if it is within
    ``MAX_LIST_BYTES``. Otherwise this falls back to ``lookup``.
    """
    if fits_broadcast(table, MAX_LIST_BYTES):
        return rows.join(F.broadcast(table), list(keys), how)
    return lookup(rows, table, keys, how)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables whose join keys may be skewed on either or both sides.

    A key that is hot on both sides is salted in two dimensions, one per side.
    """
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(keys))
    hot_left, hot_right = (set(hot_key_hashes(side, keys)) for side in (left, right))
    n_salts = _num_salts(left)
    grid_salts = dict.fromkeys(hot_left & hot_right, math.isqrt(n_salts))
    left, right, left_salt = _salt_hot_keys(
        left, right, keys, dict.fromkeys(hot_left, n_salts) | grid_salts, "_row"
    )
    right, left, right_salt = _salt_hot_keys(
        right, left, keys, dict.fromkeys(hot_right, n_salts) | grid_salts
    )
    return left.join(right, [*keys, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def _num_salts(rows: DataFrame) -> int:
    return min(parallelism(rows.sparkSession), MAX_SALTS)


def _salt_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    n_salts_by_hash: Mapping[int, int],
    salt_col: str = "_lane",
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in ``rows`` and replicate the matching rows of ``other`` for each salt.

    Returns both DataFrames and the extra join columns, which are empty if no key is hot.
    """
    if not n_salts_by_hash:
        return rows, other, []
    key_hash = F.xxhash64(*[F.col(key).cast(rows.schema[key].dataType) for key in keys])
    n_salts = F.lit(1)
    for count in set(n_salts_by_hash.values()):
        hashes = [hot_hash for hot_hash, n in n_salts_by_hash.items() if n == count]
        n_salts = F.when(key_hash.isin(hashes), count).otherwise(n_salts)
    # Salt by partition id because, unlike a random number, it is stable across task retries.
    salted = rows.withColumn(salt_col, F.spark_partition_id() % n_salts)
    return (
        salted,
        other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        [salt_col],
    )
