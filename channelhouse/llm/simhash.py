"""SimHash fingerprints and pigeonhole bucketing for Hamming distance search."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
_HALF = BITS // 2


def simhash(
    features: DataFrame, keys: Sequence[str], lane_bits: int = _HALF
) -> DataFrame:
    """Group by ``keys`` and compute ``fingerprint`` as the bitwise majority of ``feature``.

    Each sum packs several bit counters into lanes of ``lane_bits`` (16 or 32). Narrower lanes need
    fewer sums, but a key may have at most ``max_feature_count(lane_bits)`` features. A key's
    features should come from one input row so that they are aggregated before the shuffle.
    """
    lane_mask = sum(1 << bit for bit in range(0, BITS, lane_bits))
    max_count = max_feature_count(lane_bits)
    shifts = range(lane_bits)
    # Adding this bias to a count carries into the ``max_count`` bit exactly when it is a majority.
    bias = F.expr(f"({max_count - 1} - count(1) div 2) * {lane_mask} AS head_start")
    sums = (F.expr(f"sum((feature >> {n}) & {lane_mask}) AS votes_{n}") for n in shifts)
    flags = (
        f"((((votes_{n} + head_start) >> {lane_bits - 2}) & {lane_mask}) << {n})"
        for n in shifts
    )
    votes = features.groupBy(*keys).agg(bias, *sums)
    return votes.select(*keys, F.expr(" | ".join(flags)).alias("fingerprint"))


def max_feature_count(lane_bits: int) -> int:
    return 1 << lane_bits - 2


def hamming_distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def pigeonhole_masks(
    max_distance: int, n_fingerprints: int, bucket_size: int
) -> list[int]:
    """Return masks such that any two fingerprints within ``max_distance`` bits match under one.

    If the bits are split into ``max_distance + k`` blocks, at least k blocks match exactly. Uses
    the smallest k that leaves about ``bucket_size`` unrelated fingerprints per bucket, so the work
    scales almost linearly with corpus size (Manku et al., 2007).
    """
    if not 0 <= max_distance < _HALF:
        raise ValueError(f"the distance must be from 0 to {_HALF - 1} bits")
    n_matching = 1
    while n_fingerprints > bucket_size * 2 ** (
        BITS * n_matching / (max_distance + n_matching)
    ):
        n_matching += 1
    n_blocks = max_distance + n_matching
    blocks = [
        sum(1 << bit for bit in range(start, BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = (sum(subset) for subset in combinations(blocks, n_matching))
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]


def explode_buckets(df: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Emit each row once per mask, hashing the masked ``fingerprint`` into a ``bucket``."""
    mask = F.explode(F.lit(list(masks)).cast("array<bigint>"))
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return df.withColumn("mask", mask).withColumn("bucket", bucket).drop("mask")
