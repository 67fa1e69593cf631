"""Selective joins between a corpus and an index that matches few of its windows or rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.operators import skew
from channelhouse.scratch import materialize

# Maximum Bloom filter size in 64-bit words. The false positive rate is 0.3% at ten million keys.
_FILTER_WORDS = 2**22
# Smaller filter for cases where a false positive rate of a few percent is acceptable.
_SMALL_FILTER_WORDS = 2**20


def join_index(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Inner join on the 64-bit hash ``key`` without shuffling all windows.

    A small materialized index is broadcast. For a larger one, a fixed-size Bloom filter is
    broadcast instead to prefilter the windows before a salted join.
    """
    if skew.fits_broadcast(index, skew.MAX_LIST_BYTES):
        return windows.join(F.broadcast(index), "key")
    candidates = bloom_prefilter(windows, index, ["key"], _FILTER_WORDS)
    return skew.lookup(materialize(candidates), index, ["key"], "inner")


def bloom_prefilter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    filter_words: int = _SMALL_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose keys are in ``lookup_df``, plus false positives, without shuffling ``df``."""
    return (
        _probe_bloom_filter(df, lookup_df, keys, filter_words)
        .filter("_passes")
        .select(df.columns)
    )


def bloom_anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join on ``keys``, shuffling only the rows that pass ``bloom_prefilter``."""
    definite_misses = _probe_bloom_filter(
        df, lookup_df, keys, _SMALL_FILTER_WORDS
    ).filter("NOT _passes")
    false_positives = bloom_prefilter(df, lookup_df, keys).join(
        lookup_df, list(keys), "left_anti"
    )
    return definite_misses.select(df.columns).unionByName(false_positives)


def _probe_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], filter_words: int
) -> DataFrame:
    """Add a ``_passes`` column by probing a Bloom filter built from the keys of ``lookup_df``.

    The key columns must have the same types in both DataFrames.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({key_hash}, {filter_words}) AS _word")
    bitmask = F.expr(
        " | ".join(
            f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (40, 48, 56)
        )
    )
    bloom_filter = lookup_df.groupBy(word_index).agg(
        F.bit_or(bitmask).alias("_set_bits")
    )
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    return probed.withColumn(
        "_passes", bitmask.bitwiseAND(F.col("_set_bits")).eqNullSafe(bitmask)
    )
