"""Blocking keys for lines within a small edit distance. No Python runs on the executors.

Very short lines use their deletion neighborhood (every variant within the allowed deletions), which
has no false negatives. Longer lines use bottom-k MinHash over character n-grams: each n-gram is
hashed once per seed, the smallest hashes form the sample, and consecutive entries form LSH bands.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.texts import let
from channelhouse.operators.frames import with_columns_no_pushdown


class _LengthTier(NamedTuple):
    """MinHash parameters for pairs whose longer line has at most ``longest`` characters."""

    longest: int
    gram: int
    band_rows: int
    n_bands: int
    n_seeds: int


MAX_SHORT_LINE_LENGTH = 14
_LENGTH_TIERS = (_LengthTier(59, 4, 4, 16, 6), _LengthTier(2**31 - 1, 8, 3, 48, 1))
# The low bits of a sample entry encode the relative position of the n-gram's first occurrence.
_POSITION_BITS = 8
SKETCH_COLUMNS = [f"sketch_{n}" for n in range(8)]
_SKETCH_BITS = 64 * len(SKETCH_COLUMNS)
# Pairs sharing a smaller fraction of their n-grams usually collide only on a frequent word.
_MIN_SHARED_GRAMS = 1 / 3


def allowed_edits(length: Column, edit_ratio: float) -> Column:
    return F.floor(length * edit_ratio + 1e-9).cast("int")


def deletion_keys(lines: DataFrame, edit_ratio: float) -> DataFrame:
    """Explode each very short ``line`` into one row per ``bucket``, keeping the other columns."""

    def single_deletions(text: Column) -> Column:
        # The position past the end yields the unchanged text.
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))

    variants = F.aggregate(
        F.array_repeat(F.lit(0), allowed_edits(F.col("length"), edit_ratio)),
        F.array("line"),
        lambda acc, _: F.array_distinct(F.flatten(F.transform(acc, single_deletions))),
    )
    buckets = F.explode(F.transform(variants, lambda text: F.xxhash64(text)))
    return (
        lines.filter(F.col("length") <= MAX_SHORT_LINE_LENGTH)
        .withColumn("bucket", buckets)
        .drop("line")
    )


def sample_ngrams(lines: DataFrame, edit_ratio: float) -> DataFrame:
    """Replace each ``line`` with one bottom-k ``sample`` per ``seed``, plus its tier parameters."""
    padding = F.repeat(F.lit(" "), F.col("gram") - 1)
    # Fixed-width code units allow slicing an n-gram without scanning the preceding text.
    encoded = F.encode(F.concat(padding, "line", padding), "UTF-16BE")
    sample_size = F.col("n_bands") + F.col("band_rows") - 1

    def hash_ngrams(code_units: Column) -> Column:
        def hash_ngram(pos: Column) -> Column:
            return F.shiftleft(
                F.xxhash64("seed", F.substring(code_units, pos, F.col("width"))), 32
            )

        return F.transform(F.sequence(F.lit(1), "last", F.lit(2)), hash_ngram)

    # Only repetitive lines need deduplicating beyond the first few sorted hashes.
    distinct_prefix = F.array_distinct(F.slice("ordered", 1, sample_size + 6))
    prefix_suffices = (F.size("few") >= sample_size) | (
        F.size("ordered") <= sample_size + 6
    )
    min_hashes = F.when(prefix_suffices, F.col("few")).otherwise(
        F.array_distinct("ordered")
    )
    # Higher-order functions are slow, so unroll the position lookup for just the sampled hashes.
    packed_entries = (
        f"shiftleft(int(shiftright(get(kept, {n}), 32)), {_POSITION_BITS}) + int("
        f"shiftleft(2 * array_position(hashes, get(kept, {n})) - 1, {_POSITION_BITS}) div (last + 1))"
        for n in range(max(tier.n_bands + tier.band_rows - 1 for tier in _LENGTH_TIERS))
    )
    sample = F.expr(
        f"slice(array({', '.join(packed_entries)}), 1, size(kept)) AS sample"
    )
    seeded = lines.select("*", F.inline(_seeds(F.col("length"), edit_ratio)))
    return (
        with_columns_no_pushdown(seeded, units=encoded, width=2 * F.col("gram"))
        .withColumn("last", F.length("units") - F.col("width") + 1)
        .withColumn("hashes", let(F.col("units"), hash_ngrams))
        .withColumn("ordered", F.sort_array("hashes"))
        .withColumn("few", distinct_prefix)
        .withColumn("kept", F.slice(min_hashes, 1, sample_size))
        .select(*lines.drop("line").columns, "seed", "gram", "band_rows", sample)
    )


def band_keys(samples: DataFrame) -> DataFrame:
    """Return one row per band with its ``bucket``, ``first_hash`` and approximate offset ``at``."""
    n_bands = F.size("sample") - F.col("band_rows") + 1
    bands = samples.withColumn("band", F.explode(F.sequence(F.lit(0), n_bands - 1)))
    entries = [
        F.when(F.col("band_rows") > n, F.get("sample", F.col("band") + n))
        for n in range(max(tier.band_rows for tier in _LENGTH_TIERS))
    ]
    hashes = [F.shiftright(entry, _POSITION_BITS) for entry in entries]
    n_grams = F.col("length").cast("long") + F.col("gram") - 1
    offset = F.shiftright(
        entries[0].bitwiseAND(2**_POSITION_BITS - 1) * n_grams, _POSITION_BITS
    )
    band_columns = {
        "bucket": F.xxhash64("seed", *hashes),
        "first_hash": hashes[0],
        "at": offset,
    }
    return bands.withColumns(band_columns).drop("seed", "band_rows", "sample", "band")


def build_sketches(samples: DataFrame) -> DataFrame:
    """Build a bitset of sampled n-grams (``SKETCH_COLUMNS``) per ``line_hash`` and ``gram``."""
    entries = samples.select("line_hash", "gram", F.explode("sample").alias("entry"))
    bits = entries.withColumn(
        "bit", F.expr(f"(entry >> {_POSITION_BITS}) & {_SKETCH_BITS - 1}")
    )
    sketch_aggs = (
        F.expr(f"bit_or(if(bit >> 6 = {n}, 1L << (bit & 63), 0L)) AS {name}")
        for n, name in enumerate(SKETCH_COLUMNS)
    )
    return bits.groupBy("line_hash", "gram").agg(*sketch_aggs)


def passes_sketch_filter() -> Column:
    """Check that the sketches of lines ``a`` and ``b`` overlap enough; true if either is null."""

    def count_bits(template: str) -> Column:
        return F.expr(
            " + ".join(f"bit_count({template.format(name)})" for name in SKETCH_COLUMNS)
        )

    a_bits = count_bits("a.{0}")
    b_bits = count_bits("b.{0}")
    overlap = count_bits("a.{0} & b.{0}")
    random_overlap = a_bits * b_bits / _SKETCH_BITS
    threshold = (
        _MIN_SHARED_GRAMS * F.least(a_bits, b_bits)
        + (1 - _MIN_SHARED_GRAMS) * random_overlap
    )
    return F.coalesce(overlap >= threshold, F.lit(True))


def passes_position_filter(edit_ratio: float, offset_diff: Column) -> Column:
    """Check that the length difference between lines ``a`` and ``b`` fits the edit budget.

    The combined differences before and after their shared band must fit too, within a tolerance.
    ``offset_diff`` is the band's offset in ``a`` minus that in ``b``, or null for non-band keys.
    """
    max_length = F.greatest("a.length", "b.length")
    max_edits = allowed_edits(max_length, edit_ratio)
    length_diff = F.col("a.length") - F.col("b.length")
    tolerance = F.shiftright(max_length, _POSITION_BITS - 2) + 4
    is_aligned = (
        F.abs(offset_diff) + F.abs(length_diff - offset_diff) <= max_edits + tolerance
    )
    return (F.abs(length_diff) <= max_edits) & F.coalesce(is_aligned, F.lit(True))


def _seeds(length: Column, edit_ratio: float) -> Column:
    """Return a line's seeds with their tiers. Tiers overlap, so similar lines always share one."""
    seeds, tier_start = [], MAX_SHORT_LINE_LENGTH + 1
    for tier in _LENGTH_TIERS:
        min_length = tier_start - math.floor(tier_start * edit_ratio + 1e-9)
        for _ in range(tier.n_seeds):
            fields = {"seed": len(seeds), "shortest": min_length, **tier._asdict()}
            seeds.append(
                f"struct({', '.join(f'{n} AS {name}' for name, n in fields.items())})"
            )
        tier_start = tier.longest + 1
    return F.filter(
        F.expr(f"array({', '.join(seeds)})"),
        lambda seed: length.between(seed["shortest"], seed["longest"]),
    )
