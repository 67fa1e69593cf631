"""Detect license notices anywhere in a text using MinHash LSH. No Python runs on executors.

Shingles are word bigrams, since a notice may have only three words. Templates are split into chunks
of two shingles, and texts into windows of four that overlap by one. Any chunk that occurs in a text
is therefore fully contained in some window, with a Jaccard similarity of at least 0.5, which
determines the number of bands. Each collision gives a candidate span that is then verified exactly.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.llm.joins import join_index
from channelhouse.llm.texts import (
    DOCUMENT_KEY,
    restore_original_id,
    select_with_document_key,
    terms,
    sanitize_text,
    window_starts,
)
from channelhouse.operators.frames import with_columns_no_pushdown
from channelhouse.operators.skew import lookup_reference_table
from channelhouse.scratch import materialize

_SHINGLE_WORDS = 2
_PIECE, _WINDOW = 2, 4
_ROWS_PER_BAND = 2


def required_lsh_bands(similarity: float, false_negative_rate: float) -> int:
    """Return the number of bands needed to meet ``false_negative_rate`` at a Jaccard similarity."""
    return math.ceil(
        math.log(false_negative_rate) / math.log(1 - similarity**_ROWS_PER_BAND)
    )


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Return one row per notice, with ``doc_id``, ``license_id``, ``containment`` and its location.

    ``containment`` is the fraction of a ``(license_id, text)`` template's shingles found in a span
    slightly longer than the template, ignoring case and punctuation. ``first_word`` (0-based) and
    ``n_words`` give the location. Among overlapping notices, only the one with the highest
    containment is reported, with ties going to the longest. Each intact chunk of a notice is missed
    with probability at most ``false_negative_rate``.

    Null and empty texts, and templates shorter than two words, match nothing. Rows with the same id
    and text count as one document, and null ids are preserved. Long texts are not truncated, other
    columns are ignored, and the result is empty if either input is empty.
    """
    keyed_templates = templates.select(
        "license_id", "text", F.xxhash64("license_id", "text").alias("id")
    )
    template_shingles = materialize(
        _with_shingles(keyed_templates.distinct())
        .filter(F.size("terms") >= _SHINGLE_WORDS)
        .select("id", "license_id", "shingles", F.size("shingles").alias("size"))
    )
    min_chunk_size = min(
        template_shingles.agg(F.min("size")).first()[0] or _PIECE, _PIECE
    )
    n_bands = required_lsh_bands(min_chunk_size / _WINDOW, false_negative_rate)
    index = _explode_lsh_bands(template_shingles, _PIECE, 1, n_bands).select(
        "key", "id", "size", F.expr("start as at")
    )
    texts = select_with_document_key(documents, "text")
    windows = _explode_lsh_bands(
        _with_shingles(texts), _WINDOW, _WINDOW - _PIECE + 1, n_bands
    )
    collisions = join_index(
        windows.select(*DOCUMENT_KEY, "key", "start"), materialize(index)
    )
    candidates = collisions.select(
        *DOCUMENT_KEY, "id", "size", F.expr("start - at as shift")
    ).distinct()
    candidates_by_doc = candidates.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.struct("id", "size", "shift")).alias("leads")
    )
    notices = _verify_candidates(
        texts.join(materialize(candidates_by_doc), DOCUMENT_KEY),
        template_shingles,
        min_containment,
    )
    return _deduplicate_overlapping_notices(notices).select(
        restore_original_id(),
        "license_id",
        "containment",
        (F.col("first") - 1).alias("first_word"),
        (F.col("last") - F.col("first") + _SHINGLE_WORDS).alias("n_words"),
    )


def _with_shingles(df: DataFrame) -> DataFrame:
    starts = window_starts(F.col("terms"), _SHINGLE_WORDS)
    shingles = F.transform(
        starts, lambda start: F.xxhash64(F.slice("terms", start, _SHINGLE_WORDS))
    )
    return df.withColumn("terms", terms(sanitize_text())).withColumn(
        "shingles", shingles
    )


def _explode_lsh_bands(
    df: DataFrame, length: int, step: int, n_bands: int
) -> DataFrame:
    """Return one row per LSH band for each window of ``shingles``, with the band's ``key``."""
    windows = df.withColumn(
        "start", F.explode(window_starts(F.col("shingles"), length, step))
    )
    members = {
        f"member_{n}": F.element_at(
            "shingles", F.least(F.col("start") + n, F.size("shingles"))
        )
        for n in range(length)
    }

    def min_hash(row: int) -> Column:
        return F.least(
            *(F.xxhash64(F.col(m).bitwiseXOR(F.col("seed") + row)) for m in members)
        )

    seeds = F.explode(F.lit([band * _ROWS_PER_BAND for band in range(n_bands)]))
    key = F.xxhash64(*map(min_hash, range(_ROWS_PER_BAND)))
    return windows.withColumns(members).withColumn("seed", seeds).withColumn("key", key)


def _verify_candidates(
    candidates: DataFrame, template_shingles: DataFrame, min_containment: float
) -> DataFrame:
    """Return candidates meeting ``min_containment``, with ``first``/``last`` shingle positions."""
    # Each inserted word breaks one shingle and shifts the rest of the notice by one position.
    slack = F.floor((1 - min_containment) * F.col("size") + 1e-9).cast("int")
    span_length = F.col("size") + _WINDOW - _PIECE + 2 * slack
    spans = (
        _with_shingles(candidates)
        .select(*DOCUMENT_KEY, "shingles", F.inline("leads"))
        .withColumn("skipped", F.greatest(F.col("shift") - slack, F.lit(0)))
        .withColumn("stretch", F.slice("shingles", F.col("skipped") + 1, span_length))
        .drop("shingles")
    )
    distinct_shingles = template_shingles.select(
        "id", "license_id", F.array_distinct("shingles").alias("wanted")
    )
    intersections = with_columns_no_pushdown(
        lookup_reference_table(spans, distinct_shingles, ["id"], "inner"),
        shared=F.array_intersect("wanted", "stretch"),
    )
    match_start = F.array_position("stretch", F.get("shared", 0)).cast("int")
    match_length = F.array_position(
        F.slice("stretch", match_start, span_length), F.element_at("shared", -1)
    )
    return (
        intersections.withColumn("containment", F.size("shared") / F.size("wanted"))
        .filter((F.col("containment") >= min_containment) & (F.size("shared") > 0))
        .withColumn("first", F.col("skipped") + match_start)
        .withColumn("last", F.col("first") + match_length - 1)
        .select(*DOCUMENT_KEY, "license_id", "containment", "size", "first", "last")
        .distinct()
    )


def _deduplicate_overlapping_notices(notices: DataFrame) -> DataFrame:
    position_window = Window.partitionBy(DOCUMENT_KEY).orderBy("first")
    max_previous_end = F.max("last").over(
        position_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    passage_start = F.when(
        F.coalesce(max_previous_end, F.lit(0)) < F.col("first"), F.col("first")
    )
    rank_window = Window.partitionBy(*DOCUMENT_KEY, "passage").orderBy(
        F.desc("containment"), F.desc("size"), "license_id", "first", "last"
    )
    return (
        notices.withColumn("passage", passage_start)
        .withColumn("passage", F.max("passage").over(position_window))
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
    )
