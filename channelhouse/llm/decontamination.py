"""Detect benchmark items in documents, including variants with different numbers, names or units.

Sliding windows over the document and benchmark templates are matched with a hash join. Windows over
the plain tokens are matched too, because case changes break name detection. No Python code runs on
the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.llm.joins import join_index, bloom_prefilter, bloom_anti_join
from channelhouse.llm.placeholders import NAME, add_template_columns
from channelhouse.llm.texts import (
    DOCUMENT_KEY,
    restore_original_id,
    select_with_document_key,
    pack_rows_with_key,
    window_starts,
)
from channelhouse.operators.frames import with_columns_no_pushdown
from channelhouse.operators.skew import lookup
from channelhouse.scratch import materialize

_ITEM_COLUMNS = ["item_id", "item_hash", "n_tokens"]


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection thresholds, in tokens.

    Items shorter than ``window`` or ``min_covered`` must match in full.
    """

    window: int = 8
    # Minimum number of item tokens that matching windows must cover, across one or more spans.
    min_covered: int = 13
    # Shorter items, such as "Who is he?", are common phrases and are never reported as leaks.
    min_item: int = 5


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, the ``(item_id, text)`` items found in its text.

    Each leak has the ``item_id``, the fraction of the item that is ``covered``, and whether it is
    ``reparameterized``. A span of matching windows counts only if its slots are consistent: equal
    values in the item must be equal in the document, and distinct names must stay distinct.
    Verbatim matches always count, regardless of the values in adjacent slots.

    A dense template window (mostly placeholders, at least 6 of 8) would match any table or list of
    names. It therefore cannot start a span and only extends one started by another window of the
    same item. Items with only dense windows must match verbatim.

    Null and empty texts match nothing. Duplicate items count once, duplicate documents get the same
    result, and null IDs are preserved. Long texts are not truncated and other columns are ignored.
    An empty benchmark yields no leaks, and empty ``documents`` returns no rows.
    """
    joined = select_with_document_key(documents).join(
        _compute_leaks(documents, benchmark, config), DOCUMENT_KEY, "left"
    )
    return joined.select(
        restore_original_id(), F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak and return the rest unchanged."""
    contaminated = _compute_leaks(documents, benchmark, config)
    return bloom_anti_join(
        pack_rows_with_key(documents), contaminated, DOCUMENT_KEY
    ).select("row.*")


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    item_windows = materialize(_index_items(benchmark, config))
    index = item_windows.filter("NOT is_dense")
    lengths = [row.length for row in index.select("length").distinct().collect()]
    texts = select_with_document_key(documents, "text")
    with_length = add_template_columns(texts).withColumn(
        "length", F.explode(F.lit(lengths).cast("array<int>"))
    )
    windows = _explode_windows(with_length).select(
        *DOCUMENT_KEY, "key", F.col("start").alias("found_at")
    )
    # Windows of the same kind with the same document-to-item offset form one span.
    shift = (F.col("found_at") - F.col("start")).alias("shift")
    seed_spans = materialize(
        join_index(windows, index)
        .groupBy(*DOCUMENT_KEY, *_ITEM_COLUMNS, "is_plain", shift)
        .agg(_array_union_agg("positions"), _array_union_agg("slots"))
    )
    spans = _with_dense_windows(seed_spans, item_windows)
    span = F.struct(*_ITEM_COLUMNS, "shift", "positions", "slots", "dense")
    candidates = materialize(
        spans.groupBy(DOCUMENT_KEY).agg(F.collect_list(span).alias("stretches"))
    )
    has_changed_slot = F.exists("slots", lambda slot: slot["value"] != slot["filling"])
    coverage = (F.size("positions") / F.col("n_tokens")).alias("covered")
    leak = F.struct("item_id", coverage, "reparameterized")
    return materialize(
        _fill_slots(
            bloom_prefilter(texts, candidates, DOCUMENT_KEY).join(
                candidates, DOCUMENT_KEY
            )
        )
        .filter(_has_consistent_slots(F.col("slots")))
        .groupBy(*DOCUMENT_KEY, *_ITEM_COLUMNS)
        .agg(
            _array_union_agg("positions"),
            F.bool_or(has_changed_slot).alias("reparameterized"),
        )
        .filter(F.size("positions") >= F.least("n_tokens", F.lit(config.min_covered)))
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )


def _array_union_agg(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(column))).alias(column)


def _explode_windows(texts: DataFrame) -> DataFrame:
    """Emit two rows per window ``start``, with ``key`` hashing the template or the plain tokens."""
    starts = texts.withColumn(
        "start", F.explode(window_starts(F.col("tokens"), F.col("length")))
    )
    columns = enumerate(["template", "tokens"])
    keys = (
        F.xxhash64(F.lit(kind), F.slice(column, "start", "length"))
        for kind, column in columns
    )
    return starts.select("*", F.posexplode(F.array(*keys)).alias("is_plain", "key"))


def _index_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build an index of all item windows, with their covered ``positions`` and ``slots``."""
    items = (
        add_template_columns(benchmark.select("item_id", "text").distinct())
        .withColumns({"item_hash": F.xxhash64("tokens"), "n_tokens": F.size("tokens")})
        .filter(F.col("n_tokens") >= max(config.min_item, 1))
        .withColumn("length", F.least("n_tokens", F.lit(config.window)))
    )
    windows = _explode_windows(items).withColumns(
        {
            "position": F.sequence("start", F.col("start") + F.col("length") - 1),
            "kind": F.slice("template", "start", "length"),
            "value": F.slice("tokens", "start", "length"),
        }
    )
    slots = F.filter(
        F.arrays_zip("position", "kind", "value"), lambda s: s["kind"] != s["value"]
    )
    return (
        windows.withColumn("slots", slots)
        .withColumn("is_dense", F.expr("is_plain = 0 AND 2 * size(slots) > length + 2"))
        .withColumnRenamed("position", "positions")
        .select(
            "key",
            "is_plain",
            "is_dense",
            *_ITEM_COLUMNS,
            "start",
            "length",
            "positions",
            "slots"
        )
        .distinct()
    )


def _with_dense_windows(spans: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join each template span to its item's ``dense`` windows, or null if there are none."""
    # Joining on a struct rather than its fields also matches rows with a null item ID.
    join_key = F.struct(*_ITEM_COLUMNS, "is_plain").alias("owner")
    windows = F.collect_list(F.struct("key", "start", "length", "positions", "slots"))
    dense = materialize(
        item_windows.filter("is_dense").groupBy(join_key).agg(windows.alias("dense"))
    )
    return lookup(spans.select("*", join_key), dense, ["owner"])


def _extend_spans(spans: Column, template: Column) -> Column:
    """Append copies of spans, extended by dense windows that match ``template`` at the same offset.

    The originals are kept so that an inconsistent slot in an extension cannot hide a valid match.
    """

    def extend_span(span: Column) -> Column:
        def matches_template(window: Column) -> Column:
            start = window["start"] + span["shift"]
            key = F.xxhash64(F.lit(0), F.slice(template, start, window["length"]))
            return F.when(start >= 1, key == window["key"]).otherwise(False)

        def merge_field(field: str) -> Column:
            added = F.flatten(F.filter(span["dense"], matches_template)[field])
            return F.array_union(span[field], added)

        extended = span.withField("positions", merge_field("positions"))
        return extended.withField("slots", merge_field("slots"))

    extensible = F.filter(spans, lambda span: span["dense"].isNotNull())
    return F.concat(spans, F.transform(extensible, extend_span))


def _fill_slots(candidates: DataFrame) -> DataFrame:
    """Return one row per span, with each slot's ``filling`` set to the aligned document token."""

    def fill_span(span: Column) -> Column:
        def fill_slot(slot: Column) -> Column:
            document_token = F.try_element_at("found", slot["position"] + span["shift"])
            fields = {
                "kind": slot["kind"],
                "value": slot["value"],
                "filling": document_token,
            }
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        return span.withField("slots", F.transform(span["slots"], fill_slot))

    tokenized = with_columns_no_pushdown(
        add_template_columns(candidates), found=F.col("tokens"), shape=F.col("template")
    )
    spans = _extend_spans(F.col("stretches"), F.col("shape"))
    return tokenized.select(*DOCUMENT_KEY, F.inline(F.transform(spans, fill_span)))


def _has_consistent_slots(slots: Column) -> Column:
    def count_distinct(structs: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(F.arrays_zip(*(structs[field] for field in fields)))
        )

    names = F.filter(slots, lambda slot: slot["kind"] == NAME)
    maps_consistently = count_distinct(slots, "value") == count_distinct(
        slots, "value", "filling"
    )
    return maps_consistently & (
        count_distinct(names, "value") == count_distinct(names, "filling")
    )
