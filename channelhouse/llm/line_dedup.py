"""Remove exact and near-duplicate lines across the corpus. No Python runs on executors.

Lines are lowercased, stripped of punctuation and matched by edit similarity. Two lines form a
candidate pair if they share a key from ``line_signatures``, or if the SimHash fingerprints of their
words are close. Digits in a date or counter do not affect the fingerprint. Exact duplicates are
collapsed first, so a very frequent line costs no more than any other.

Keys and pairs are shuffled in batches, and each step's intermediate tables are dropped when it
finishes, so disk usage stays proportional to the text size. Candidate pairs from dense buckets are
never materialized: their lines are compared directly in the join condition.
"""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse.llm.joins import bloom_prefilter
from channelhouse.llm.line_signatures import (
    SKETCH_COLUMNS,
    MAX_SHORT_LINE_LENGTH,
    allowed_edits,
    band_keys,
    deletion_keys,
    sample_ngrams,
    passes_position_filter,
    build_sketches,
    passes_sketch_filter,
)
from channelhouse.llm.simhash import (
    hamming_distance,
    explode_buckets,
    max_feature_count,
    pigeonhole_masks,
    simhash,
)
from channelhouse.llm.texts import (
    DOCUMENT_KEY,
    joined_terms,
    select_with_document_key,
    pack_rows_with_key,
    let,
    words,
)
from channelhouse.operators.frames import with_columns_no_pushdown, union_batches
from channelhouse.operators.graphs import connected_components
from channelhouse.operators.skew import (
    DEFAULT_HOT_KEY_ROWS,
    HOT_KEY_SETTING,
    join_many_to_many,
    lookup,
)
from channelhouse.scratch import materialize, materialize_result, rolling_table
from channelhouse.session import parallelism, session_setting

_LINE_POSITION_KEY = [*DOCUMENT_KEY, "line_no"]
# Columns describing a distinct line, including its occurrence count.
_LINE_COLUMNS = ["n", "line_hash", "length"]
# ``gram`` and ``at`` are set only for MinHash bands, ``fingerprint`` only for SimHash blocks.
_BUCKET_MEMBER_COLUMNS = [*_LINE_COLUMNS, "gram", "at", "fingerprint"]
_BUCKET_LINES = 64
# A bucket is dense if more than this many lines are outside its largest group.
_CROWD_LINES = 64
# Maximum length compared directly in dense buckets. Most pairs there are dissimilar, and the
# upper-bound fast paths only help with similar pairs.
_MAX_UNSPLIT_BUCKET_SIZE = 1024
# Texts cost more to compare than sketches, so a task gets only this fraction of a hot key's rows.
_TEXT_CELL_SHARE = 0.025
# Prevent AQE from coalescing partitions that are small but CPU-intensive.
_DISABLE_COALESCE_CONF = "spark.sql.adaptive.coalescePartitions.enabled", "false"
_NARROW_LANES = 16
# A word plus its separator is at least two characters, so lines up to this length fit narrow lanes.
_SHORT_LINE_LENGTH = 2 * max_feature_count(_NARROW_LANES)
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Target shuffle size of one batch of keys or pairs, as a fraction of the distinct lines' bytes.
_PART_SHARE = 0.5
MIN_PART_BYTES = 128 * 1024 * 1024
_ROW_BYTES = 28
_BUCKET_BYTES = 12
# Chunk sizes. An inserted word shifts all later chunks, adding twice its length to each distance.
_PIECES = (64, 160, 1024)
# With fewer chunks than this, comparing the full text costs about the same.
_MIN_PIECES = 8
# Number of words to look ahead for a matching word.
_LOOKAHEAD = 4
# Fast paths save nothing when the differing span is at most this many characters.
_SHORT_DIFFERENCE = 128
# For differing spans longer than this, comparing chunks is much cheaper than comparing affixes.
_LONG_DIFFERENCE = 2048
# Approximate maximum characters per edit between unrelated texts, and a margin for short texts.
_END_PER_EDIT = 1.5
_END_MARGIN = 6
# Unrelated texts rarely share a substring of this length.
_PROBE_LENGTH = 10
# The JVM does not JIT-compile methods above this byte size, so Spark should split generated code.
_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit", "8000"


def remove_repeated_lines(
    documents: DataFrame, max_distance: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Keep the first occurrence, by id and position, in each connected component of similar lines.

    Two lines match if ``1 - edit_distance / max_length`` is at least ``min_similarity``. Matches
    are always found between lines of up to 14 characters, and between fingerprints within
    ``max_distance`` bits. Other matches rely on MinHash: recall is nearly perfect if a few words
    differ, and lower if the edits affect most words or both lines consist mostly of one repeated
    phrase.

    Every row is returned with its other columns, the deduplicated ``text``, ``n_lines`` (before
    removal) and ``removed_lines`` (0-based positions). The last two overwrite any existing columns
    with those names.

    Lines without a letter or digit are always kept, and null text stays null. Rows with the same id
    and text count as one document and get the same result. Null ids sort last, and different texts
    with the same id are ordered by hash. Long lines are not truncated. Empty input returns no rows.
    """
    with session_setting(documents.sparkSession, *_HUGE_METHOD_LIMIT_CONF):
        removed = materialize_result(
            _find_repeated_lines, documents, max_distance, 1 - min_similarity
        )
    return _remove_lines(documents, removed)


def _find_repeated_lines(
    documents: DataFrame, max_distance: int, edit_share: float
) -> DataFrame:
    """Return the line positions to drop, as ``removed``, for each document that has any."""
    with rolling_table(_COMPRESSION_OPTIONS) as store:
        normalized = store(_explode_normalized_lines(documents))
        by_hash = normalized.groupBy("line_hash")
        line_counts = by_hash.agg(
            F.first("line").alias("line"), F.count("*").alias("n")
        )
        lines = materialize(
            line_counts.withColumn("length", F.length("line")), _COMPRESSION_OPTIONS
        )
        occurrences = materialize(normalized.drop("line"))
    components = materialize_result(
        _find_connected_components, lines, max_distance, edit_share
    )
    groups = materialize(
        components.union(components.select("component", "component"))
        .union(lines.filter("n > 1").select("line_hash", "line_hash"))
        .groupBy(F.col("node").alias("line_hash"))
        .agg(F.min("component").alias("group"))
    )
    duplicates = materialize(lookup(occurrences, groups, ["line_hash"], "inner"))
    first_occurrences = materialize(
        duplicates.groupBy("group").agg(
            F.min(F.struct(_LINE_POSITION_KEY)).alias("keeper")
        )
    )
    return (
        lookup(duplicates, first_occurrences, ["group"], "inner")
        .filter(F.struct(_LINE_POSITION_KEY) != F.col("keeper"))
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    )


def _split_lines(column: str) -> Column:
    return F.split(column, "\n")


def _explode_normalized_lines(documents: DataFrame) -> DataFrame:
    """Return position, normalized ``line`` and ``line_hash`` for lines with a letter or digit."""
    numbered_lines = F.posexplode(_split_lines("text")).alias("line_no", "text")
    exploded = select_with_document_key(documents, "text").select(
        *DOCUMENT_KEY, numbered_lines
    )
    normalized = with_columns_no_pushdown(
        exploded, line=joined_terms(F.col("text"))
    ).filter(F.col("line") != "")
    return normalized.select(
        *_LINE_POSITION_KEY, "line", F.xxhash64("line").alias("line_hash")
    )


def _fingerprint_lines(lines: DataFrame, edit_share: float) -> DataFrame:
    """Compute SimHash fingerprints. Short lines get equivalent ones with half as many sums."""
    is_long = F.col("length") > _SHORT_LINE_LENGTH
    short_features, long_features = (
        _explode_word_features(lines.filter(condition), edit_share)
        for condition in (~is_long, is_long)
    )
    return simhash(short_features, _LINE_COLUMNS, _NARROW_LANES).union(
        simhash(long_features, _LINE_COLUMNS)
    )


def _explode_word_features(lines: DataFrame, edit_share: float) -> DataFrame:
    """Return one row per distinct word of each line, with the word's hash as ``feature``."""
    return (
        lines.withColumn("terms", _distinct_terms("line"))
        .withColumn(
            "term", F.explode(_mask_digits(F.col("line"), F.col("terms"), edit_share))
        )
        .withColumn("feature", F.xxhash64("term"))
    )


def _distinct_terms(line: Column | str) -> Column:
    return F.array_distinct(F.split(line, " "))


def _mask_digits(line: Column, terms: Column, edit_share: float) -> Column:
    """Replace digits with 0 if the line contains a number and all its digits fit the edit budget.

    Lines that are equal after masking are guaranteed to match. Digit-heavy lines such as table rows
    are not masked, as they would otherwise skew one bucket without being similar.
    """
    # Digits sort before the colon, and letters after it.
    has_number = F.array_min(terms) < ":"
    has_few_digits = F.regexp_count(line, F.lit("[0-9]")) <= allowed_edits(
        F.length(line), edit_share
    )
    masked_terms = _distinct_terms(F.regexp_replace(line, "[1-9]", "0"))
    return F.when(has_number & has_few_digits, masked_terms).otherwise(terms)


def _is_candidate_pair(max_distance: int, edit_share: float) -> Column:
    """Check that bucket members ``a`` and ``b`` differ and pass Hamming and position filters."""
    is_close = (
        hamming_distance(F.col("a.fingerprint"), F.col("b.fingerprint")) <= max_distance
    )
    is_distinct = F.col("a.line_hash") != F.col("b.line_hash")
    is_aligned = passes_position_filter(edit_share, F.col("a.at") - F.col("b.at"))
    return is_distinct & F.coalesce(is_close, F.lit(True)) & is_aligned


def _split_into_batches(
    rows: DataFrame, key_column: str, n_bytes: float, part_bytes: float
) -> Iterator[DataFrame]:
    n_batches = max(1, math.ceil(n_bytes / part_bytes))
    return (
        rows.filter(F.pmod(key_column, F.lit(n_batches)) == n) for n in range(n_batches)
    )


def _build_bucket_index(
    lines: DataFrame, max_distance: int, edit_share: float, part_bytes: float
) -> tuple[DataFrame, DataFrame]:
    """Return the members of each ``bucket`` with a candidate match in it, and their sketches."""
    is_neighbor = F.expr("a.bucket = b.bucket") & _is_candidate_pair(
        max_distance, edit_share
    )

    def filter_candidates(keys: DataFrame) -> DataFrame:
        # A semi join short-circuits on a line's first match.
        return keys.alias("a").join(keys.alias("b"), is_neighbor, "left_semi")

    def filter_shared_bands(bands: DataFrame) -> DataFrame:
        # Most bands are unique to one line, which can be detected by shuffling only bucket keys.
        sizes = bands.select("bucket").repartition("bucket").groupBy("bucket").count()
        shared = bloom_prefilter(
            bands, materialize(sizes.filter("count > 1")), ["bucket"]
        )
        shared = materialize(shared.drop("first_hash"))
        return filter_candidates(shared.withColumn("fingerprint", null_long))

    null_long = F.lit(None).cast("long")
    masks = pigeonhole_masks(max_distance, lines.count(), _BUCKET_LINES)
    blocks = explode_buckets(materialize(_fingerprint_lines(lines, edit_share)), masks)
    short_lines = materialize(lines.filter(F.col("length") <= MAX_SHORT_LINE_LENGTH))
    keys = union_batches(blocks, deletion_keys(short_lines, edit_share)).withColumn(
        "at", null_long
    )
    batches = _split_into_batches(keys, "bucket", keys.count() * _ROW_BYTES, part_bytes)
    candidates = [materialize(filter_candidates(batch)) for batch in batches]
    with rolling_table() as store:
        samples = store(sample_ngrams(lines, edit_share))
        n_bands = samples.agg(F.sum(F.size("sample"))).first()[0] or 0
        batches = _split_into_batches(
            band_keys(samples), "first_hash", n_bands * _BUCKET_BYTES, part_bytes
        )
        band_candidates = union_batches(
            *(materialize_result(filter_shared_bands, batch) for batch in batches)
        )
        sketched = materialize(
            build_sketches(bloom_prefilter(samples, band_candidates, ["line_hash"])),
            _COMPRESSION_OPTIONS,
        )
    return union_batches(*candidates, band_candidates), sketched


def _find_connected_components(
    lines: DataFrame, max_distance: int, edit_share: float
) -> DataFrame:
    """Return ``(node, component)`` hashes for matched lines, excluding each component's minimum.

    The first pass compares each line only with the most frequent line in each of its buckets, which
    connects most of any large group. The second pass compares only lines outside a bucket's largest
    group with the bucket's other lines. Bucket sizes are not capped, so dissimilar lines that share
    a long passage at about the same position are compared pairwise. This takes quadratic time, but
    at most ``_CROWD_LINES`` pairs are materialized per bucket member.
    """
    text_bytes = lines.agg(F.sum("length")).first()[0] or 0
    part_bytes = max(MIN_PART_BYTES, _PART_SHARE * text_bytes)
    bucket_index, sketched = _build_bucket_index(
        lines, max_distance, edit_share, part_bytes
    )
    may_link = _is_candidate_pair(max_distance, edit_share)

    members = bucket_index.select("bucket", F.struct(_BUCKET_MEMBER_COLUMNS).alias("a"))
    representatives = members.groupBy("bucket").agg(
        F.max("a").alias("b"), F.count("*").alias("size")
    )
    with rolling_table(_COMPRESSION_OPTIONS) as store:
        representative_pairs = lookup(
            members, store(representatives), ["bucket"], "inner"
        )
        representative_pairs = store(
            representative_pairs.filter("a.line_hash != b.line_hash")
        )
        pairs = materialize_result(
            _filter_pairs_by_sketch, representative_pairs.filter(may_link), sketched
        )
        initial_components = connected_components(
            materialize_result(_verified, pairs, lines, edit_share)
        )
        unresolved = materialize_result(
            _unresolved_bucket_members,
            representative_pairs.filter("size > 2"),
            initial_components,
            sketched,
        )

    is_dense = F.col("n_outsiders") > _CROWD_LINES
    dense = unresolved.filter(is_dense)
    sparse = unresolved.filter(~is_dense)

    def build_candidate_pairs(minority_members: DataFrame) -> DataFrame:
        member = F.struct(
            *_BUCKET_MEMBER_COLUMNS, *SKETCH_COLUMNS, "group", "is_outsider"
        )
        a = minority_members.select("bucket", member.alias("a"))
        joined = join_many_to_many(
            a, sparse.select("bucket", member.alias("b")), ["bucket"]
        )
        return joined.filter(
            _is_canonical_pair() & _needs_text_comparison(may_link)
        ).select(*_pair_columns())

    minority_members = sparse.filter("is_outsider")
    n_pairs = F.approx_count_distinct(F.xxhash64("a", "b"))
    estimated_bytes = n_pairs * F.avg("length") + F.count("*") * _ROW_BYTES
    n_bytes = (
        build_candidate_pairs(minority_members).agg(estimated_bytes).first()[0] or 0
    )
    edges = [
        materialize_result(_verified, build_candidate_pairs(batch), lines, edit_share)
        for batch in _split_into_batches(
            minority_members, "line_hash", n_bytes, part_bytes
        )
    ]
    if not dense.isEmpty():
        edges += [
            materialize_result(
                _crowd_links, dense, lines, may_link, edit_share, part_bytes
            )
        ]
    return connected_components(union_batches(*edges).union(initial_components))


def _needs_text_comparison(may_link: Column) -> Column:
    """Check whether members ``a`` and ``b`` are in different groups and pass all prefilters."""
    return F.expr("a.group != b.group") & may_link & passes_sketch_filter()


def _is_canonical_pair() -> Column:
    """Keep one ordering of each pair, as two ``is_outsider`` members are joined in both orders."""
    return F.expr("a.line_hash < b.line_hash OR NOT b.is_outsider")


def _crowd_links(
    crowds: DataFrame,
    lines: DataFrame,
    may_link: Column,
    edit_share: float,
    part_bytes: float,
) -> DataFrame:
    """Return the line hashes ``(a, b)`` of unresolved pairs in dense buckets that are similar.

    Each line's text is shuffled to its buckets instead of to each of its pairs. Its memberships in
    all these buckets (``seats``) are included, so that each pair is compared in only one of them.
    """
    spark = lines.sparkSession
    needs_comparison = _needs_text_comparison(may_link)
    minority_members = crowds.filter("is_outsider")
    largest_group_members = crowds.filter("NOT is_outsider")
    membership_columns = ["bucket", "at", "size", "is_outsider"]
    memberships = materialize(
        _salted_bucket_join(
            minority_members,
            crowds,
            _salt_grid_size(spark),
            needs_comparison,
            "left_semi",
        )
        .unionByName(
            _salted_bucket_join(
                largest_group_members,
                minority_members,
                _salt_grid_size(spark),
                needs_comparison,
                "left_semi",
            )
        )
        .groupBy(*_LINE_COLUMNS, "gram", "fingerprint", "group", *SKETCH_COLUMNS)
        .agg(F.collect_set(F.struct(membership_columns)).alias("seats"))
        .withColumn("buckets", F.col("seats.bucket"))
    )
    texts = bloom_prefilter(
        lines.select("line_hash", "line"), memberships, ["line_hash"]
    )
    members = materialize(memberships.join(texts, "line_hash")).select(
        "*", F.inline("seats")
    )

    is_similar = within_edit_ratio(
        F.col("a.line"), F.col("b.line"), edit_share, _MAX_UNSPLIT_BUCKET_SIZE
    )
    is_match = F.when(
        _is_canonical_pair() & needs_comparison,
        F.when(~_is_assigned_to_other_bucket(edit_share), is_similar),
    )
    row_bytes = F.col("length") + _ROW_BYTES * (F.size("seats") + len(SKETCH_COLUMNS))
    grid_size = _salt_grid_size(spark, _TEXT_CELL_SHARE)
    n_copies = grid_size * (1 + F.col("is_outsider").cast("int"))
    n_bytes = members.agg(F.sum(row_bytes * n_copies)).first()[0] or 0
    with session_setting(spark, *_DISABLE_COALESCE_CONF):
        edges = [
            materialize(
                _salted_bucket_join(
                    batch.filter("is_outsider"), batch, grid_size, is_match
                ).select(*_pair_columns())
            )
            for batch in _split_into_batches(members, "bucket", n_bytes, part_bytes)
        ]
    return union_batches(*edges).select("a", "b")


def _is_assigned_to_other_bucket(edit_share: float) -> Column:
    """Check whether another bucket is responsible for comparing ``a`` and ``b``.

    Shared buckets are ranked using a per-pair salt, which balances the load across them.
    """
    salt = F.col("a.line_hash").bitwiseXOR(F.col("b.line_hash"))

    def has_priority(membership: Column) -> Column:
        def is_aligned(n: Column) -> Column:
            offset = membership["at"] - F.get("b.seats", n - 1)["at"]
            return F.when(n > 0, passes_position_filter(edit_share, offset)).otherwise(
                False
            )

        is_earlier = membership["bucket"].bitwiseXOR(salt) < F.col(
            "a.bucket"
        ).bitwiseXOR(salt)
        position = F.array_position("b.buckets", membership["bucket"]).cast("int")
        return is_earlier & let(position, is_aligned)

    return F.exists("a.seats", has_priority)


def _salted_bucket_join(
    a: DataFrame, b: DataFrame, grid_size: Column, condition: Column, how: str = "inner"
) -> DataFrame:
    """Join members of the same bucket, salted across ``grid_size`` by ``grid_size`` cells."""
    salt = F.pmod("line_hash", grid_size)
    all_salts = F.explode(F.sequence(F.lit(0), grid_size - 1))
    a = a.withColumn("row", salt).withColumn("lane", all_salts).alias("a")
    b = b.withColumn("row", all_salts).withColumn("lane", salt).alias("b")
    same_cell = F.expr("a.bucket = b.bucket AND a.row = b.row AND a.lane = b.lane")
    # Spark's size estimate ignores replicated rows, so force a sort-merge join over a broadcast.
    return a.join(b.hint("merge"), same_cell & condition, how)


def _salt_grid_size(spark: SparkSession, share: float = 1.0) -> Column:
    """Size the grid so each cell gets ``share`` of the hot-key threshold, capped by parallelism."""
    hot_key_rows = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    target_size = F.ceil(F.col("size") / (share * hot_key_rows))
    return F.least(target_size, F.lit(math.isqrt(parallelism(spark)))).cast("int")


def _pair_columns() -> list[Column]:
    """Return a pair's sorted line hashes as ``a`` and ``b``, and its maximum ``length``."""
    hashes = "a.line_hash", "b.line_hash"
    length = F.greatest("a.length", "b.length").alias("length")
    return [F.least(*hashes).alias("a"), F.greatest(*hashes).alias("b"), length]


def _filter_pairs_by_sketch(members: DataFrame, sketched: DataFrame) -> DataFrame:
    """Drop chance collisions using sketches, and return ``_pair_columns`` for the other pairs."""
    pairs = rows = materialize(members.select(*_pair_columns(), "a.gram").distinct())
    for side in "ab":
        side_sketches = sketched.withColumnRenamed("line_hash", side)
        line = F.struct(F.col(side).alias("line_hash"), "length", *SKETCH_COLUMNS)
        rows = lookup(rows, side_sketches, [side, "gram"], sample_from=pairs)
        rows = rows.withColumn(side, line).drop(*SKETCH_COLUMNS)
    return rows.filter(passes_sketch_filter()).select(*_pair_columns())


def _unresolved_bucket_members(
    led: DataFrame, stars: DataFrame, sketched: DataFrame
) -> DataFrame:
    """Return the members of buckets that still span multiple groups, with ``group`` and sketch.

    ``size`` is the bucket's member count, and ``n_outsiders`` the number outside its largest group.
    """
    with_components = led.select("bucket", "a.*").join(
        stars, F.col("line_hash") == F.col("node"), "left"
    )
    group = F.coalesce("component", "line_hash").alias("group")
    members = materialize(
        with_components.select("bucket", *_BUCKET_MEMBER_COLUMNS, group)
    )
    group_sizes = members.groupBy("bucket", "group").count().groupBy("bucket")
    largest = F.max(F.struct("count", "group")).alias("largest")
    buckets = group_sizes.agg(largest, F.sum("count").alias("size")).filter(
        "size > largest.count"
    )
    unresolved = lookup(members, materialize(buckets), ["bucket"], "inner").select(
        *members.columns,
        "size",
        F.expr("size - largest.count AS n_outsiders"),
        F.expr("group != largest.group AS is_outsider"),
    )
    return unresolved.join(sketched, ["line_hash", "gram"], "left")


def _verified(pairs: DataFrame, lines: DataFrame, edit_share: float) -> DataFrame:
    """Return the distinct line hash pairs ``(a, b)`` that pass the edit distance check."""
    spark = lines.sparkSession
    pairs = materialize(pairs.select("a", "b").distinct())
    texts = pairs.repartition(parallelism(spark), "a", "b")
    candidate_hashes = pairs.select(F.explode(F.array("a", "b")).alias("line_hash"))
    prefiltered = bloom_prefilter(
        lines.select("line_hash", "line"), candidate_hashes, ["line_hash"]
    )
    candidate_lines = materialize(
        prefiltered.join(candidate_hashes.distinct(), "line_hash", "left_semi")
    )
    for side in "ab":
        texts = lookup(
            texts,
            candidate_lines.toDF(side, f"{side}_text"),
            [side],
            "inner",
            sample_from=pairs,
        )
    is_similar = within_edit_ratio(F.col("a_text"), F.col("b_text"), edit_share)
    with session_setting(spark, *_DISABLE_COALESCE_CONF):
        return materialize(
            with_columns_no_pushdown(texts, similar=is_similar)
            .filter("similar")
            .select("a", "b")
        )


def within_edit_ratio(
    a: Column, b: Column, share: float, max_direct_length: int = _SHORT_DIFFERENCE
) -> Column:
    """Check whether the edit distance is at most ``share`` times the longer text's length.

    The common prefix and suffix do not affect the distance and are stripped. Remainders of up to
    ``max_direct_length`` characters are compared directly; longer ones try cheap upper bounds
    first. Either way, a pair is rejected early if the remaining prefix or suffix differs too much.
    """
    max_edits = allowed_edits(F.greatest(F.length(a), F.length(b)), share)

    def compare_remainders(remainders: Column) -> Column:
        return let(
            max_edits,
            lambda limit: _within_edit_distance(
                remainders[0], remainders[1], limit, max_direct_length
            ),
        )

    return let(strip_common_affixes(a, b), compare_remainders)


def strip_common_affixes(a: Column, b: Column) -> Column:
    """Return an array of both texts with their common prefix and suffix removed."""
    min_length = F.least(F.length(a), F.length(b))

    def strip_given_prefix(prefix_len: Column) -> Column:
        def strip_affixes(suffix_len: Column) -> Column:
            return F.array(
                *(
                    t.substr(prefix_len + 1, F.length(t) - prefix_len - suffix_len)
                    for t in (a, b)
                )
            )

        return let(
            _binary_search(
                min_length - prefix_len, lambda n: b.endswith(a.substr(-n, n))
            ),
            strip_affixes,
        )

    return let(
        _binary_search(min_length, lambda n: b.startswith(a.substr(F.lit(1), n))),
        strip_given_prefix,
    )


def _binary_search(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the largest integer in ``[0, upper_bound]`` satisfying a monotonic ``predicate``."""

    def search(limit: Column) -> Column:
        def step(acc: Column, bit: Column) -> Column:
            candidate = acc.bitwiseOR(F.call_function("shiftleft", F.lit(1), bit))
            return F.when(
                (candidate <= limit) & predicate(candidate), candidate
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(F.log2(limit + 1).cast("int"), F.lit(0)), F.lit(0), step
        )

    return F.when(predicate(F.lit(1)), let(upper_bound, search)).otherwise(0)


def _within_edit_distance(
    a: Column, b: Column, max_edits: Column, max_direct_length: int
) -> Column:
    """Check whether the edit distance between two texts is at most ``max_edits``.

    Summing the distances between corresponding words or chunks gives an upper bound in linear time.
    For long pairs, the full distance is computed only if no such bound is within ``max_edits``.
    """
    max_length = F.greatest(F.length(a), F.length(b))

    def sum_chunk_distances(a_chunks: Column, b_chunks: Column) -> Column:
        # An unpaired chunk costs its length plus one for a possible preceding space.
        distances = F.zip_with(
            a_chunks,
            b_chunks,
            lambda x, y: F.when(x == y, 0).otherwise(
                F.coalesce(F.levenshtein(x, y), F.length(F.coalesce(x, y)) + 1)
            ),
        )
        return F.aggregate(
            distances, F.lit(0), lambda total, distance: total + distance
        )

    chunks_match = sum_chunk_distances(F.split(a, " "), F.split(b, " ")) <= max_edits
    for size in _PIECES:
        chunks = (words(text, f".{{1,{size}}}") for text in (a, b))
        chunks_match |= (max_length >= size * _MIN_PIECES) & (
            sum_chunk_distances(*chunks) <= max_edits
        )
    affixes_match = affixes_within_edit_distance(a, b, max_edits)
    full_match = _levenshtein_at_most(a, b, max_edits)
    return (
        F.when(max_length <= max_edits, True)
        .when(max_length <= max_direct_length, affixes_match & full_match)
        .when(edit_distance_upper_bound(a, b) <= max_edits, True)
        .when(
            max_length <= _LONG_DIFFERENCE, affixes_match & (chunks_match | full_match)
        )
        .otherwise(chunks_match | (affixes_match & full_match))
    )


def _levenshtein_at_most(a: Column, b: Column, max_edits: Column) -> Column:
    return F.call_function("levenshtein", a, b, max_edits) >= 0


def affixes_within_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Return false only if the prefixes or suffixes alone need more than ``max_edits`` edits.

    Trimming the same number of characters from the same end of two texts never increases their
    distance, whatever the characters are. The affixes are just long enough for unrelated texts to
    exceed the edit budget.
    """
    length_diff = F.abs(F.length(a) - F.length(b))
    affix_length = (_END_PER_EDIT * (max_edits - length_diff / 2)).cast(
        "int"
    ) + _END_MARGIN
    prefixes_likely_match = b.contains(
        F.substring(a, F.shiftright(affix_length, 1), _PROBE_LENGTH)
    )

    def compare_trimmed(n: Column) -> Column:
        prefixes_match = _levenshtein_at_most(
            *(F.left(t, F.length(t) - n) for t in (a, b)), max_edits
        )
        suffixes_match = _levenshtein_at_most(
            *(F.substr(t, n + 1) for t in (a, b)), max_edits
        )
        return (
            F.when(n <= 0, True)
            .when(prefixes_likely_match, suffixes_match & prefixes_match)
            .otherwise(prefixes_match & suffixes_match)
        )

    return let(F.least(F.length(a), F.length(b)) - affix_length, compare_trimmed)


def edit_distance_upper_bound(a: Column, b: Column) -> Column:
    """Compute a linear-time upper bound on edit distance, allowing for inserted or deleted words.

    Equal words are aligned greedily from left to right; the text between them counts as replaced.
    """

    def make_state(position: Column, gap: Column, edits: Column) -> Column:
        return F.struct(position.alias("place"), gap.alias("gap"), edits.alias("edits"))

    def align_words(b_words: Column) -> Column:
        def add_gap_cost(acc: Column, n_skipped: Column) -> Column:
            skipped = F.slice(b_words, acc["place"], n_skipped)
            gap = F.length(F.array_join(skipped, "")) + F.size(skipped)
            return acc["edits"] + F.greatest(acc["gap"], F.when(n_skipped > 0, gap))

        def step(acc: Column, word: Column) -> Column:
            position = acc["place"]
            next_state = make_state(
                position, acc["gap"] + F.length(word) + 1, acc["edits"]
            )
            for n in reversed(range(_LOOKAHEAD)):
                matched_state = make_state(
                    position + (n + 1), F.lit(0), add_gap_cost(acc, F.lit(n))
                )
                next_state = F.when(
                    F.get(b_words, position + (n - 1)) == word, matched_state
                ).otherwise(next_state)
            return next_state

        initial_state = make_state(F.lit(1), F.lit(0), F.lit(0))
        return F.aggregate(
            F.split(a, " "),
            initial_state,
            step,
            lambda acc: add_gap_cost(acc, F.size(b_words)),
        )

    return let(F.split(b, " "), align_words)


def _remove_lines(documents: DataFrame, removed: DataFrame) -> DataFrame:
    rows = pack_rows_with_key(documents).join(removed, DOCUMENT_KEY, "left")
    rows = rows.withColumn("lines", _split_lines("row.text"))
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    remaining_text = F.array_join(
        F.transform(positions, lambda n: F.col("lines")[n]), "\n"
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce(remaining_text, "row.text"))
        .withField(
            "n_lines", F.when(F.col("row.text") != "", F.size("lines")).otherwise(0)
        )
        .withField("removed_lines", F.coalesce("removed", F.array()))
    )
    return rows.select(F.inline(F.array(row)))
