import random
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import duckdb
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from channelhouse import scratch
from channelhouse.llm import line_dedup
from channelhouse.llm.line_dedup import within_edit_ratio, remove_repeated_lines
from channelhouse.llm.simhash import max_feature_count, simhash
from channelhouse.llm.texts import joined_terms, terms
from tests.llm.corpora import make_df, make_edge_case_documents, generate_text
from tests.llm.plain import find_connected_components, to_signed_int64
from tests.support.rows import collect_unordered_rows, collect_rows, collect_values


def hashed(text):
    return to_signed_int64(xxhash.xxh64_intdigest(text.encode(), 42))


def compute_edit_similarities(pairs):
    def to_single_byte_chars(a, b):
        # DuckDB's levenshtein counts bytes, so map each character to a distinct byte first.
        char_map = {ord(character): 33 + n for n, character in enumerate(set(a + b))}
        return {"a": a.translate(char_map), "b": b.translate(char_map)}

    batches = pa.Table.from_pylist(
        [to_single_byte_chars(*pair) for pair in pairs]
    ).to_batches(500)
    texts = duckdb.from_arrow(pa.Table.from_batches(batches))
    edit_ratios = texts.select(
        "levenshtein(a, b) / greatest(length(a), length(b))"
    ).fetchall()
    return [round(1 - ratio, 9) for (ratio,) in edit_ratios]


def compute_edit_distances(pairs):
    scored = zip(pairs, compute_edit_similarities(pairs), strict=True)
    return [round((1 - score) * max(map(len, pair))) for pair, score in scored]


def brute_force_line_dedup(rows, min_similarity):
    """Yield each row's ID, remaining text and removed line indices using only edit similarity."""

    def iter_normalized_lines(doc_id, text):
        for n, line in enumerate((text or "").split("\n")):
            if normalized := " ".join(
                regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())
            ):
                yield (doc_id is None, doc_id, hashed(text), n), normalized

    first_seen = {}
    for position, line in sorted(
        entry for row in rows for entry in iter_normalized_lines(*row)
    ):
        first_seen.setdefault(line, position)
    all_pairs = combinations(sorted(first_seen, key=len), 2)
    pairs = [
        (a, b) for a, b in all_pairs if round(len(a) / len(b), 9) >= min_similarity
    ]
    scored = zip(pairs, compute_edit_similarities(pairs))
    edges = [
        (first_seen[a], first_seen[b])
        for (a, b), score in scored
        if score >= min_similarity
    ]
    representatives = set(
        find_connected_components(first_seen.values(), edges).values()
    )
    for doc_id, text in rows:
        removed = tuple(
            position[-1]
            for position, _ in iter_normalized_lines(doc_id, text)
            if position not in representatives
        )
        remaining_lines = (
            line for n, line in enumerate((text or "").split("\n")) if n not in removed
        )
        yield doc_id, text and "\n".join(remaining_lines), removed


@pytest.mark.parametrize("max_distance, min_similarity", [(3, 0.8), (7, 0.96)])
def test_removed_lines_match_brute_force(spark, request, max_distance, min_similarity):
    if max_distance == 3:
        request.getfixturevalue("as_if_large")
    rng = random.Random(max_distance)
    frequent, mutated = (generate_text(rng, 70).split() for _ in range(2))
    rows = make_edge_case_documents(3_000)
    for doc_id in rng.sample(range(1_000), 120):
        variant = list(frequent)
        variant[rng.randrange(70)] = generate_text(rng, 1)
        mutated[rng.randrange(70)] = generate_text(rng, 1)
        shuffled = rng.sample(frequent, 70)
        lines = [
            frequent,
            variant,
            variant,
            mutated,
            mutated,
            shuffled,
            [generate_text(rng, 8)],
            [],
            ["--"],
        ]
        rows.append(
            (doc_id, "\n".join(" ".join(line) for line in rng.sample(lines, 4)))
        )
    for doc_id in range(1_000, 1_040):
        rows.append(
            (
                doc_id,
                f"Seen by {rng.randrange(10 ** rng.randint(1, 9))} readers this week",
            )
        )
    result = remove_repeated_lines(make_df(spark, rows), max_distance, min_similarity)
    actual = collect_rows(result, "doc_id", "text", "removed_lines")
    assert Counter(
        (doc_id, text, tuple(removed)) for doc_id, text, removed in actual
    ) == Counter(brute_force_line_dedup(rows, min_similarity))


def test_removes_near_duplicates_across_line_lengths(spark):
    # The lines and their typos are synthetic.
    rng = random.Random(1)

    def random_letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéሰ", k=n))

    pairs = []
    for n_words in [6, 8, 10, 15, 30, 40, 100] * 4:
        line = [random_letters(5) for _ in range(n_words)]
        variant = list(line)
        for index in rng.sample(range(n_words), 1 + n_words // 25):
            variant[index : index + 1] = rng.choice(
                [[], [random_letters(5)], [line[index], random_letters(5)]]
            )
        pairs.append((" ".join(line), " ".join(variant)))
    for length in [*range(4, 17), 59, 60, 249, 250]:
        line = random_letters(length)
        max_edits = length // 5
        pairs.append((line, line[max_edits:]))
        for n_edits in (max_edits, max_edits + 1):
            line = random_letters(length)
            pairs.append((line, line[: length - n_edits] + "ñ" * n_edits))
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(zip(*pairs))]
    expected = [list(removed) for *_, removed in brute_force_line_dedup(rows, 0.8)]
    result = remove_repeated_lines(make_df(spark, rows)).orderBy("doc_id")
    assert collect_values(result, "removed_lines") == expected
    assert len(expected[1]) == 62


def test_keeps_first_occurrence_and_preserves_other_columns(spark):
    rows = [
        (2, "SUBSCRIBE to our newsletter!!\r\n\n***\nOwn words\n***\nown words"),
        (1, "Hello\nSubscribe to our newsletter."),
        (3, "subscribe to to our newsletter"),
        (4, "newsletter our to subscribe"),
        (5, None),
    ]
    documents = make_df(spark, rows).withColumn("n_lines", F.lit("clash"))
    result = remove_repeated_lines(documents)
    assert result.columns == [*documents.columns, "removed_lines"]
    assert collect_unordered_rows(
        result, "doc_id", "text", "n_lines", "line"
    ) == Counter(
        [
            (1, "Hello\nSubscribe to our newsletter.", 2, "clash"),
            (2, "\n***\nOwn words\n***", 6, "clash"),
            (3, "", 1, "clash"),
            (4, "newsletter our to subscribe", 1, "clash"),
            (5, None, 0, "clash"),
        ]
    )


def test_removes_boilerplate_with_varying_numbers_but_keeps_tables(spark):
    rows = [
        (
            1,
            "© 2019 The Daily Example\nPage 3 of 12 in this thread\n1990 17.5 2204\nTotal 1250",
        ),
        (
            2,
            "© 2024 The Daily Example\nPage 7 of 40 in this thread\n1991 42.1 3876\nTotal 8793",
        ),
    ]
    result = remove_repeated_lines(make_df(spark, rows)).orderBy("doc_id")
    assert collect_values(result, "text") == [rows[0][1], "1991 42.1 3876\nTotal 8793"]


def test_joined_terms_matches_array_join_of_terms(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("aZ9é\u0301ሰ   .-\t😀", k=n % 12)))
        for n in range(2_000)
    ]
    columns = joined_terms(F.col("text")), F.array_join(terms(F.col("text")), " ")
    assert all(
        a == b
        for a, b in make_df(spark, rows + make_edge_case_documents())
        .select(*columns)
        .collect()
    )


def test_simhash_16_bit_counters_do_not_overflow_at_max_feature_count(spark):
    max_count = max_feature_count(16)
    # For each key, n_set features have all bits set and the rest are zero.
    n_set = F.explode(F.lit([0, max_count // 2, max_count // 2 + 1, max_count])).alias(
        "n_set"
    )
    df = spark.range(max_count).select("id", n_set)
    features = df.withColumn("feature", F.expr("if(id < n_set, -1L, 0L)"))
    result = simhash(features, ["n_set"], 16).orderBy("n_set")
    assert collect_values(result, "fingerprint") == [0, 0, -1, -1]


def test_detects_duplicates_regardless_of_simhash_counter_width(spark):
    rng = random.Random(1)
    short_line = generate_text(rng, 30)
    long_line = generate_text(rng, 80_000, syllables=6)
    rows = [
        (1, f"{short_line}\n{long_line}"),
        (2, f"{long_line}!\nown\n{short_line}{'.' * 40_000}"),
    ]
    result = remove_repeated_lines(make_df(spark, rows)).orderBy("doc_id")
    assert collect_values(result, "removed_lines") == [[], [0, 2]]


def test_long_line_fast_paths_match_exact_edit_similarity(spark):
    rng = random.Random(1)
    pairs = []
    for n_words in [3, 15, 60, 300] * 15:
        line = generate_text(rng, n_words)
        start = rng.randrange(len(line))
        length = int(len(line) * rng.uniform(0, 0.4))
        pairs.append(
            (
                line,
                line[:start]
                + "😀" * rng.choice([0, 1, length])
                + line[start + length :],
            )
        )
    result = spark.createDataFrame(pairs, "a string, b string").select(
        within_edit_ratio(F.col("a"), F.col("b"), 0.2).alias("close")
    )
    assert collect_values(result, "close") == [
        score >= 0.8 for score in compute_edit_similarities(pairs)
    ]


def test_verifies_pairs_in_batches_and_cleans_up_intermediate_files(
    spark, monkeypatch, tmp_path
):
    # Synthetic lines that all contain the same passage.
    rng = random.Random(4)
    passage = generate_text(rng, 20)
    rows = [
        (n, f"{passage} {generate_text(rng, 2 if n % 8 == 0 else 14)}")
        for n in range(48)
    ]
    pair_counts = []
    original_verified = line_dedup._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "MIN_PART_BYTES", 150_000)
    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    result = remove_repeated_lines(make_df(spark, rows)).orderBy("doc_id")
    assert len(list(tmp_path.iterdir())) == 1
    assert max(pair_counts) < 0.7 * sum(pair_counts)
    expected = [list(removed) for *_, removed in brute_force_line_dedup(rows, 0.8)]
    assert collect_values(result, "removed_lines") == expected
    assert expected.count([0]) == 5


def test_large_bucket_avoids_pair_enumeration_without_losing_matches(
    spark, monkeypatch
):
    # Synthetic lines that all contain the same passage.
    rng = random.Random(4)
    passage = generate_text(rng, 14)
    rows = [(n, f"{passage} {generate_text(rng, 8)}") for n in range(400)]
    pair_counts = []
    original_verified = line_dedup._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    result = remove_repeated_lines(make_df(spark, rows)).orderBy("doc_id")
    assert sum(pair_counts) < 40 * len(rows)
    expected = [list(removed) for *_, removed in brute_force_line_dedup(rows, 0.8)]
    assert collect_values(result, "removed_lines") == expected
    assert 0 < expected.count([0]) < len(rows) - 1


def test_batched_skewed_bucket_emits_each_edge_once(spark, monkeypatch, as_if_large):
    # Synthetic lines that all contain the same passage.
    rng = random.Random(4)
    passage = generate_text(rng, 20)
    rows = [(n, f"{generate_text(rng, 9)} {passage}") for n in range(48)]
    edges = []
    original_crowd_links = line_dedup._crowd_links

    def spy_crowd_links(*args):
        edges_df = original_crowd_links(*args)
        edges.extend(edges_df.collect())
        return edges_df

    monkeypatch.setattr(line_dedup, "MIN_PART_BYTES", 2_000_000)
    monkeypatch.setattr(line_dedup, "_CROWD_LINES", 0)
    monkeypatch.setattr(line_dedup, "_crowd_links", spy_crowd_links)
    result = remove_repeated_lines(make_df(spark, rows)).orderBy("doc_id")
    assert set(Counter(edges).values()) == {1}
    expected = [list(removed) for *_, removed in brute_force_line_dedup(rows, 0.8)]
    assert collect_values(result, "removed_lines") == expected


def test_edit_distance_upper_bound_is_tight_for_deleted_words_and_never_underestimates(
    spark,
):
    rng = random.Random(1)
    words = generate_text(rng, 20_000, syllables=5).split()
    with_deletions = " ".join(word for n, word in enumerate(words) if n % 10)
    short_pairs = [
        tuple("x" + "".join(rng.choices("ab😀 ", k=n % 15)) for _ in "ab")
        for n in range(600)
    ]
    pairs = [
        (" ".join(words), with_deletions),
        (with_deletions, " ".join(words)),
        *short_pairs,
    ]
    edits = line_dedup.edit_distance_upper_bound(F.col("a"), F.col("b")).alias("edits")
    bounds = collect_values(
        spark.createDataFrame(pairs, "a string, b string").select(edits), "edits"
    )
    assert bounds[:2] == [len(" ".join(words)) - len(with_deletions)] * 2
    for bound, (a, _), score in zip(
        bounds[2:], short_pairs, compute_edit_similarities(short_pairs), strict=True
    ):
        assert bound >= round((1 - score) * len(a))


def test_strips_common_prefix_and_suffix_before_comparing(spark):
    def strip_affixes(*texts):
        texts = [text[len(commonprefix(texts)) :][::-1] for text in texts]
        return [text[len(commonprefix(texts)) :][::-1] for text in texts]

    rng = random.Random(1)
    short_pairs = [
        tuple(
            "".join(rng.choices("a😀 ", [6, 1, 1], k=rng.randint(1, 17))) for _ in "ab"
        )
        for _ in range(600)
    ]
    # The insertion shifts all later words and chunks too far for the other fast paths to apply.
    prefix = generate_text(rng, 50)
    inserted = generate_text(rng, 300)
    suffix = generate_text(rng, 50_000)
    pairs = [*short_pairs, (f"{prefix} {suffix}", f"{prefix} {inserted} {suffix}")]
    a, b = F.col("a"), F.col("b")
    result = spark.createDataFrame(pairs, "a string, b string").select(
        line_dedup.strip_common_affixes(a, b).alias("rests"),
        within_edit_ratio(a, b, 0.2).alias("close"),
    )
    assert collect_values(result, "rests") == [strip_affixes(*pair) for pair in pairs]
    assert collect_values(result, "close") == [
        *(score >= 0.8 for score in compute_edit_similarities(short_pairs)),
        True,
    ]


def test_affix_filter_rejects_only_pairs_exceeding_max_edit_distance(spark):
    # The lines are synthetic; the long ones all contain the same passage.
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    dissimilar_cases = [
        (
            *(
                f"{generate_text(rng, n_prefix_words)} {passage} {generate_text(rng, n_suffix_words)}"
                for _ in "ab"
            ),
            100,
        )
        for n_prefix_words, n_suffix_words in [(40, 2), (2, 40)]
    ]
    pairs = []
    for _ in range(400):
        line = generate_text(rng, rng.randint(1, 20)) + "😀"
        variant = (
            generate_text(rng, rng.randrange(3))
            + line[rng.randrange(9) :]
            + "ሰ" * rng.randint(1, 4)
        )
        pairs += [(line, variant), (variant[::-1], line[::-1])]
    boundary_cases = [
        (*pair, distance)
        for pair, distance in zip(pairs, compute_edit_distances(pairs))
    ]
    df = spark.createDataFrame(
        dissimilar_cases + boundary_cases, "a string, b string, allowed int"
    )
    within_distance = line_dedup.affixes_within_edit_distance(
        *map(F.col, df.columns)
    ).alias("fit")
    assert collect_values(df.select(within_distance), "fit") == [False] * 2 + [
        True
    ] * len(boundary_cases)


def test_computes_sketches_only_for_lines_sharing_a_band(spark):
    # The lines are synthetic.
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200)) for _ in range(40)
    ]
    texts += [f"{text} again" for text in texts[:2]]
    rows = [(n, text, 1, len(text)) for n, text in enumerate(texts)]
    lines = spark.createDataFrame(
        rows, "line_hash long, line string, n long, length int"
    )
    _, sketches = line_dedup._build_bucket_index(
        scratch.materialize(lines), 3, 0.2, line_dedup.MIN_PART_BYTES
    )
    assert sorted(collect_values(sketches, "line_hash")) == [0, 1, 40, 41]


def test_empty_corpus(spark):
    assert remove_repeated_lines(make_df(spark, [])).count() == 0
