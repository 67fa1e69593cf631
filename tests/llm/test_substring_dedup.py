import random
from collections import Counter

import pytest

from channelhouse.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpora import make_df, make_edge_case_documents, generate_text, words
from tests.support.rows import collect_rows


def brute_force_substring_dedup(rows, window):
    def iter_ngrams(doc_id, text):
        tokens = [] if doc_id is None else words(text)
        return enumerate(zip(*(tokens[offset:] for offset in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in iter_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in iter_ngrams(doc_id, text)
            if min_doc_ids[ngram] < doc_id
        ]
        removed = frozenset(
            start + offset for start in starts for offset in range(window)
        )
        remaining_words = [
            word for n, word in enumerate(words(text)) if n not in removed
        ]
        yield doc_id, len(words(text)), removed, " ".join(remaining_words)


@pytest.mark.parametrize("period", range(1, 30))
def test_difference_cover_spans_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1 + 1.5 * period**0.5


@pytest.mark.parametrize("window", [1, 4, 13, 20])
def test_anchor_based_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = generate_text(rng, 60).split()
    rows = make_edge_case_documents()
    # Use passages just below, at and above the window size, at every difference cover offset.
    for doc_id in rng.sample(range(1000), 150):
        start = rng.randrange(30)
        length = window + rng.choice([-1, 0, 0, 1, 9])
        excerpt = " ".join(passage[start : start + length])
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, doc_id % 11)} {excerpt}\t{generate_text(rng, doc_id % 3)}",
            )
        )
    actual = Counter(
        (
            doc_id,
            n,
            frozenset(s["start"] + k for s in spans for k in range(s["length"])),
            kept_text,
        )
        for doc_id, n, spans, kept_text in collect_rows(
            remove_repeated_passages(make_df(spark, rows), window, block_bytes=3_000)
        )
    )
    assert actual == Counter(brute_force_substring_dedup(rows, window))


def test_spans_are_merged_and_windows_respect_document_boundaries(spark):
    rows = [
        (1, "a b c d e"),
        (2, "x a b"),
        (3, "c d z a b c d e y"),
        (4, "a b c"),
        (5, "A b c"),
    ]
    result = remove_repeated_passages(
        make_df(spark, rows, partitions=1), window=3
    ).orderBy("doc_id")
    assert collect_rows(result, "removed_spans", "kept_text") == [
        ([], "a b c d e"),
        ([], "x a b"),
        ([{"start": 3, "length": 5}], "c d z y"),
        ([{"start": 0, "length": 3}], ""),
        ([], "A b c"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus(spark, rows):
    result = remove_repeated_passages(make_df(spark, rows))
    assert sorted(collect_rows(result)) == [(doc_id, 0, [], "") for doc_id, _ in rows]
