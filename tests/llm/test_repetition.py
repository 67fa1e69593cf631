import random
from collections import Counter

from channelhouse.llm.repetition import RepetitionThresholds, evaluate_repetition
from tests.llm.corpora import make_df, make_edge_case_documents, generate_text, words
from tests.llm.plain import compute_repetition_counts, count_words_in_repeated_ngrams
from tests.support.rows import collect_unordered_rows, collect_rows

METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_covered_words longest_repeat"


def compute_expected_metrics(text):
    tokens, longest_repeat = words(text), 0
    while count_words_in_repeated_ngrams(tokens, longest_repeat + 1):
        longest_repeat += 1
    return (
        *compute_repetition_counts(text),
        count_words_in_repeated_ngrams(tokens, RepetitionThresholds.min_repeat),
        longest_repeat,
    )


def test_suffix_array_metrics_match_ngram_counting(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "é#\n", "<&>\n", " \n", "A\t"]
    rows = [
        (n, "".join(rng.choices(fragments[: 1 + n % 7], k=n % 90))) for n in range(300)
    ]
    rows += make_edge_case_documents(1_500)
    actual = collect_unordered_rows(
        evaluate_repetition(make_df(spark, rows)), "doc_id", *METRIC_COLUMNS.split()
    )
    assert actual == Counter(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_each_threshold_rejects_independently(spark):
    rng = random.Random(4)
    phrase = generate_text(rng, 10)
    passage = generate_text(rng, 120)
    texts = [
        generate_text(rng, 50),
        generate_text(rng, 49),
        "buy this now " * 100_000,
        " ".join(f"{phrase} {generate_text(rng, 15)}" for _ in range(8)),
        f"{passage} {generate_text(rng, 900)} {passage}",
        f"{phrase} {generate_text(rng, 200)} {phrase}",
        None,
    ]
    actual = (
        evaluate_repetition(make_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [
        True,
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert [row.base_failed for row in actual] == [
        False,
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert actual[2].longest_repeat == 299_997
    assert actual[3].covered_fraction == 0.4
    assert actual[4].repeat_spans == [(0, 120), (1020, 120)]


def test_empty_or_blank_corpus(spark):
    assert evaluate_repetition(make_df(spark, [])).count() == 0
    result = evaluate_repetition(make_df(spark, [(1, "\n")]))
    assert collect_rows(result, "covered_fraction", "repeat_spans", "kept") == [
        (0, [], False)
    ]
