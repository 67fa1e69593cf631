import random

import pytest
from pyspark.sql import functions as F

from channelhouse.llm.language_model import Smoothing, score_documents
from tests.llm.corpora import make_df, make_edge_case_documents, generate_text
from tests.llm.plain import END_TOKEN, ReferenceNgramModel
from tests.support.rows import collect_rows


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_recursive_reference(spark, order):
    rng = random.Random(order)
    rows = [
        (n, generate_text(rng, rng.randrange(60), 1 + n % 2)) for n in range(80)
    ] + make_edge_case_documents(3000)
    smoothing = Smoothing(prior=2.0, floor=0.1)
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    model = ReferenceNgramModel(training_texts, order, smoothing)
    scores = score_documents(
        make_df(spark, rows), F.col("doc_id") % 3 != 0, order, smoothing, 2_000
    )

    def sort_rows(score_rows):
        return sorted(score_rows, key=lambda row: (str(row[0]), row[1]))

    expected = [
        pytest.approx(row) for row in sort_rows(model.row(*row) for row in rows)
    ]
    assert sort_rows(collect_rows(scores.drop("perplexity"))) == expected


def test_smoothed_probabilities_sum_to_one_for_any_history():
    model = ReferenceNgramModel(["a b a c", "b a b", "", "a"], 3, Smoothing(prior=1.5))
    for history in [
        (END_TOKEN,),
        (END_TOKEN, "a"),
        ("a", "b"),
        ("c", "c"),
        ("new", "a"),
    ]:
        tokens = [*model.vocabulary, "unseen"]
        assert sum(
            model.probability((*history, token)) for token in tokens
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_in_original_word_order(spark):
    sentence = "the clerk sells a cream to the old man"
    rows = [(n, sentence) for n in range(200)] + [
        (200, " ".join(sorted(sentence.split())))
    ]
    scores = score_documents(make_df(spark, rows), F.col("doc_id") < 199).filter(
        "doc_id >= 199"
    )
    original, reordered = scores.orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.score > original.base_score > reordered.score
    assert original.perplexity < 2


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained_scores = score_documents(
        make_df(spark, [(1, "a b"), (2, None)]), F.lit(None), order=2
    )
    assert sorted(collect_rows(untrained_scores)) == [
        (1, 3, 0, 0, 0, 0, 1),
        (2, 1, 0, 0, 0, 0, 1),
    ]
    assert score_documents(make_df(spark, []), F.lit(True), order=2).count() == 0
