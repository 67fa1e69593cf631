import random
from collections import Counter

import pytest

from channelhouse.llm.identities import counterfactual_pairs
from channelhouse.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import make_df, make_edge_case_documents, generate_text
from tests.support.rows import collect_unordered_rows, collect_rows, collect_values


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    scored_df = score_toxicity(make_df(spark, list(enumerate(texts))), model)
    return collect_values(scored_df.orderBy("doc_id"), "score")


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where two identity groups appear only in toxic text."""
    rng = random.Random(1)
    rows = []
    for doc_id in range(600):
        group = rng.choice(
            ["gay", "muslim"] if doc_id % 4 == 0 else ["young", "tall", "new"]
        )
        adjective = (
            "kind"
            if doc_id % 4
            else rng.choice(["vile", "rotten", f"grub{generate_text(rng, 1)}"])
        )
        rows.append(
            (doc_id, f"{generate_text(rng, 20)}. That {group} neighbor is {adjective}.")
        )
    return make_df(spark, rows), make_labels_df(
        spark, [(n, int(n % 4 == 0)) for n in range(600)]
    )


def test_counterfactual_penalty_reduces_identity_bias_and_still_detects_insults(
    spark, biased
):
    neutral = ["I am a gay teacher.", "Our Muslim friends are coming."]
    insults = [
        "You are VILE!",
        "That christian neighbor is rotten.",
        "What a grubling.",
    ]
    baseline_model = train_toxicity_model(
        *biased, TrainingConfig(counterfactual_weight=0)
    )
    assert min(score_texts(spark, baseline_model, neutral)) > TOXICITY_THRESHOLD
    debiased_model = train_toxicity_model(*biased)
    scores = score_texts(
        spark, debiased_model, [*neutral, "I am a straight teacher.", *insults]
    )
    assert max(scores[:3]) < 0.05 and max(scores[:3]) - min(scores[:3]) < 0.01
    assert min(scores[3:]) > 0.8


def test_sampled_training_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, biased
):
    documents, labels = biased
    config = TrainingConfig(max_rows=200, max_pairs=50, max_features=6)
    model = train_toxicity_model(documents, labels, config)
    invalid_labels = make_labels_df(
        spark, [(None, 1), (1, None), (4, 0), *[(n, 1) for n in range(700, 900)]]
    )
    noisy_documents = (
        documents.union(documents)
        .union(make_df(spark, make_edge_case_documents()))
        .repartition(7)
    )
    assert (
        train_toxicity_model(
            noisy_documents, labels.union(labels).union(invalid_labels), config
        )
        == model
    )
    assert len(model.features) == 6


def test_counterfactual_pairs_swap_only_identity_terms(spark):
    pairs = counterfactual_pairs(
        make_df(spark, [(1, "Hush. A Muslim woman sang!"), (2, None)])
    )
    actual = set(collect_rows(pairs))
    assert {original for original, _ in actual} == {"a muslim woman sang"}
    assert {"a christian man sang", "a jewish girl sang"} < {
        swapped for _, swapped in actual
    }


def test_edge_case_rows_get_baseline_score_and_pass_filter_unchanged(spark):
    model = ToxicityModel(("vile ",), (9.0,), -4.0)
    clean = make_edge_case_documents()
    scores = collect_rows(score_toxicity(make_df(spark, clean), model))
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in clean
    )
    assert [score for _, score in scores] == pytest.approx(
        [0.018] * len(clean), abs=1e-4
    )
    documents = make_df(
        spark, [*clean, (None, "vile"), (9008, "fine " * 5_000 + "vile " * 100)]
    )
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.dtypes == documents.dtypes
    assert collect_unordered_rows(filtered_df, "doc_id", "text") == Counter(clean)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_model_without_positive_labels_predicts_non_toxic(spark, labels):
    model = train_toxicity_model(
        make_df(spark, [(1, None), (2, "a man")]), make_labels_df(spark, labels)
    )
    assert max(score_texts(spark, model, ["vile", None])) < TOXICITY_THRESHOLD
    assert score_toxicity(make_df(spark, []), model).count() == 0
