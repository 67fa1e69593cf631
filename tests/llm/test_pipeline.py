import hashlib
import random

import pytest

import corpus_pipeline
from channelhouse.llm.tables import CORPUS_TABLES
from channelhouse.scratch import materialize
from tests.llm.corpora import make_df, make_edge_case_documents, generate_text
from tests.support.rows import collect_unordered_rows, collect_rows


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(**tables):
        for name, schema in CORPUS_TABLES.items():
            df = spark.createDataFrame(tables.get(name, []), schema)
            df.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_drops_expected_documents_and_handles_edge_cases(
    spark, write_corpus
):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 20)
    footer = "Share this page"
    words = generate_text(rng, 3_000).split()
    clean = {n: generate_text(rng, 60) for n in range(40)}
    toxic = {
        n: f"{generate_text(rng, 30)} vile {generate_text(rng, 30)} vile"
        for n in range(40, 52)
    }
    # The near-duplicate has different line breaks so that line deduplication leaves it intact.
    rewrapped = " ".join(words[:1_500]) + "\n" + " ".join(words[1_501:])
    stage_cases = {
        60: f"{generate_text(rng, 30)}\n{footer}",
        61: f"Own words\n{footer.upper()}!",
        62: clean[0],
        63: " ".join(words),
        64: rewrapped,
        65: f"{generate_text(rng, 30)} {benchmark_item}",
    }
    rows = [*(clean | toxic | stage_cases).items(), *make_edge_case_documents(3_000)]
    data_dir = write_corpus(
        documents=[(doc_id, text, None, None, None) for doc_id, text in rows],
        labels=[(doc_id, None, int(doc_id in toxic)) for doc_id in range(10, 50)],
        benchmark=[(1, benchmark_item)],
    )
    docs = make_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "1 AS rest"
    )
    input_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = collect_unordered_rows(docs, "doc_id"), materialize(
            stage(spark, docs, data_dir)
        )
        assert docs.dtypes == input_dtypes
        dropped_ids.append(
            {doc_id for (doc_id,) in input_ids - collect_unordered_rows(docs, "doc_id")}
        )
    assert dropped_ids == [
        set(toxic),
        {62, 9008, 9009, None},
        {64, 9002, 9003, None},
        {65},
    ]
    assert collect_rows(docs.filter("doc_id = 61"), "text", "n_chars") == [
        ("Own words", 9)
    ]

    encoded = corpus_pipeline.tokenize(spark, docs, data_dir)
    assert dict(collect_rows(encoded, "doc_id", "decoded_sha256")) == {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text in collect_rows(docs, "doc_id", "text")
    }


def test_drops_near_duplicates_with_small_edits_in_most_paragraphs(spark, write_corpus):
    # The documents and their edited copies are synthetic.
    rng = random.Random(2)

    def replace_random_words(paragraph, n_changes):
        words = paragraph.split()
        for index in rng.sample(range(len(words)), n_changes):
            words[index] = generate_text(rng, 1)
        return " ".join(words)

    clean = {
        n: "\n".join(generate_text(rng, size) for size in (40, 12, 25, 50, 110))
        for n in range(10)
    }
    toxic = {
        n: f"{generate_text(rng, 30)} vile {generate_text(rng, 30)} vile"
        for n in range(10, 20)
    }
    near_duplicates = {
        20
        + n: "\n".join(map(replace_random_words, clean[n].split("\n"), (0, 1, 1, 2, 2)))
        for n in clean
    }
    rows = (clean | toxic | near_duplicates).items()
    data_dir = write_corpus(
        documents=[(doc_id, text, None, None, None) for doc_id, text in rows],
        labels=[(doc_id, None, int(doc_id in toxic)) for doc_id, _ in rows],
    )
    encoded = corpus_pipeline.run(spark, data_dir)
    assert sorted(doc_id for (doc_id,) in collect_rows(encoded, "doc_id")) == list(
        clean
    )


def test_empty_corpus_runs_through_all_stages(spark, write_corpus):
    result = corpus_pipeline.run(spark, write_corpus())
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert result.count() == 0
