"""Test the built-in corpus queries on sample tables against Python and SQL reference results."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow.parquet as pq
import pytest

from channelhouse.llm import queries
from channelhouse.llm.byte_bpe import Vocabulary
from channelhouse.llm.definitions import REPEATED_PASSAGE_DIGESTS_SQL
from channelhouse.llm.language_model import Smoothing
from channelhouse.llm.license_templates import ALL_RIGHTS_RESERVED
from tests.llm.plain import (
    ReferenceNgramModel,
    hamming_distance,
    fingerprint,
    find_connected_components,
    compute_repetition_counts,
    make_tiktoken_encoder,
)
from tests.support.rows import collect_unordered_rows, collect_rows


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.001")


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def texts(sample):
    return read_column_by_id(sample, "documents", "text")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_language_model_scores(spark, sample, texts):
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    model = ReferenceNgramModel(
        [text for n, text in texts.items() if not held_out[n]], 3, Smoothing()
    )
    actual = sorted(
        collect_rows(queries.language_model_scores(spark, sample).drop("perplexity"))
    )
    assert [row[1] for row in actual] == list(held_out.values())
    expected = [pytest.approx(model.row(*row)) for row in texts.items()]
    assert [(row[0], *row[2:]) for row in actual] == expected


def test_page_main_texts_match_article_content(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = {}
    for page_id, page in read_column_by_id(data_dir, "pages", "html").items():
        parts = re.split(
            "</?(?:p|h1)>", page.split("<article>")[1].split("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        expected[page_id] = "\n".join(filter(None, blocks))
    assert (
        dict(collect_rows(queries.page_main_texts(spark, data_dir), "page_id", "text"))
        == expected
    )


def test_token_digests(spark, sample, texts):
    encode = make_tiktoken_encoder(Vocabulary.load(spark, queries.RANK_FILE))
    assert sorted(collect_rows(queries.token_digests(spark, sample))) == [
        (
            doc_id,
            len(encode(text)),
            sha256(" ".join(map(str, encode(text)))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]


def test_repetition_verdicts(spark, sample, texts):
    actual = sorted(queries.repetition_verdicts(spark, sample).collect())
    assert [row[:6] for row in actual] == [
        (n, *compute_repetition_counts(t)) for n, t in texts.items()
    ]
    for row in actual:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    outcomes = Counter((row.base_failed, row.kept) for row in actual)
    assert (
        outcomes[True, True] == 0
        and outcomes[False, False] <= 0.02 * outcomes[False, True]
    )


def test_benchmark_leaks_match_substring_search(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items, documents = (
        {n: " ".join(re.findall(r"\w+", text.lower())) for n, text in table.items()}
        for table in (
            read_column_by_id(data_dir, name, "text")
            for name in ("benchmark", "documents")
        )
    )
    leaked_ids = {
        n: [i for i, item in items.items() if item in text]
        for n, text in documents.items()
    }
    actual = collect_rows(
        queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated", "item_ids"
    )
    assert sorted(actual) == [(n, bool(ids), ids) for n, ids in leaked_ids.items()]
    assert any(leaked_ids.values())


def test_license_notices(spark, sample, texts):
    notices = {
        "All rights reserved": ALL_RIGHTS_RESERVED,
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under the GNU General Public License, version 3": "GPL-3.0",
        "under the MIT License": "MIT",
    }
    expected = {
        (n, name)
        for n, t in texts.items()
        for phrase, name in notices.items()
        if phrase in t
    }
    matches = queries.license_notices(spark, sample).filter("containment = 1")
    assert expected and set(collect_rows(matches, "doc_id", "license_id")) == expected


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    scores = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] >= 19 * confusion[0, 1]
    )


def test_near_duplicate_groups(spark, sample, texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    groups = find_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", groups[doc_id])
        for doc_id in texts
    ]
    assert (
        edges
        and sorted(collect_rows(queries.near_duplicate_groups(spark, sample)))
        == expected
    )


def test_repeated_passage_digests_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        expected = connection.sql(REPEATED_PASSAGE_DIGESTS_SQL).fetchall()
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert collect_unordered_rows(
        queries.repeated_passage_digests(spark, sample)
    ) == Counter(expected)
