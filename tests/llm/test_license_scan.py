import random
import re
from collections import Counter

import pytest

from channelhouse.llm.license_scan import required_lsh_bands, scan_licenses
from channelhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    standard_notices,
    standard_templates,
)
from channelhouse.operators import skew
from tests.llm.corpora import make_df, make_edge_case_documents, generate_text
from tests.support.rows import collect_unordered_rows


def make_templates_df(spark, rows):
    return spark.createDataFrame(rows, "license_id string, text string")


@pytest.mark.parametrize("similarity", [0.25, 0.5, 0.9])
def test_lsh_band_count_is_minimal_for_false_negative_rate(similarity):
    n_bands = required_lsh_bands(similarity, 1e-4)
    band_miss_prob = 1 - similarity**2
    assert band_miss_prob**n_bands <= 1e-4 < band_miss_prob ** (n_bands - 1)


def test_detects_each_notice_with_correct_license_and_position(spark):
    rng = random.Random(1)
    rows, expected = make_edge_case_documents(), []
    for doc_id, (license_id, notice) in enumerate(standard_notices() * 3):
        offset = rng.randrange(7)
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, offset)} {notice.swapcase()}\n{generate_text(rng, doc_id % 4)}",
            )
        )
        expected.append(
            (doc_id, license_id, 1.0, offset, len(re.findall(r"\w+", notice)))
        )
    assert collect_unordered_rows(
        scan_licenses(make_df(spark, rows), standard_templates(spark))
    ) == Counter(expected)


def test_edited_notice_matches_agree_with_exact_containment(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LIST_BYTES", 0)
    rng = random.Random(2)
    templates = {f"license {n}": generate_text(rng, n).split() for n in (2, 6, 25, 60)}
    rows, expected = [], []
    for doc_id in range(200):
        license_id, template = rng.choice(list(templates.items()))
        edited = [word if rng.random() < 0.9 else "changed" for word in template]
        rows.append(
            (
                doc_id,
                " ".join(
                    [generate_text(rng, doc_id % 9), *edited, generate_text(rng, 5)]
                ),
            )
        )
        shingles = set(zip(template, template[1:]))
        if (
            containment := len(shingles & set(zip(edited, edited[1:]))) / len(shingles)
        ) >= 0.8:
            expected.append((doc_id, license_id, containment))
    licenses = [(name, " ".join(text)) for name, text in templates.items()]
    licenses = make_templates_df(
        spark, [*licenses, *licenses, ("none", None), ("one word", "changed")]
    )
    matches = scan_licenses(make_df(spark, rows), licenses)
    assert collect_unordered_rows(
        matches, "doc_id", "license_id", "containment"
    ) == Counter(expected)
    assert 50 < len(expected) < 180


def test_detects_adjacent_notices_and_ignores_scattered_words(spark):
    adjacent = "All rights reserved. Licensed under CC BY-NC 4.0."
    scattered = f"all rights {generate_text(random.Random(3), 30)} rights reserved"
    rows = [
        (1, adjacent),
        (1, adjacent),
        (2, scattered),
        (None, "All rights reserved.\n" * 3_000),
    ]
    matches = scan_licenses(make_df(spark, rows), standard_templates(spark))
    assert collect_unordered_rows(matches, "doc_id", "license_id") == {
        (1, ALL_RIGHTS_RESERVED): 1,
        (1, "CC-BY-NC-4.0"): 1,
        (None, ALL_RIGHTS_RESERVED): 3_000,
    }


def test_empty_tables(spark):
    assert scan_licenses(make_df(spark, []), standard_templates(spark)).count() == 0
    assert (
        scan_licenses(
            make_df(spark, [(1, "some text")]), make_templates_df(spark, [])
        ).count()
        == 0
    )
