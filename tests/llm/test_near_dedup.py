import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from channelhouse.llm.bk_trees import build_forest, search_forest
from channelhouse.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from channelhouse.llm.simhash import pigeonhole_masks
from channelhouse.operators import skew
from tests.llm.corpora import make_df, make_edge_case_documents, generate_text
from tests.llm.plain import (
    hamming_distance,
    fingerprint,
    find_connected_components,
    to_signed_int64,
)
from tests.support.rows import collect_unordered_rows, collect_rows


def flip_random_bits(rng, value, n_bits):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**11])
@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_similar_fingerprints_share_a_masked_key_at_any_corpus_size(
    n_fingerprints, max_distance
):
    rng = random.Random(1)
    masks = pigeonhole_masks(max_distance, n_fingerprints, 128)
    for diff_bits in (flip_random_bits(rng, 0, max_distance) for _ in range(2_000)):
        assert any(mask & diff_bits == 0 for mask in masks)
    assert n_fingerprints <= 128 * 2 ** max(hamming_distance(mask, 0) for mask in masks)


@pytest.mark.parametrize("radius", [0, 4, 31])
def test_forest_search_returns_same_tree_neighbors_within_radius(radius):
    rng = random.Random(radius)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    values = list(
        {
            flip_random_bits(rng, rng.choice(centers), rng.randrange(5))
            for _ in range(900)
        }
    )
    tree_ids = [rng.randrange(-1, 3) for _ in values]
    indexed_ids = [n for n, tree_id in enumerate(tree_ids) if tree_id < 2]
    forest = build_forest(
        np.array(tree_ids)[indexed_ids], np.array(values)[indexed_ids]
    )
    batches = search_forest(forest, np.array(tree_ids), np.array(values), radius)
    actual = [
        (probe, indexed_ids[node]) for batch in batches for probe, node in zip(*batch)
    ]
    assert sorted(actual) == [
        (a, b)
        for a in range(len(values))
        for b in indexed_ids
        if tree_ids[a] == tree_ids[b]
        and hamming_distance(values[a], values[b]) <= radius
    ]


def test_skewed_bucket_is_sharded_and_emits_sparse_edges_without_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LIST_BYTES", 0)
    rng = random.Random(2)
    values = list(
        {flip_random_bits(rng, 7, rng.choice([2, 2, 5, 30])) for _ in range(900)}
    )
    nodes = spark.createDataFrame(
        list(enumerate(values)), "doc_id long, fingerprint long"
    )
    edges = collect_rows(
        link_fingerprints(nodes, 4, shard_rows=150), "a.doc_id", "b.doc_id"
    )
    ids = range(len(values))
    pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(values[a], values[b]) <= 4
    ]
    assert find_connected_components(ids, edges) == find_connected_components(
        ids, pairs
    )
    assert len(edges) < len(pairs) / 8


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    rows = make_edge_case_documents(5_000)
    ids = iter(rng.sample(range(1_000), 120))
    for _ in range(4):
        mutated_words = generate_text(rng, 900).split()
        for _ in range(30):
            mutated_words[rng.randrange(900)] = rng.choice(["Changed", "changed"])
            rows.append((next(ids), " ".join(mutated_words)))
    nodes = [
        (n is None, n or 0, fingerprint(text), repr(text)) for n, text in set(rows)
    ]
    edges = [
        (a, b) for a, b in combinations(nodes, 2) if hamming_distance(a[2], b[2]) <= 4
    ]
    groups = find_connected_components(nodes, edges)
    assert any(hamming_distance(node[2], root[2]) > 4 for node, root in groups.items())
    assert collect_unordered_rows(
        find_near_duplicates(make_df(spark, rows), shard_rows=16)
    ) == Counter(
        (None if node[0] else node[1], node[2], None if root[0] else root[1])
        for node, root in groups.items()
    )


def test_keeps_one_unmodified_row_per_group(spark):
    rng = random.Random(4)
    duplicate_text, unique_text, null_id_text = (
        generate_text(rng, 50) for _ in range(3)
    )
    rows = [
        (2, duplicate_text),
        (2, duplicate_text),
        (3, f" {duplicate_text}\n"),
        (3, unique_text),
        (None, null_id_text),
    ]
    documents = make_df(spark, [*rows, (7, None), (8, "")])
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = [(2, duplicate_text), (3, unique_text), (None, null_id_text), (7, None)]
    assert collect_unordered_rows(deduplicated_df, "doc_id", "text") == Counter(
        expected
    )


def test_empty_corpus(spark):
    assert find_near_duplicates(make_df(spark, [])).count() == 0
