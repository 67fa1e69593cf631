"""Tests comparing skew-safe operators with brute-force results. One hot key has half the rows."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelhouse.operators import cooccurrence
from channelhouse.operators.frames import collect_at_most, union_batches
from channelhouse.operators.graphs import connected_components, page_rank, trace_roots
from channelhouse.operators.neighbors import nearest_neighbors
from channelhouse.operators.ranking import top_per_group, top_with_total
from channelhouse.operators.sequences import (
    OrderedGroups,
    apply_by_group_size,
    exact_medians,
)
from channelhouse.operators.skew import join_many_to_many, lookup
from channelhouse.scratch import materialize
from tests.support.brute_force import solve_page_rank
from tests.support.rows import collect_unordered_rows, collect_rows, collect_values

KEYS = (
    ["hot"] * 400 + ["warm"] * 150 + [None] * 60 + [f"key {n % 70}" for n in range(190)]
)
ROWS = [(key, turn, random.Random(turn).randrange(20)) for turn, key in enumerate(KEYS)]


@pytest.fixture
def skewed(spark, as_if_large):
    shuffled = random.Random(0).sample(ROWS, len(ROWS))
    df = spark.createDataFrame(shuffled, "key string, turn int, amount int")
    return df.repartition(8, "turn")


def group_rows_by_key():
    """Return each key with its (turn, amount) pairs, ordered by turn."""
    grouped = defaultdict(list)
    for key, turn, amount in ROWS:
        grouped[key].append((turn, amount))
    return grouped.items()


def max_partition_fraction(df):
    sizes = Counter(
        collect_values(df.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_group(skewed, settings, threshold):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    top_df = top_per_group(skewed, ["key"], [F.desc("turn")], 3)
    assert collect_unordered_rows(top_df, "key", "turn", "place") == Counter(
        (key, turn, rank)
        for key, rows in group_rows_by_key()
        for rank, (turn, _) in enumerate(rows[::-1][:3], 1)
    )


def test_top_with_total_includes_dropped_rows_in_total(skewed):
    top_df = top_with_total(skewed, ["key"], ["turn"], 2, "amount")
    assert collect_unordered_rows(top_df, "turn", "group_total") == Counter(
        (turn, sum(amount for _, amount in rows))
        for _, rows in group_rows_by_key()
        for turn, _ in rows[:2]
    )


@pytest.mark.parametrize("sliced", [True, False])
@pytest.mark.parametrize("reach", [1, 150])
def test_neighbors_are_found_across_slices(skewed, sliced, reach):
    neighbors_df = OrderedGroups(["key"], ["turn"], sliced).with_neighbors(
        skewed,
        behind={
            "before": lambda window: F.sum("amount").over(
                window.rowsBetween(-reach, -1)
            )
        },
        ahead={"after": F.lead("turn").over},
        reach=reach,
        where=F.col("before") > 5 * reach,
    )
    expected = Counter()
    for _, rows in group_rows_by_key():
        for index, (turn, _) in enumerate(rows):
            preceding_sum = sum(
                amount for _, amount in rows[max(index - reach, 0) : index]
            )
            next_turn = rows[index + 1][0] if index + 1 < len(rows) else None
            if preceding_sum > 5 * reach:
                expected[turn, preceding_sum, next_turn] += 1
    assert collect_unordered_rows(neighbors_df, "turn", "before", "after") == expected


@pytest.mark.parametrize("sliced", [True, False])
def test_running_totals(skewed, sliced):
    totals_df = OrderedGroups(["key"], ["turn"], sliced).with_running_total(
        skewed, F.col("amount")
    )
    expected = Counter()
    for _, rows in group_rows_by_key():
        turns, amounts = zip(*rows)
        expected.update(
            zip(turns, itertools.accumulate(amounts), itertools.repeat(sum(amounts)))
        )
    assert (
        collect_unordered_rows(totals_df, "turn", "running_total", "group_total")
        == expected
    )


@pytest.mark.parametrize("max_hot_keys", [512, 1])
def test_hot_groups_are_split_across_partitions(skewed, monkeypatch, max_hot_keys):
    for module in ("skew", "sequences"):
        monkeypatch.setattr(
            f"channelhouse.operators.{module}.MAX_HOT_KEYS", max_hot_keys
        )

    def add_row_numbers(df, ordered_groups):
        return ordered_groups.with_running_total(df, F.lit(1))

    numbered_df = apply_by_group_size(skewed, ["key"], ["turn"], add_row_numbers)
    assert collect_unordered_rows(numbered_df, "turn", "running_total") == Counter(
        (turn, row_number)
        for _, rows in group_rows_by_key()
        for row_number, (turn, _) in enumerate(rows, 1)
    )
    assert (
        max_partition_fraction(
            numbered_df.filter(F.col("group_total") == KEYS.count("hot"))
        )
        < 0.8
    )


def test_exact_medians(skewed):
    assert collect_unordered_rows(exact_medians(skewed, ["key"], "amount")) == Counter(
        (key, statistics.median(amount for _, amount in rows), len(rows))
        for key, rows in group_rows_by_key()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, skewed, how):
    labels = [("hot", 1), ("hot", 2), ("key 3", 3), (None, 4), ("unused", 5)]
    lookup_df = spark.createDataFrame(labels, "key string, label int")
    assert collect_unordered_rows(
        lookup(skewed, lookup_df, ["key"], how)
    ) == collect_unordered_rows(skewed.join(lookup_df, "key", how))


def test_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(800, numPartitions=8).select(
        (F.col("id") / 1000).cast("int").alias("key")
    )
    lookup_df = spark.createDataFrame([(0, "label")], "key bigint, label string")
    assert max_partition_fraction(df.join(lookup_df, "key")) == 1
    assert max_partition_fraction(lookup(df, lookup_df, ["key"], "inner")) <= 0.5
    assert lookup(df, lookup_df, ["key"], "inner").count() == 800


def test_many_to_many_join_matches_plain_join_with_skew_on_either_or_both_sides(
    spark, skewed
):
    keys = ["warm"] * 9 + ["key 3"] * 9 + ["hot", "key 4", None]
    right_df = spark.createDataFrame(list(enumerate(keys)), "label int, key string")
    assert collect_unordered_rows(
        join_many_to_many(skewed, right_df, ["key"])
    ) == collect_unordered_rows(skewed.join(right_df, "key"))


@pytest.mark.parametrize("max_cells", [4_000_000, 60])
def test_pair_counts(spark, monkeypatch, max_cells):
    monkeypatch.setattr(cooccurrence, "_MAX_MATRIX_CELLS", max_cells)
    rng = random.Random(0)
    names = [*"abcXYZ", "ﬁ", "😀"]
    baskets = [
        (rng.choice("pq"), rng.sample(names, rng.randint(1, 8)), rng.randint(1, 3))
        for _ in range(100)
    ]
    expected = Counter()
    for scope, items, weight in baskets:
        for pair in itertools.combinations_with_replacement(sorted(items), 2):
            expected[scope, *pair] += weight
    df = spark.createDataFrame(
        baskets, "scope string, items array<string>, weight bigint"
    )
    assert {
        row[:3]: row[3] for row in collect_rows(cooccurrence.count_pairs(df))
    } == expected


def test_trace_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = {node: node - 1 for node in range(1, 40)}
    star = {node: 7 for node in range(100, 150)}
    cycles = {200: 200, 201: 202, 202: 203, 203: 201, 204: 203}
    edges_df = spark.createDataFrame(
        [*(chain | star | cycles).items()], "node int, parent int"
    )
    expected = [(node, 0, node) for node in chain] + [(node, 0, 8) for node in star]
    assert collect_unordered_rows(trace_roots(edges_df)) == Counter(expected)


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(40), 40)
    star = [(150, leaf) for leaf in range(100, 150)]
    edges = [*itertools.pairwise(path), *star, *star, (200, 200)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 151)
    ]
    assert collect_unordered_rows(components_df) == Counter(expected)


def test_page_rank_matches_reference_solution(spark):
    rng = random.Random(0)
    weights = Counter((rng.randrange(12), rng.randrange(18)) for _ in range(40))
    out_degrees = Counter(source for source, _ in weights.elements())
    edges_df = spark.createDataFrame(
        [(*edge, weight / out_degrees[edge[0]]) for edge, weight in weights.items()],
        "source bigint, target bigint, share double",
    )
    nodes_df = spark.range(20).toDF("node")
    ranks_df = page_rank(nodes_df, materialize(edges_df), tolerance=1e-7)
    expected = solve_page_rank(range(20), weights)
    assert dict(collect_rows(ranks_df)) == pytest.approx(expected, abs=1e-7)


def test_nearest_neighbors_are_near_optimal_with_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    dense = rng.random((900, 24)) * (rng.random((900, 24)) < 0.2)
    dense[:, 0] += dense.sum(axis=1) == 0
    dense[:300] = dense[0]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        [
            (str(n), row.nonzero()[0].tolist(), row[row > 0].tolist())
            for n, row in enumerate(dense)
        ],
        "id string, indices array<int>, weights array<double>",
    )
    neighbors = collect_rows(
        nearest_neighbors(materialize(vectors_df), 5, block_size=16)
    )

    similarities = dense @ dense.T
    np.fill_diagonal(similarities, 0)
    assert (
        len({(query_id, neighbor_id) for query_id, neighbor_id, _, _ in neighbors})
        == len(neighbors)
        <= 5 * len(dense)
    )
    expected = [
        similarities[int(query_id), int(neighbor_id)]
        for query_id, neighbor_id, _, _ in neighbors
    ]
    assert [similarity for _, _, similarity, _ in neighbors] == pytest.approx(expected)
    optimality_gap = 1 - sum(expected) / np.sort(similarities)[:, -5:].sum()
    assert optimality_gap <= 0.02


def test_union_batches_aligns_columns_by_name_and_keeps_duplicates(spark):
    first_df = spark.sql("SELECT 1 a, 2 b")
    second_df = spark.sql("SELECT 3 b")
    assert collect_unordered_rows(union_batches(first_df, second_df, first_df)) == {
        (1, 2): 2,
        (None, 3): 1,
    }


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
