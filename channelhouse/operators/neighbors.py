"""Approximate nearest neighbor search over sparse unit vectors by cosine similarity.

Each vector gets a weighted MinHash signature: a few of its dimensions, sampled by weight using
hash functions shared by all vectors, so similar vectors tend to have the same signature (Moulton
and Jiang, 2018). Sorting by signature puts them close together, and each vector is compared exactly
with those around it. New orderings are tried until the result converges. Each ordering costs one
sort, regardless of the number of vectors.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.operators.ranking import top_per_group
from channelhouse.scratch import materialize
from channelhouse.session import compute_num_tasks

BLOCK_SIZE = 512
_HASHES_PER_ORDERING = 8
_ORDERINGS_PER_ROUND = 4
_BLOCKS_PER_TASK = 256
_MATCHES_SCHEMA = "id string, neighbor string, similarity double"


def nearest_neighbors(
    vectors: DataFrame, k: int, tolerance: float = 0.002, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``k`` neighbors found for each vector: ``(id, neighbor, similarity, place)``.

    ``vectors`` is a materialized table of ``(id, indices, weights)``. Similarities are exact and
    positive. The search stops once the relative increase in their sum is within ``tolerance``.
    """
    n_blocks = math.ceil(vectors.count() / block_size)
    n_tasks = compute_num_tasks(
        vectors.sparkSession, n_blocks, _BLOCKS_PER_TASK // _ORDERINGS_PER_ROUND
    )
    top_k, total = None, 0.0
    for seed in count(0, _ORDERINGS_PER_ROUND):
        matches = _sort_by_orderings(
            vectors, range(seed, seed + _ORDERINGS_PER_ROUND), n_tasks
        ).mapInPandas(
            lambda batches: _search_adjacent_blocks(batches, k, block_size),
            _MATCHES_SCHEMA,
        )
        if top_k is not None:
            matches = matches.union(top_k.drop("place"))
        deduped = matches.groupBy("id", "neighbor").agg(
            F.max("similarity").alias("similarity")
        )
        top_k = materialize(
            top_per_group(deduped, ["id"], [F.desc("similarity"), "neighbor"], k)
        )
        prev_total = total
        total = top_k.agg(F.sum("similarity")).first()[0] or 0.0
        if total - prev_total <= tolerance * total:
            return top_k


def _sort_by_orderings(
    vectors: DataFrame, seeds: range, n_partitions: int
) -> DataFrame:
    """Sort the vectors by signature once per seed, breaking ties by hash to avoid hot keys."""

    def weighted_minhash(hash_index: Column) -> Column:
        def exponential_key(index: Column, weight: Column) -> Column:
            uniform = (F.hash("order", hash_index, index) + 2**31 + 0.5) / 2**32
            return F.struct(
                (-F.log(uniform) / weight**2).alias("time"), index.alias("index")
            )

        return F.array_min(F.zip_with("indices", "weights", exponential_key))["index"]

    sort_keys = ["order", "draws", "chance"]
    signature = F.transform(F.lit(list(range(_HASHES_PER_ORDERING))), weighted_minhash)
    return (
        vectors.withColumn("order", F.explode(F.lit(list(seeds))))
        .withColumns({"draws": signature, "chance": F.xxhash64("order", "id")})
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("id", "indices", "weights")
    )


def _search_adjacent_blocks(
    batches: Iterator[pd.DataFrame], k: int, block_size: int
) -> Iterator[pd.DataFrame]:
    """Compare the vectors in each block with each other and with the previous block."""
    prev_block = None
    for batch in batches:
        for start in range(0, len(batch), block_size):
            candidates = pd.concat([prev_block, batch[start : start + block_size]])
            yield _best_matches(candidates.drop_duplicates("id"), k)
            prev_block = candidates.tail(block_size)


def _best_matches(vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    indices, weights = (
        np.concatenate(vectors[name].to_list()) for name in ("indices", "weights")
    )
    unique_indices, columns = np.unique(indices, return_inverse=True)
    matrix = np.zeros((len(vectors), len(unique_indices)))
    matrix[np.repeat(np.arange(len(vectors)), vectors["indices"].map(len)), columns] = (
        weights
    )
    similarity = np.minimum(matrix @ matrix.T, 1.0)
    np.fill_diagonal(similarity, 0)
    k = min(k, len(vectors))
    query_idx = np.repeat(np.arange(len(vectors)), k)
    neighbor_idx = np.argpartition(-similarity, k - 1, axis=1)[:, :k].ravel()
    ids = vectors["id"].to_numpy()
    matches = {
        "id": ids[query_idx],
        "neighbor": ids[neighbor_idx],
        "similarity": similarity[query_idx, neighbor_idx],
    }
    return pd.DataFrame(matches)[matches["similarity"] > 0]
