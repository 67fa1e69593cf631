"""Count item co-occurrences without exploding each basket into pairs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits the size of the matrices a task holds in memory (8 bytes per cell).
_MAX_MATRIX_CELLS = 4_000_000


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Aggregate ``(scope, items, weight)`` baskets into ``(scope, item_a, item_b, weight)``.

    ``items`` must be a non-empty array of distinct names. For each ``scope`` and pair with
    ``item_a <= item_b``, the result sums the weights of the baskets containing both items. The row
    pairing an item with itself therefore holds that item's total weight.

    Each task computes the weighted Gram matrix of a batch's basket-by-item matrix and emits one
    partial count per pair, regardless of basket size or how many baskets contain the pair.
    """
    schema = "scope string, item_a string, item_b string, weight bigint"
    partial_counts = baskets.select("scope", "items", "weight").mapInPandas(
        _count_batches, schema
    )
    return partial_counts.groupBy("scope", "item_a", "item_b").agg(
        F.sum("weight").alias("weight")
    )


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for scope, baskets in batch.groupby("scope"):
            yield from _count_baskets(scope, baskets)


def _count_baskets(scope: str, baskets: pd.DataFrame) -> Iterator[pd.DataFrame]:
    item_codes, names = pd.factorize(
        np.concatenate(baskets["items"].to_list()), sort=True
    )
    if (
        len(baskets) > 1
        and max(len(baskets), len(names)) * len(names) > _MAX_MATRIX_CELLS
    ):
        mid = len(baskets) // 2
        yield from _count_baskets(scope, baskets.iloc[:mid])
        yield from _count_baskets(scope, baskets.iloc[mid:])
        return
    incidence = np.zeros((len(baskets), len(names)))
    incidence[
        np.repeat(np.arange(len(baskets)), baskets["items"].map(len)), item_codes
    ] = 1
    cooccurrence = np.triu((incidence.T * baskets["weight"].to_numpy()) @ incidence)
    a, b = np.nonzero(cooccurrence)
    weights = cooccurrence[a, b].astype(np.int64)
    yield pd.DataFrame(
        {"scope": scope, "item_a": names[a], "item_b": names[b], "weight": weights}
    )
