"""A decision tree that is fitted to a small table and applied as a column expression."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def fit_tree(
    features: pd.DataFrame, labels: np.ndarray, max_depth: int
) -> Split | bool:
    """Fit a tree by greedily minimizing Gini impurity, breaking ties by feature order."""
    best_split = None
    min_impurity = _gini_impurity(labels) - 1e-9
    for name in features if max_depth else ():
        column = features[name].to_numpy(float)
        values = np.unique(column)
        for threshold in (values[:-1] + values[1:]) / 2:
            is_low = column <= threshold
            if (
                impurity := _gini_impurity(labels[is_low])
                + _gini_impurity(labels[~is_low])
            ) < min_impurity:
                best_split = (name, float(threshold), is_low)
                min_impurity = impurity - 1e-9
    if best_split is None:
        return bool(2 * labels.sum() >= len(labels))
    name, threshold, is_low = best_split
    subtrees = (
        fit_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return Split(name, threshold, *subtrees)


def _gini_impurity(labels: np.ndarray) -> float:
    return labels.sum() * (1 - labels.mean()) if len(labels) else 0.0


def predict(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )
