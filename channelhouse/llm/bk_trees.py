"""A forest of BK-trees over 64-bit fingerprints, stored in flat arrays.

Each edge is labeled with the Hamming distance from the parent to every node in the child's subtree.
By the triangle inequality, a probe at distance d from a node only needs to follow edges labeled
d - radius through d + radius.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from channelhouse.llm.batches import positions_within_segments

# Edge ID = parent * _EDGES_PER_NODE + distance. Searches stay within the parent's ID range.
_EDGES_PER_NODE = 128
_ROOT = -1
_PROBE_BATCH_SIZE = 512


class BKForest(NamedTuple):
    """Parallel arrays holding each node's tree ID, fingerprint and incoming edge ID."""

    trees: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray


def _hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_forest(tree_ids: np.ndarray, fingerprints: np.ndarray) -> BKForest:
    """Build all trees level by level. If nodes collide on an edge, the first becomes the child."""
    edges = np.full(len(tree_ids), _ROOT)
    pending = np.arange(len(tree_ids))
    subtree_ids = tree_ids
    while len(pending):
        _, first_indices, group_ids = np.unique(
            subtree_ids, return_index=True, return_inverse=True
        )
        parents = pending[first_indices][group_ids]
        pending, parents = pending[pending != parents], parents[pending != parents]
        distances = _hamming_distances(fingerprints[pending], fingerprints[parents])
        edges[pending] = subtree_ids = parents * _EDGES_PER_NODE + distances
    return BKForest(tree_ids, fingerprints, edges)


def search_forest(
    forest: BKForest, tree_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree, yielding batches of (probe, node) indices within ``radius``."""
    children = np.argsort(forest.edges)
    edges = forest.edges[children]
    roots = np.flatnonzero(forest.edges == _ROOT)
    roots = roots[np.argsort(forest.trees[roots])]
    valid_probes = np.flatnonzero(np.isin(tree_ids, forest.trees[roots]))
    for start in range(0, len(valid_probes), _PROBE_BATCH_SIZE):
        probes = valid_probes[start : start + _PROBE_BATCH_SIZE]
        nodes = roots[np.searchsorted(forest.trees[roots], tree_ids[probes])]
        while len(probes):
            distances = _hamming_distances(
                fingerprints[probes], forest.fingerprints[nodes]
            )
            yield probes[distances <= radius], nodes[distances <= radius]
            edge_offsets = nodes * _EDGES_PER_NODE
            first = np.searchsorted(
                edges, edge_offsets + np.maximum(distances - radius, 0)
            )
            counts = (
                np.searchsorted(edges, edge_offsets + distances + radius, "right")
                - first
            )
            probes = np.repeat(probes, counts)
            nodes = children[
                np.repeat(first, counts) + positions_within_segments(counts)
            ]
