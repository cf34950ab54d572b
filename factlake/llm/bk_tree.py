"""Vectorized construction and search of Burkhard-Keller trees (BK-trees) over 64-bit fingerprints.

Each edge is labeled with the Hamming distance between parent and child, and every node in the
child's subtree is at that same distance from the parent. By the triangle inequality, a query at
distance ``d`` from a node only needs to follow edges labeled ``d - radius`` to ``d + radius``.

Multiple trees are concatenated in flat arrays, with their sizes in a separate array. Each tree's
first node is its root, and the indices in ``parents`` are relative to that root.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from factlake.llm.arrays import sizes_to_offsets, ranges

# Maximum number of (query, node) pairs compared per step.
_FRONTIER = 1 << 16

# An edge key is the parent index times this stride, plus the edge's distance.
_EDGE_STRIDE = 256


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each node's parent index (-1 for a root), as if the values were inserted in order.

    All pending values descend one level per iteration. When several map to the same new edge, the
    first becomes the child and the rest continue into its subtree.
    """
    roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    parents = np.full(len(values), -1, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    candidate_parents = roots[pending]
    while len(pending):
        edge_keys = candidate_parents * _EDGE_STRIDE + hamming(
            values[pending], values[candidate_parents]
        )
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        inserted = pending[first_indices]
        parents[inserted] = candidate_parents[first_indices] - roots[inserted]
        is_pending = pending != inserted[inverse]
        pending = pending[is_pending]
        candidate_parents = inserted[inverse][is_pending]
    return parents


def search_trees(
    values: np.ndarray,
    parents: np.ndarray,
    sizes: np.ndarray,
    queries: np.ndarray,
    query_tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-tree (query, node) index pairs within Hamming ``radius``."""
    roots = sizes_to_offsets(sizes)[:-1]
    child_ids = np.flatnonzero(parents >= 0)
    parent_ids = (np.repeat(roots, sizes) + parents)[child_ids]
    edge_keys = parent_ids * _EDGE_STRIDE + hamming(
        values[child_ids], values[parent_ids]
    )
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    child_ids = child_ids[order]

    stack = [(np.arange(len(queries)), roots[query_tree_ids])]
    while stack:
        query_ids, node_ids = stack.pop()
        if len(node_ids) > _FRONTIER:
            stack.append((query_ids[_FRONTIER:], node_ids[_FRONTIER:]))
            query_ids = query_ids[:_FRONTIER]
            node_ids = node_ids[:_FRONTIER]
        distances = hamming(queries[query_ids], values[node_ids])
        is_match = distances <= radius
        yield query_ids[is_match], node_ids[is_match]
        search_keys = node_ids * _EDGE_STRIDE + distances
        starts = np.searchsorted(edge_keys, search_keys - radius)
        counts = np.searchsorted(edge_keys, search_keys + radius, "right") - starts
        if counts.any():
            stack.append(
                (np.repeat(query_ids, counts), child_ids[ranges(starts, counts)])
            )
