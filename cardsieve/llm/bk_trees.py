"""BK-trees over 64-bit values under Hamming distance (Burkhard and Keller, 1973).

A node has at most one child per distance. By the triangle inequality, a query at distance d from a
node can match only in subtrees with edge distances from d - radius to d + radius. Multiple trees
are stored contiguously in flat arrays, and are built and searched one level at a time.
"""

from collections.abc import Iterator

import numpy as np

from cardsieve.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    chunk_by_size,
)

# Maximum number of (query, node) pairs that a search holds in memory at once.
MAX_VISITS = 1 << 20
NO_PARENT = -1
# A node's edges are a bitset in which distance d is bit d - 1. Mask d selects the edges up to d.
_EDGE_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a tree per list of distinct values and return each value's parent index in its list.

    The first value is the root. The rest are inserted together, level by level. When several reach
    the same missing edge, the first becomes the child.
    """
    roots = offsets[offsets_to_parent_indices(offsets)]
    parents = np.full(len(values), NO_PARENT, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    nodes = roots[pending]
    while len(pending):
        edges = nodes * len(_EDGE_MASKS) + hamming(values[pending], values[nodes])
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices]
        parents[children] = nodes[first_indices] - roots[children]
        nodes = children[edge_indices]
        is_pending = pending != nodes
        pending = pending[is_pending]
        nodes = nodes[is_pending]
    return parents


class BKForest:
    """A searchable collection of BK-trees created by `build_trees`."""

    def __init__(
        self, values: np.ndarray, parents: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._values, self._bounds = values, offsets
        children = np.flatnonzero(parents != NO_PARENT)
        parent_nodes = (offsets[offsets_to_parent_indices(offsets)] + parents)[children]
        distances = hamming(values[children], values[parent_nodes])
        self._children = children[np.lexsort((distances, parent_nodes))]
        self._first_child = lengths_to_offsets(
            np.bincount(parent_nodes, minlength=len(values))
        )
        self._edges = np.zeros(len(values), np.uint64)
        np.bitwise_or.at(
            self._edges,
            parent_nodes,
            _EDGE_MASKS[distances] ^ _EDGE_MASKS[distances - 1],
        )

    def _children_up_to(self, nodes: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            self._edges[nodes] & _EDGE_MASKS.take(distances, mode="clip")
        )

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree within `radius`, yielding (queries, matched values) arrays."""
        for chunk in chunk_by_size(np.diff(self._bounds)[tree_ids], MAX_VISITS):
            active_queries = queries[chunk]
            nodes = self._bounds[tree_ids[chunk]]
            matches = []
            while len(nodes):
                distances = hamming(active_queries, self._values[nodes])
                is_match = distances <= radius
                matches.append(
                    np.stack([active_queries[is_match], self._values[nodes[is_match]]])
                )
                n_skipped = self._children_up_to(nodes, distances - radius - 1)
                n_to_visit = self._children_up_to(nodes, distances + radius) - n_skipped
                nodes = self._children[
                    concat_ranges(self._first_child[nodes] + n_skipped, n_to_visit)
                ]
                active_queries = np.repeat(active_queries, n_to_visit)
            yield tuple(np.concatenate(matches, axis=1))
