"""Array-backed BK-trees over 64-bit integers, so a task can build and search many trees at once."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from textmill.llm.batches import concat_ranges

NUM_DISTANCES = 65
MAX_FRONTIER = 1 << 16


class Forest(NamedTuple):
    """BK-trees where node ``i`` has ``values[i]`` and parent edge ``edges[i] = parent * 65 + distance``.

    The distance is the Hamming distance to the parent. A root's edge is -1.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray, roots: np.ndarray) -> "Forest":
        """Build the trees level by level, inserting ``values[i]`` under node ``roots[i]``."""
        edges = np.full(len(values), -1)
        pending = np.flatnonzero(roots != np.arange(len(values)))
        parents = roots[pending]
        while len(pending):
            candidate_edges = parents * NUM_DISTANCES + hamming_distance(
                values[pending], values[parents]
            )
            unique_edges, first_idx, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edges[pending[first_idx]] = unique_edges
            parents = pending[first_idx][inverse]
            pending, parents = pending[parents != pending], parents[parents != pending]
        return cls(values, edges)

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and node indices of matches within ``radius``, in bounded batches.

        Prunes by the triangle inequality: only edges whose distance is within ``radius`` of the
        query-to-node distance can lead to a match.
        """
        children = np.argsort(self.edges)
        edges = self.edges[children]
        stack = [(np.arange(len(queries)), roots)]
        while stack:
            query_idx, nodes = stack.pop()
            if len(query_idx) > MAX_FRONTIER:
                stack.append((query_idx[MAX_FRONTIER:], nodes[MAX_FRONTIER:]))
                query_idx, nodes = query_idx[:MAX_FRONTIER], nodes[:MAX_FRONTIER]
            distance = hamming_distance(queries[query_idx], self.values[nodes])
            yield query_idx[distance <= radius], nodes[distance <= radius]
            low, high = (
                np.searchsorted(
                    edges,
                    nodes * NUM_DISTANCES + np.clip(distance + delta, 0, NUM_DISTANCES),
                )
                for delta in (-radius, radius + 1)
            )
            if (high > low).any():
                stack.append(
                    (
                        np.repeat(query_idx, high - low),
                        children[concat_ranges(low, high - low)],
                    )
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_spanning_forest(
    values: np.ndarray, matches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Reduce ``matches`` to fewer than ``len(values)`` edges with the same components, by union-find."""
    roots = np.arange(len(values))
    for left, right in matches:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((ancestors := roots[roots]) != roots).any():
                roots = ancestors
    is_child = roots != np.arange(len(values))
    return [values[is_child], values[roots[is_child]]]
