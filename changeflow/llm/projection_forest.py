"""A random projection forest that maps vectors to leaf nodes."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np

_MAX_SPLIT_ATTEMPTS = 8


@dataclass(frozen=True)
class Forest:
    """Random projection trees stored as flat arrays.

    Internal node ``i`` routes a vector to ``children[i, 1]`` if its projection exceeds ``cuts[i]``.
    Leaf IDs are negative and unique across all trees.
    """

    roots: list[int]
    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector in each tree."""
        nodes = np.tile(self.roots, (len(vectors), 1))
        for tree_nodes in nodes.T:
            while len(rows := np.flatnonzero(tree_nodes >= 0)):
                node_ids = tree_nodes[rows]
                is_above = (
                    np.einsum("ij,ij->i", vectors[rows], self.directions[node_ids])
                    > self.cuts[node_ids]
                )
                tree_nodes[rows] = self.children[node_ids, is_above.astype(int)]
        return nodes

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, those most likely to contain the query's neighbours first.

        The trees share one priority queue of unvisited branches, so the search continues in the
        tree where the query came closest to a split. A branch's cost is the sum of the squared
        distances to the splitting hyperplanes crossed to reach it.
        """
        queue = [(0.0, root) for root in self.roots]
        heapify(queue)
        while queue:
            cost, node = heappop(queue)
            while node >= 0:
                margin = float(self.directions[node] @ query - self.cuts[node])
                left, right = self.children[node].tolist()
                node, sibling = (right, left) if margin > 0 else (left, right)
                heappush(queue, (cost + margin * margin, sibling))
            yield node


def build_forest(sample: np.ndarray, trees: int, min_leaf: int, seed: int) -> Forest:
    """Recursively split ``sample`` at the median, keeping at least ``min_leaf`` rows on each side.

    Each split projects onto the line through two random rows, so it adapts to the data.
    """
    rng = np.random.default_rng(seed)
    directions, thresholds, children = [], [], []
    n_leaves = 0

    def build_subtree(rows: np.ndarray) -> int:
        nonlocal n_leaves
        for _ in range(_MAX_SPLIT_ATTEMPTS if len(rows) >= 2 * min_leaf else 0):
            first, second = rows[rng.integers(len(rows), size=2)]
            direction = (first - second) / (np.linalg.norm(first - second) or 1)
            projected = rows @ direction
            lower, upper = np.sort(projected)[len(rows) // 2 - 1 :][:2]
            threshold = (lower + upper) / 2
            if lower < threshold < upper:
                child_ids = build_subtree(rows[projected < threshold]), build_subtree(
                    rows[projected > threshold]
                )
                directions.append(direction)
                thresholds.append(threshold)
                children.append(child_ids)
                return len(thresholds) - 1
        n_leaves += 1
        return -n_leaves

    roots = [build_subtree(sample) for _ in range(trees)]
    return Forest(roots, np.array(directions), np.array(thresholds), np.array(children))
