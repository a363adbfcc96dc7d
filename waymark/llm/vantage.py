"""Vantage-point trees over 64-bit fingerprints.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces"
(1993). A split partitions points by whether they lie within a radius of its vantage point. By the
triangle inequality, a query only needs to visit a subtree if its own distance to the vantage point
is within the search radius of that subtree's distance range.

Hamming distances between unrelated fingerprints concentrate around their mean, so a search radius of
three bits would straddle most splits. But two fingerprints within ``d`` bits are within ``d // 2`` on one
of their halves, so each half gets its own tree, which measures distance on that half and prunes far better.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ALL_BITS = np.uint64(0xFFFFFFFF_FFFFFFFF)
HALF_MASKS = (np.uint64(0xFFFFFFFF_00000000), np.uint64(0x00000000_FFFFFFFF))
VANTAGE_TRIALS = 4


class Split(NamedTuple):
    """Child ``inner`` holds the points within ``radius`` on the ``mask`` bits; ``inner + 1`` holds the rest."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    reach: int
    inner: int


@dataclass(frozen=True)
class VantageTree:
    """A tree stored as splits keyed by node id. Node 0 is the root, and a node without a split is a leaf."""

    splits: dict[int, Split]

    @classmethod
    def fit(
        cls, points: np.ndarray, half: int, max_distance: int, leaf_size: int
    ) -> "VantageTree":
        """Split distinct points until no leaf has more than ``leaf_size``.

        The tree finds the pairs within ``max_distance`` that differ in at most ``max_distance // 2``
        bits of the given half.
        """
        splits: dict[int, Split] = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size:
                split = splits[node] = _find_best_split(
                    node_points, half, max_distance, 2 * len(splits) + 1
                )
                inside = (
                    np.bitwise_count((node_points ^ split.vantage) & split.mask)
                    <= split.radius
                )
                stack += [
                    (split.inner, node_points[inside]),
                    (split.inner + 1, node_points[~inside]),
                ]
        return cls(splits)

    def search(
        self, queries: np.ndarray, overlap: bool = True
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries that may have a neighbour in it.

        Without ``overlap``, a query is routed only to the leaf that would contain it.
        """
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and node in self.splits:
                vantage, mask, radius, search_radius, inner_node = self.splits[node]
                distances = np.bitwise_count((queries[indices] ^ vantage) & mask)
                search_radius = search_radius if overlap else 0
                stack.append((inner_node, indices[distances <= radius + search_radius]))
                stack.append(
                    (inner_node + 1, indices[distances + search_radius > radius])
                )
            elif len(indices):
                yield node, indices


def _find_best_split(
    points: np.ndarray, half: int, max_distance: int, inner_node: int
) -> Split:
    """Try a few vantage points at every radius and return the split with the fewest pairs to compare.

    Near-duplicates may match on the entire half, so splits on all bits, with the full search radius, are also tried.
    """
    vantages = points[:: -(len(points) // -VANTAGE_TRIALS)]
    best_split, min_cost = None, np.inf
    for mask, search_radius in (
        (HALF_MASKS[half], max_distance // 2),
        (ALL_BITS, max_distance),
    ):
        bins = np.bitwise_count((points ^ vantages[:, None]) & mask)
        bins = bins + 65 * np.arange(len(vantages))[:, None]
        inner_counts = (
            np.bincount(bins.ravel(), minlength=65 * len(vantages))
            .reshape(-1, 65)
            .cumsum(1)
        )
        radii = np.arange(65)
        inner_queries = inner_counts[:, np.minimum(radii + search_radius, 64)]
        outer_queries = len(points) - np.where(
            radii >= search_radius, inner_counts[:, radii - search_radius], 0
        )
        costs = (
            inner_counts * inner_queries + (len(points) - inner_counts) * outer_queries
        )
        costs = np.where(inner_counts < len(points), costs, np.inf)
        trial, radius = np.unravel_index(costs.argmin(), costs.shape)
        if costs[trial, radius] < min_cost:
            best_split = Split(
                vantages[trial], mask, int(radius), search_radius, inner_node
            )
            min_cost = costs.min()
    return best_split
