"""Cover trees and dual-tree maximum inner product search within a single task.

Each node is a point with a radius that covers all of its descendants. Its children form a net: they
include the node's own point, cover its points at half its radius and are separated by more than their
covering radius (Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor"). In high
dimensions such a net would contain nearly every point, so an intermediate level is inserted wherever
sixteen centres do not halve the radius. The search prunes node pairs as in Curtin and Ram, "Dual-tree
fast exact max-kernel search".
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from litdex.llm.batches import concat_ranges
from litdex.llm.cells import TopKBuffer, squared_norms
from litdex.llm.integer_vectors import ROUNDING_TOLERANCE, cast_for_exact_products

_MAX_CHILDREN = 16

# Nodes at this depth are never split, regardless of size, which bounds the tree's build time.
_MAX_DEPTH = 24

# Score leaves in batches that double in size up to this many points, so the pruning thresholds tighten early.
_MAX_POINTS_PER_STEP = 2_048
_MAX_SCORES_PER_STEP = 1 << 20


class Balls(NamedTuple):
    """Bounding balls, stored as centres (one per row) and radii."""

    centres: np.ndarray
    radii: np.ndarray

    def take(self, indices: np.ndarray | list[int]) -> "Balls":
        """Return the balls at the given indices."""
        return Balls(self.centres[indices], self.radii[indices])

    def ceilings(self, other: "Balls") -> np.ndarray:
        """Return pairwise upper bounds on the inner product between points in these balls and points in ``other``."""
        norms = np.sqrt(squared_norms(self.centres))
        other_norms = np.sqrt(squared_norms(other.centres))
        max_norm_products = np.outer(norms + self.radii, other_norms + other.radii)
        return (
            self.centres @ other.centres.T
            + max_norm_products * (1 + ROUNDING_TOLERANCE)
            - np.outer(norms, other_norms)
        )


class CoverTree:
    """A cover tree over one or more points, stored in flat arrays; node 0 is the root."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._order = np.arange(len(points))
        nodes = [(0, len(points), 0, 0)]
        radii = []
        first_children = []
        for start, end, centre, depth in nodes:
            members = self._order[start:end].copy()
            offsets = points[members] - points[centre]
            radii.append(np.sqrt(squared_norms(offsets).max()))
            first_children.append(len(nodes))
            if len(members) > leaf_size and radii[-1] > 0 and depth < _MAX_DEPTH:
                new_centres, assignments = _farthest_point_sample(
                    offsets, min(-(-len(members) // leaf_size), _MAX_CHILDREN)
                )
                self._order[start:end] = members[np.argsort(assignments, kind="stable")]
                spans = pairwise([start, *(start + np.bincount(assignments).cumsum())])
                nodes += [
                    (*span, child, depth + 1)
                    for span, child in zip(
                        spans, [centre, *members[new_centres]], strict=True
                    )
                ]
        self._starts, ends, centres, _ = np.array(nodes).T
        self._first_children = np.array(first_children)
        self.n_children = np.diff(first_children, append=len(nodes))
        self.sizes = ends - self._starts
        self.balls = Balls(points[centres], np.array(radii))

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the child node indices of all the given nodes."""
        return concat_ranges(self._first_children[nodes], self.n_children[nodes])

    def members(
        self, nodes: np.ndarray | list[int], counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the point indices under the given nodes, or only the ``counts`` lowest indices of each leaf."""
        return self._order[
            concat_ranges(
                self._starts[nodes], self.sizes[nodes] if counts is None else counts
            )
        ]


class DualTreeSearch:
    """Finds each query's top-k candidates, storing them in ``leaders`` and the number of scored pairs in ``n_scored``.

    Vectors must be integer-valued. Each query gets up to ``k`` candidates that meet its score threshold,
    skipping the candidate index given for it in ``excluded``.
    """

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        thresholds: np.ndarray,
        excluded: np.ndarray,
        k: int,
        leaf_size: int = 64,
    ):
        self.leaders = TopKBuffer(thresholds, k)
        self.n_scored = 0
        self._asking = CoverTree(queries, leaf_size)
        self._offered = CoverTree(candidates, leaf_size)
        self._queries, self._candidates = cast_for_exact_products(queries, candidates)
        self._excluded = excluded
        # Duplicate points have equal scores, so only the first k + 1 in a zero-radius leaf can reach the top k.
        sizes = self._offered.sizes
        self._n_eligible = np.where(
            self._offered.balls.radii > 0, sizes, sizes.clip(max=k + 1)
        )
        self._visit(0, np.array([0]))

    def _visit(self, query_node: int, nodes: np.ndarray) -> None:
        """Prune candidate nodes that cannot reach the query node's lowest threshold, then descend on the larger-radius side."""
        ball = self._asking.balls.take([query_node])
        members = self._asking.members([query_node])
        is_leaf = not self._asking.n_children[query_node]
        min_threshold = self.leaders.bars[members].min()
        while True:
            upper_bounds = ball.ceilings(self._offered.balls.take(nodes))[0]
            nodes = nodes[upper_bounds >= min_threshold]
            upper_bounds = upper_bounds[upper_bounds >= min_threshold]
            should_expand = (self._offered.n_children[nodes] > 0) & (
                is_leaf | (self._offered.balls.radii[nodes] >= ball.radii)
            )
            if not should_expand.any():
                break
            nodes = np.concatenate(
                [nodes[~should_expand], self._offered.children(nodes[should_expand])]
            )
        if is_leaf:
            self._score_leaves(members, nodes, upper_bounds)
        elif len(nodes):
            for child in self._asking.children([query_node]):
                self._visit(child, nodes)

    def _score_leaves(
        self, queries: np.ndarray, leaves: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Score leaves in descending order of upper bound until the rest fall below the lowest query threshold."""
        pending, batch_size = np.argsort(-upper_bounds), 1
        while len(
            pending := pending[
                upper_bounds[pending] >= self.leaders.bars[queries].min()
            ]
        ):
            counts = self._n_eligible[leaves[pending]]
            n_leaves = np.searchsorted(counts.cumsum(), batch_size) + 1
            points = self._offered.members(
                leaves[pending[:n_leaves]], counts[:n_leaves]
            )
            for chunk in np.array_split(
                points, len(points) * len(queries) // _MAX_SCORES_PER_STEP + 1
            ):
                self._score(queries, chunk)
            pending = pending[n_leaves:]
            batch_size = min(2 * len(points), _MAX_POINTS_PER_STEP)

    def _score(self, queries: np.ndarray, points: np.ndarray) -> None:
        scores = (self._queries[queries] @ self._candidates[points].T).astype(np.int64)
        is_allowed = self._excluded[queries, None] != points
        rows, columns = np.nonzero(
            (scores >= self.leaders.bars[queries, None]) & is_allowed
        )
        self.leaders.offer(queries[rows], points[columns], scores[rows, columns])
        self.n_scored += scores.size


def _farthest_point_sample(
    offsets: np.ndarray, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Run farthest-point sampling from a centre at the origin; return the added centres and each point's nearest centre."""
    origin_sq_dists = squared_norms(offsets)
    min_sq_dists = origin_sq_dists
    assignments = np.zeros(len(offsets), np.int64)
    centres = []
    while (
        len(centres) + 1 < max_centres
        and 4 * min_sq_dists.max() > origin_sq_dists.max()
    ):
        centres.append(min_sq_dists.argmax())
        new_sq_dists = (
            origin_sq_dists
            - 2 * (offsets @ offsets[centres[-1]])
            + origin_sq_dists[centres[-1]]
        )
        assignments[new_sq_dists < min_sq_dists] = len(centres)
        min_sq_dists = np.minimum(min_sq_dists, new_sq_dists)
    return centres, assignments
