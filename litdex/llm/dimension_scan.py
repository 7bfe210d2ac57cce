"""Maximum inner product search within one task, pruning candidates early on partial distances.

Vectors are mapped onto a unit sphere, where the largest inner product is the smallest distance, and
randomly rotated. The first ``d`` of ``D`` dimensions then account for about ``d / D`` of a squared
distance, so a candidate is pruned as soon as a hypothesis test on its partial distance rules it out
(Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and efficient
distance comparison operations"). Only the remaining candidates are scored exactly.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from litdex.llm.cells import TopKBuffer, to_matrix, squared_norms

# Probability that one test prunes a vector exactly at the search radius; it is much lower for closer vectors.
_SIGNIFICANCE_LEVEL = 0.01
_BLOCK_DIMENSIONS = 16
_CANDIDATES_PER_STEP = 256
_PAIRS_PER_STEP = 1 << 15

# Upper bound on float32 rounding error on the unit sphere.
ROUNDING_TOLERANCE = 1e-5

_VALUES_PER_GATHER = 1 << 20


@dataclass(frozen=True)
class Sphere:
    """A transform onto the rotated unit sphere; ``radius`` is the largest norm of any indexed vector."""

    radius: float
    rotation: np.ndarray

    @classmethod
    def random(cls, dimensions: int, radius: float, seed: int) -> "Sphere":
        """Sample a random rotation, with one extra dimension to compensate for differences in norm."""
        gaussian = np.random.default_rng(seed).normal(
            size=(dimensions + 1, dimensions + 1)
        )
        return cls(radius, np.linalg.qr(gaussian).Q)

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert lists to a float64 matrix, zero-padding or truncating them to the input dimensionality."""
        return to_matrix(vectors, len(self.rotation) - 1)

    def place_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Map indexed vectors onto the sphere."""
        scaled = vectors / self.radius
        extra_component = np.sqrt((1 - squared_norms(scaled)).clip(0))
        return (np.column_stack([scaled, extra_component]) @ self.rotation).astype(
            np.float32
        )

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Map queries onto the sphere, with the extra dimension set to zero before rotation."""
        return ((vectors / _lengths(vectors)[:, None]) @ self.rotation[:-1]).astype(
            np.float32
        )


class PruningScan:
    """Collects the top-k candidates for a block of queries in ``leaders``.

    Each query keeps up to ``k`` candidates that meet its minimum score, skipping the candidate index
    given in ``excluded``. ``n_offered`` counts the dimensions of all pairs compared so far, and
    ``n_read`` counts those actually read.
    """

    def __init__(
        self,
        sphere: Sphere,
        queries: np.ndarray,
        candidates: np.ndarray,
        min_scores: np.ndarray,
        excluded: np.ndarray,
        k: int,
    ):
        self.leaders = TopKBuffer(min_scores, k)
        self.n_offered = 0
        self.n_read = 0
        self._queries = queries
        self._candidates = candidates
        self._excluded = excluded
        self._points = sphere.place_queries(queries)
        self._top_score = sphere.radius * _lengths(queries)
        self._query_blocks = _split_column_blocks(self._points)
        self._blocks = _split_column_blocks(sphere.place_candidates(candidates))

    def probe(
        self, centroids: np.ndarray, list_ids: np.ndarray, min_similarity: np.ndarray
    ) -> None:
        """Scan the inverted lists that meet each query's ``min_similarity``, nearest first to shrink its radius early."""
        lists = np.unique(list_ids)
        similarity = self._points @ centroids[lists].T
        ranks = (-similarity).argsort(axis=1).argsort(axis=1)
        rounds = np.where(
            similarity >= min_similarity[:, None] - ROUNDING_TOLERANCE,
            np.ceil(np.log2(ranks + 1) / 2),
            -1,
        )
        for round_idx in range(int(rounds.max()) + 1):
            for list_idx in np.flatnonzero((rounds == round_idx).any(axis=0)):
                queries = np.flatnonzero(rounds[:, list_idx] == round_idx)
                members = np.flatnonzero(list_ids == lists[list_idx])
                for candidate_chunk in _split_into_chunks(
                    members, _CANDIDATES_PER_STEP
                ):
                    for query_chunk in _split_into_chunks(
                        queries, _PAIRS_PER_STEP // len(candidate_chunk)
                    ):
                        self._offer(query_chunk, candidate_chunk)

    def _offer(self, queries: np.ndarray, members: np.ndarray) -> None:
        squared_radii = 2 - 2 * self.leaders.bars[queries] / self._top_score[queries]
        blocks = [block[queries] for block in self._query_blocks], [
            block[members] for block in self._blocks
        ]
        rows, columns, n_read = prune_pairs(*blocks, squared_radii.astype(np.float32))
        is_eligible = self._excluded[queries[rows]] != members[columns]
        rows = queries[rows[is_eligible]]
        columns = members[columns[is_eligible]]
        self.leaders.offer(
            rows, columns, exact_scores(self._queries, rows, self._candidates, columns)
        )
        self.n_offered += len(queries) * len(members) * self._points.shape[1]
        self.n_read += n_read


def prune_pairs(
    queries: list[np.ndarray], candidates: list[np.ndarray], squared_radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the query and candidate indices of the pairs that pass every test against the query's radius.

    Points are given as column blocks, and each block is read only for pairs that passed the previous
    test. The third return value is the number of dimensions read.
    """
    first_ratio, *ratios = _critical_ratios(tuple(block.shape[1] for block in queries))
    sq_dists = (
        squared_norms(queries[0])[:, None]
        + squared_norms(candidates[0])
        - 2 * queries[0] @ candidates[0].T
    )
    rows, columns = np.nonzero(
        sq_dists <= (first_ratio * squared_radii + ROUNDING_TOLERANCE)[:, None]
    )
    n_read = sq_dists.size * queries[0].shape[1]
    sq_dists = sq_dists[rows, columns]
    for query_block, candidate_block, ratio in zip(
        queries[1:], candidates[1:], ratios, strict=True
    ):
        n_read += len(rows) * query_block.shape[1]
        sq_dists += squared_norms(
            query_block.take(rows, axis=0) - candidate_block.take(columns, axis=0)
        )
        passed = np.flatnonzero(
            sq_dists <= (ratio * squared_radii + ROUNDING_TOLERANCE).take(rows)
        )
        rows = rows.take(passed)
        columns = columns.take(passed)
        sq_dists = sq_dists.take(passed)
    return rows, columns, n_read


def exact_scores(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the inner product of each pair. Unlike a matrix product, this gives equal vectors equal scores."""
    n_chunks = len(rows) * queries.shape[1] // _VALUES_PER_GATHER + 1
    chunks = zip(
        np.array_split(rows, n_chunks), np.array_split(columns, n_chunks), strict=True
    )
    return np.concatenate(
        [
            (queries[row_idx] * candidates[col_idx]).sum(axis=1)
            for row_idx, col_idx in chunks
        ]
    )


def _split_column_blocks(points: np.ndarray) -> list[np.ndarray]:
    n_blocks = max(points.shape[1] // _BLOCK_DIMENSIONS, 1)
    return [
        np.ascontiguousarray(block)
        for block in np.array_split(points, n_blocks, axis=1)
    ]


@cache
def _critical_ratios(widths: tuple[int, ...]) -> list[float]:
    """Return the fraction of a squared distance that each block prefix exceeds with probability ``_SIGNIFICANCE_LEVEL``.

    After a random rotation that fraction follows a beta distribution, which is integrated numerically on a grid.
    """
    grid, ratios = np.linspace(0, 1, 4_097)[1:-1], []
    for prefix_dims in np.cumsum(widths[:-1]):
        log_density = (prefix_dims / 2 - 1) * np.log(grid) + (
            (sum(widths) - prefix_dims) / 2 - 1
        ) * np.log1p(-grid)
        cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
        ratios.append(
            float(
                grid[
                    np.searchsorted(
                        cumulative_mass, (1 - _SIGNIFICANCE_LEVEL) * cumulative_mass[-1]
                    )
                ]
            )
        )
    return [*ratios, 1.0]


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return np.array_split(values, -(-len(values) // size))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(squared_norms(vectors))
    return np.where(norms > 0, norms, 1)
