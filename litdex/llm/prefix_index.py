"""A prefix-filtered inverted index for similarity threshold joins within a single task.

A suffix whose norm is too small to reach the threshold by itself need not be indexed. Partial scores are
accumulated over the postings, and a pair's suffix is scored only if the product of the two suffix norms
could make up the difference (Anastasiu and Karypis, "L2AP: fast cosine similarity search with
prefix L-2 norm bounds").
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from litdex.llm.integer_vectors import ROUNDING_TOLERANCE

# Adjacent dimensions are grouped into bands, each of which is indexed or omitted as a unit.
_MAX_BANDS = 16
_VALUES_PER_GATHER = 1 << 20


class Postings(NamedTuple):
    """Posting list for a range of dimensions: the indexed vectors' rows (``holders``) and their values in that range."""

    dimensions: slice
    holders: slice | np.ndarray
    values: np.ndarray


class PrefixIndex:
    """Index of integer-valued vectors, for queries whose score threshold is at least ``min_ratio`` times their norm.

    ``cuts`` holds each vector's indexed prefix length. Queries are multiplied with the
    ``postings``, which exclude suffixes and all-zero bands.
    """

    def __init__(self, vectors: np.ndarray, min_ratio: float):
        n_vectors, dimensions = vectors.shape
        self._edges = np.append(
            np.arange(0, dimensions, -(-dimensions // _MAX_BANDS)), dimensions
        )
        norms = self._suffix_norms(vectors)
        n_bands = (norms[:-1] >= min_ratio).sum(axis=0)
        self.cuts = self._edges[n_bands]
        self._longest = norms[0].max()

        # Sort by descending prefix length so that a dense band's rows form a contiguous slice, avoiding a gather.
        self._order = np.argsort(-n_bands)
        self._n_bands, self._omitted_norms = (
            n_bands[self._order],
            norms[n_bands, np.arange(n_vectors)][self._order],
        )
        vectors = vectors[self._order]
        self._tail = slice(self.cuts.min(), None)
        self._omitted = vectors[:, self._tail] * (
            np.arange(dimensions)[self._tail] >= self.cuts[self._order, None]
        )
        self.postings = list(self._invert(vectors))

    def probe(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, vector indices and exact scores for pairs whose bounds overlap the query's score range.

        ``is_eligible`` takes the query and vector indices of candidate pairs and returns a mask of those to keep.
        """
        partial_scores = np.zeros((len(self._order), len(queries)), queries.dtype)
        for dimensions, posting_rows, values in self.postings:
            partial_scores[posting_rows] += values @ queries[:, dimensions].T

        norms = self._suffix_norms(queries)
        tolerance = ROUNDING_TOLERANCE * self._longest * norms[0]
        upper_bounds = norms[self._n_bands]
        upper_bounds *= self._omitted_norms[:, None]
        upper_bounds += partial_scores
        rows, query_indices = np.divmod(
            np.flatnonzero(upper_bounds >= min_scores - tolerance), len(queries)
        )
        lower_bounds = (
            partial_scores[rows, query_indices]
            - self._omitted_norms[rows] * norms[self._n_bands[rows], query_indices]
        )
        is_candidate = (
            lower_bounds <= (max_scores + tolerance)[query_indices]
        ) & is_eligible(query_indices, self._order[rows])
        rows = rows[is_candidate]
        query_indices = query_indices[is_candidate]

        scores = partial_scores[rows, query_indices]
        query_suffixes = queries[:, self._tail]
        for chunk in np.array_split(
            np.arange(len(scores)),
            len(scores) * query_suffixes.shape[1] // _VALUES_PER_GATHER + 1,
        ):
            scores[chunk] += np.einsum(
                "ij,ij->i",
                self._omitted[rows[chunk]],
                query_suffixes[query_indices[chunk]],
            )
        return query_indices, self._order[rows], scores.astype(np.int64)

    def _suffix_norms(self, vectors: np.ndarray) -> np.ndarray:
        """Return suffix L2 norms, one row per starting band; the first row has the full norms and the last is zeros."""
        band_squared_norms = np.add.reduceat(
            np.square(vectors.T, dtype=float, order="C"), self._edges[:-1]
        )
        return np.sqrt(
            np.vstack(
                [band_squared_norms[::-1].cumsum(axis=0)[::-1], np.zeros(len(vectors))]
            )
        )

    def _invert(self, vectors: np.ndarray) -> Iterator[Postings]:
        """Yield posting lists, merging adjacent bands with the same vectors so that they need one matrix product."""
        is_indexed = np.logical_or.reduceat(vectors.T != 0, self._edges[:-1])
        is_indexed &= np.arange(len(is_indexed))[:, None] < self._n_bands
        boundaries = 1 + np.flatnonzero((is_indexed[1:] != is_indexed[:-1]).any(axis=1))
        for start, end in pairwise([0, *boundaries, len(is_indexed)]):
            dimensions = slice(self._edges[start], self._edges[end])
            posting_rows = np.flatnonzero(is_indexed[start])
            if len(posting_rows):
                posting_rows = (
                    slice(len(posting_rows))
                    if posting_rows[-1] < len(posting_rows)
                    else posting_rows
                )
                yield Postings(
                    dimensions, posting_rows, vectors[posting_rows, dimensions]
                )
