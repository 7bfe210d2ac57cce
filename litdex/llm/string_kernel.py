"""The gap-weighted subsequence kernel between words (Lodhi et al., "Text classification using string kernels").

Similarity is based on the three-character subsequences that two words share, including their boundary
markers. Each skipped character down-weights an occurrence, which makes the kernel robust to inserted,
repeated or deleted characters. Occurrences with more than two skips are pruned, so the cost is linear
in word length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from litdex.llm.batches import concat_ranges, find_runs

_DECAY = 0.6
_MAX_SKIPS = 2
_SKIP_PAIRS = [
    (first, second)
    for first in range(_MAX_SKIPS + 1)
    for second in range(_MAX_SKIPS + 1 - first)
]

# Raising the cosine similarity to this power keeps it a valid kernel and suppresses weak matches.
_POWER = 3

# Smaller values are treated as zero for sparsity, so most words match only a few landmarks.
_MIN_KERNEL_VALUE = 0.01


class SparseEntries(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class LandmarkIndex:
    """An inverted index from subsequences to landmark words, for comparing them with many other words."""

    def __init__(self, words: Sequence[bytes]):
        self.words = list(words)
        word_ids, hashes, weights = _hash_subsequences(self.words)
        order = np.argsort(hashes, kind="stable")
        self._owners = word_ids[order]
        self._weights = weights[order]
        self._codes, self._starts, self._counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )

    def kernel(self, words: Sequence[bytes]) -> SparseEntries:
        """Return the kernel matrix between a batch of a few thousand ``words`` (rows) and the landmarks (columns)."""
        word_ids, hashes, weights = _hash_subsequences(words)
        slots = np.searchsorted(self._codes, hashes).clip(0, len(self._codes) - 1)
        matches = np.flatnonzero(self._codes[slots] == hashes)
        counts = self._counts[slots[matches]]
        n_landmarks = len(self.words)
        postings = concat_ranges(self._starts[slots[matches]], counts)
        flat_indices = (word_ids[matches] * n_landmarks).repeat(counts) + self._owners[
            postings
        ]
        cosines = np.bincount(
            flat_indices, weights[matches].repeat(counts) * self._weights[postings]
        )
        nonzero = np.flatnonzero(cosines > _MIN_KERNEL_VALUE ** (1 / _POWER))
        return SparseEntries(
            *np.divmod(nonzero.astype(np.int32), n_landmarks),
            cosines[nonzero].astype(np.float32) ** _POWER,
        )

    def whitening(self) -> np.ndarray:
        """Return the Nystroem map from kernel values to features: the inverse square root of the landmark Gram matrix."""
        gram = np.zeros((len(self.words), len(self.words)))
        rows, columns, values = self.kernel(self.words)
        gram[rows, columns] = values
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_significant = eigenvalues > _MIN_KERNEL_VALUE
        return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _hash_subsequences(words: Sequence[bytes]) -> SparseEntries:
    """Encode each word as an L2-normalised sparse vector over 32-bit hashes of its subsequences."""
    padded = [f" {word.decode(errors='replace')} " for word in words]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_ids = np.arange(len(words), dtype=np.uint64).repeat(
        [len(word) for word in padded]
    )
    entries = []
    for first_skip, second_skip in _SKIP_PAIRS:
        span = first_skip + second_skip + 2
        starts = np.flatnonzero(word_ids[:-span] == word_ids[span:])
        trigrams = (
            code_points[starts] << 42
            | code_points[starts + first_skip + 1] << 21
            | code_points[starts + span]
        )
        hashes = trigrams * np.uint64(0x9E3779B97F4A7C15) >> 32
        entries.append(
            (word_ids[starts] << 32 | hashes) << 2 | np.uint64(first_skip + second_skip)
        )
    entries = np.sort(np.concatenate(entries))
    keys = entries >> 2
    run_starts, _ = find_runs(keys)
    weights = np.add.reduceat(
        (_DECAY ** np.arange(_MAX_SKIPS + 1))[entries & 3], run_starts
    )
    rows = (keys[run_starts] >> 32).astype(np.int64)
    return SparseEntries(
        rows,
        keys[run_starts].astype(np.uint32),
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )
