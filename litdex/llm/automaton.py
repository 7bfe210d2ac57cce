"""An Aho-Corasick automaton over all sliding windows of a set of texts, using about 21 bytes per word.

The windows overlap, so the trie is stored implicitly. A state is a word sequence, identified by its
depth and the position of its first occurrence. Its default transition is the next word at that occurrence,
so only branching edges are stored. Its failure link is the same sequence without its first word.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from litdex.llm.batches import concat_ranges, find_runs

# Terminates each text and also represents out-of-vocabulary words.
TEXT_SEPARATOR = -1

_WINDOWS_PER_LANE = 6


class WindowAutomaton:
    """Matches any ``window`` consecutive words of a text, or the whole text if it is shorter.

    ``words`` holds the concatenated texts as zero-based word IDs, each text followed by ``TEXT_SEPARATOR``.
    """

    def __init__(self, words: np.ndarray, window: int):
        self._words = words
        self._window = window
        self._n_symbols = int(words.max(initial=0)) + 1
        if (window + 1) * len(words) * self._n_symbols >= 2**63:
            raise ValueError("The window is too long for texts of this size.")
        self._text_ends = np.flatnonzero(words == TEXT_SEPARATOR)
        self._grow_trie()
        self._list_owners()

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, exclusive end offset and pattern ID of every match, sorted by end offset."""
        positions, depths = self._run(words)
        matches_by_length = []
        for length in self._lengths:
            last_idx = np.flatnonzero(depths >= length)
            patterns = self._state(
                self._first_place(
                    positions[last_idx] + depths[last_idx] - length, length
                ),
                length,
            )
            is_pattern = (length == self._window) | (
                self._listed[np.searchsorted(self._listed, patterns)] == patterns
            )
            matches_by_length.append(
                np.stack([last_idx + 1 - length, last_idx + 1, patterns])[:, is_pattern]
            )
        matches = np.hstack(matches_by_length)
        return tuple(matches[:, np.argsort(matches[1], kind="stable")])

    def owners(self, patterns: np.ndarray) -> np.ndarray:
        """Return the indices of the texts that any of the given patterns came from."""
        patterns = np.unique(patterns)
        starts, ends = (
            np.searchsorted(self._listed, patterns, side) for side in ("left", "right")
        )
        depths, positions = np.divmod(patterns, len(self._words))
        first_text_ids = np.searchsorted(
            self._text_ends, positions[depths == self._window]
        )
        return np.union1d(
            first_text_ids, self._listed_owners[concat_ranges(starts, ends - starts)]
        )

    def _grow_trie(self) -> None:
        """Build the trie, recording each position's fork depth (longest prefix shared with an earlier one) and that parent."""
        words = self._words
        self._parents = np.zeros(len(words), np.int32)
        self._forks = np.zeros(len(words), np.min_scalar_type(self._window))
        active = np.arange(len(words), dtype=np.int32)
        edges = []
        targets = []
        for depth in range(self._window):
            active = active[words[active + depth] != TEXT_SEPARATOR]
            diverging = active[
                words[active + depth] != words[self._parents[active] + depth]
            ]
            diverging = diverging[
                self._edge(
                    self._parents[diverging], depth, words[diverging + depth]
                ).argsort(stable=True)
            ]
            run_starts, run_lengths = find_runs(
                self._parents[diverging], words[diverging + depth]
            )
            branch_heads = diverging[run_starts]
            sources = self._parents[branch_heads]
            edges.append(self._edge(sources, depth, words[branch_heads + depth]))
            targets.append(branch_heads)

            self._parents[diverging] = branch_heads.repeat(run_lengths)
            active = active[self._parents[active] != active]
            self._parents[branch_heads], self._forks[active] = sources, depth + 1
        self._edges, self._targets = _concat_with_sentinel(edges), np.concatenate(
            [*targets, np.int32([-1])]
        )
        self._roots = np.zeros(self._n_symbols, np.int32)
        self._roots[words[targets[0]]] = targets[0]

    def _list_owners(self) -> None:
        """Index the texts that a state's position does not identify: short texts and those that repeat a window."""
        lengths = np.diff(self._text_ends, prepend=-1) - 1
        short = np.flatnonzero((lengths > 0) & (lengths < self._window))
        short_states = self._state(
            self._first_place(self._text_ends[short] - lengths[short], lengths[short]),
            lengths[short],
        )
        repeats = np.flatnonzero(self._forks == self._window)
        states = np.concatenate(
            [short_states, self._state(self._parents[repeats], self._window)]
        )
        order = np.argsort(states)
        self._listed = _concat_with_sentinel([states[order]])
        self._listed_owners = np.concatenate(
            [short, np.searchsorted(self._text_ends, repeats)]
        ).astype(np.int32)[order]
        self._lengths = [*np.unique(lengths[short]).tolist(), self._window]

    def _run(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state (position and depth) after each word.

        A state depends only on the last ``window`` words, so the input is split into lanes that overlap
        by ``window - 1`` words, and each step is vectorised across all lanes.
        """
        overlap = self._window - 1
        stride = _WINDOWS_PER_LANE * self._window
        padded = np.pad(
            words,
            (overlap, stride - len(words) % stride),
            constant_values=TEXT_SEPARATOR,
        )
        steps = np.ascontiguousarray(
            sliding_window_view(padded, overlap + stride)[::stride].T
        )
        positions, depths = np.zeros((2, len(steps) + 1, steps.shape[1]), np.int32)
        for step, step_words in enumerate(steps):
            positions[step + 1], depths[step + 1] = self._advance(
                positions[step], depths[step], step_words
            )
        return tuple(
            states[overlap + 1 :].T.ravel()[: len(words)]
            for states in (positions, depths)
        )

    def _advance(
        self, positions: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following failure links until an edge matches or the root is reached."""
        next_positions = self._roots[words]
        next_depths = (words != TEXT_SEPARATOR).astype(np.int32)
        lanes = np.flatnonzero((words != TEXT_SEPARATOR) & (depths > 0))
        positions = positions[lanes]
        depths = depths[lanes]
        while len(lanes):
            edges = self._edge(positions, depths, words[lanes])
            edge_idx = np.searchsorted(self._edges, edges)
            is_default_edge = self._words[positions + depths] == words[lanes]
            has_transition = (is_default_edge | (self._edges[edge_idx] == edges)) & (
                depths < self._window
            )
            next_positions[lanes[has_transition]] = np.where(
                is_default_edge, positions, self._targets[edge_idx]
            )[has_transition]
            next_depths[lanes[has_transition]] = depths[has_transition] + 1
            needs_fallback = ~has_transition & (depths > 1)
            lanes = lanes[needs_fallback]
            depths = depths[needs_fallback] - 1
            positions = self._first_place(positions[needs_fallback] + 1, depths)
        return next_positions, next_depths

    def _first_place(
        self, positions: np.ndarray, depths: np.ndarray | int
    ) -> np.ndarray:
        """Return the first occurrence of each sequence of ``depths`` words starting at ``positions``."""
        while (is_repeat := self._forks[positions] >= depths).any():
            positions = np.where(is_repeat, self._parents[positions], positions)
        return positions

    def _state(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return np.int64(len(self._words)) * depths + positions

    def _edge(
        self, positions: np.ndarray, depths: np.ndarray | int, words: np.ndarray
    ) -> np.ndarray:
        return self._state(positions, depths) * self._n_symbols + words


def _concat_with_sentinel(key_arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate sorted keys and append a maximum sentinel so ``searchsorted`` always returns a valid index."""
    return np.concatenate([*key_arrays, [np.iinfo(np.int64).max]])
