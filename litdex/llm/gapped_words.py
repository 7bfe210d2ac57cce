"""Score words by their best subsequence, to detect insults obfuscated with spaces or inserted characters.

The kernel keeps a misspelt word close to its original, but one inserted letter still removes most of
a short insult's score, and a space removes all of it. The kernel is therefore also evaluated on
subsequences that keep both ends of a word, or of a few adjacent words, and skip inner characters or
spaces. Each word gets the best of these scores, discounted per skip (the jittered kernel of DeCoste and
Schölkopf, "Training invariant support vector machines").
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from litdex.llm.batches import BoundedCache, concat_ranges

_SKIP_DISCOUNT = 0.95
_MAX_SKIPPED_LETTERS = 2
_MAX_SKIPPED_SPACES = 2

# Letter deletions are tried only for words that score at least this fraction of the insult threshold.
_MIN_SIMILARITY = 0.1

# Byte lengths are stored in an int64 bitmask; this bit also represents all greater lengths.
_MAX_TRACKED_LENGTH = 62


class GappedWordScorer:
    """Wraps ``score``, the SVM's word scoring function; a word that reaches ``insult_score`` makes a sentence toxic.

    A subsequence counts only if it reaches that threshold, so clean words gain nothing from having many
    subsequences. Adjacent words are joined only if their prefix and suffix match insults in ``landmarks``.
    """

    def __init__(
        self,
        score: Callable[[list[bytes]], np.ndarray],
        landmarks: list[bytes],
        insult_score: float,
    ):
        self._score = score
        self._insult_score = insult_score
        self._best_scores = BoundedCache(self._skip_letters, pa.float64())
        self._lengths_by_head, self._lengths_by_tail = np.zeros((2, 1 << 16), np.int64)
        for landmark_idx in np.flatnonzero(score(landmarks) >= insult_score):
            insult = landmarks[landmark_idx]
            lengths = np.minimum(
                len(insult) + np.arange(_MAX_SKIPPED_LETTERS + 1), _MAX_TRACKED_LENGTH
            )
            self._lengths_by_head[int.from_bytes(insult[:2])] |= np.bitwise_or.reduce(
                1 << lengths
            )
            self._lengths_by_tail[int.from_bytes(insult[-2:])] |= np.bitwise_or.reduce(
                1 << lengths
            )

    def scores(self, words: pa.Array, text_indices: np.ndarray) -> np.ndarray:
        """Score consecutive words, given each word's text index; any gain from joining words is added to the first."""
        word_scores = self._best_scores(words).to_numpy()
        gains = np.zeros(len(words))
        offsets = np.frombuffer(
            words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset
        )
        content = np.frombuffer(words.buffers()[2], np.uint8)
        bigrams = content[:-1].astype(np.uint16) << 8 | content[1:]
        prefix_matches = np.flatnonzero(self._lengths_by_head[bigrams[offsets[:-2]]])
        for n_spaces in range(1, _MAX_SKIPPED_SPACES + 1):
            first_words = prefix_matches[prefix_matches + n_spaces < len(words)]
            starts = offsets[first_words]
            ends = offsets[first_words + n_spaces + 1]
            length_masks = (
                self._lengths_by_head[bigrams[starts]]
                & self._lengths_by_tail[bigrams[ends - 2]]
            )
            has_valid_length = (
                length_masks >> np.minimum(ends - starts, _MAX_TRACKED_LENGTH)
            ) & 1 == 1
            first_words = first_words[
                has_valid_length
                & (text_indices[first_words] == text_indices[first_words + n_spaces])
            ]
            word_indices = first_words + np.arange(n_spaces + 1)[:, None]
            joined_scores = self._best_scores(
                pc.binary_join_element_wise(*map(words.take, word_indices), b"")
            ).to_numpy()
            gain = joined_scores * _SKIP_DISCOUNT**n_spaces - word_scores[
                word_indices
            ].sum(axis=0)
            gains[first_words] = np.maximum(
                gains[first_words],
                np.where(joined_scores >= self._insult_score, gain, 0),
            )
        return word_scores + gains

    def _skip_letters(self, words: pa.Array) -> pa.Array:
        """Return each word's best score after greedily deleting the inner letters that increase it most."""
        spellings = np.array(
            [word.decode(errors="replace") for word in words.to_pylist()], object
        )
        best_scores = self._score(words.to_pylist())
        word_indices = np.arange(len(words))
        scores = best_scores.copy()
        for n_skips in range(1, _MAX_SKIPPED_LETTERS + 1):
            n_inner = np.fromiter(map(len, spellings), np.int64) - 2
            eligible = np.flatnonzero(
                (scores >= _MIN_SIMILARITY * self._insult_score) & (n_inner > 0)
            )
            if not len(eligible):
                break
            sources, positions = eligible.repeat(n_inner[eligible]), concat_ranges(
                np.ones_like(eligible), n_inner[eligible]
            )
            variants = [
                word[:pos] + word[pos + 1 :]
                for word, pos in zip(spellings[sources], positions, strict=True)
            ]
            variant_scores = self._score([word.encode() for word in variants])
            best_idx = np.lexsort([-variant_scores, sources])[
                np.cumsum(n_inner[eligible]) - n_inner[eligible]
            ]
            best_idx = best_idx[variant_scores[best_idx] > scores[eligible]]
            word_indices, spellings, scores = (
                word_indices[sources[best_idx]],
                np.array(variants, object)[best_idx],
                variant_scores[best_idx],
            )
            discounted = np.where(
                scores >= self._insult_score, scores * _SKIP_DISCOUNT**n_skips, -np.inf
            )
            best_scores[word_indices] = np.maximum(
                best_scores[word_indices], discounted
            )
        return pa.array(best_scores, pa.float64())
