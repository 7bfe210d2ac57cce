"""A sentence-level SVM whose kernel sums the subsequence kernel over all word pairs of two sentences.

With the Nystroem approximation, the model is linear in each sentence's kernel values, so a sentence's
margin is a bias plus one score per word, and that score is computed once per distinct word.
``litdex.llm.gapped_words`` extends it to words with inserted letters and spaces.

Labels apply to whole texts, which may be single sentences. Every sentence of a clean text is negative,
and at least the top-scoring sentence of a toxic text is positive. Training alternates between fitting
the SVM and reselecting the positives (Andrews, Tsochantaridis and Hofmann, "Support vector machines
for multiple-instance learning").
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from litdex.llm.additive_model import sigmoid
from litdex.llm.batches import concat_ranges, find_runs, iter_chunks
from litdex.llm.gapped_words import GappedWordScorer
from litdex.llm.string_kernel import LandmarkIndex, SparseEntries

# Sentences and words that exceed these limits are split.
_MAX_SENTENCE_WORDS = 24
_MAX_WORD_BYTES = 256

_DELIMITER_TABLE = bytes.maketrans(b"!?\t\v\f\r", b"..    ")
_PUNCTUATION = string.punctuation.encode()
_SPACED_LETTERS_PATTERN = re.compile(rb" \w \w \w(?: \w)*(?= )")

_RELABEL_ITERATIONS = 3
_SVM_C = 0.3
_NEWTON_STEPS = 30
_BYTES_PER_CALIBRATION = 1 << 20

# Keep chunks small so that memory for the kernel's arrays is reused instead of being mapped on every call.
_BYTES_PER_CALL = 8 << 10

# Words that share a prefix of one of these lengths may be variants of the same insult.
_STEM_LENGTHS = range(4, 9)

# Above this margin, a sentence of a toxic text is labelled positive even if another one scores higher.
_CONFIDENCE_THRESHOLD = 0.5

# A sliding window of this many sentences is also scored, at this weight, so a long text cannot dilute a toxic passage.
_PASSAGE_SENTENCES = 12
_PASSAGE_WEIGHT = 0.25

# Added to the word count so that one borderline word in a very short text does not produce a high density.
_DENSITY_SMOOTHING = 100


class SentenceBatch:
    """The flattened words of a batch of texts, with sentence boundaries and the text index of each sentence.

    Words are lower-cased and stripped of punctuation, and spaced-out letters are joined.
    """

    def __init__(self, texts: Sequence[bytes]):
        tokens = _split_words(list(map(_normalise, texts)))
        is_break = pc.equal(tokens.values, b"\n").to_numpy(zero_copy_only=False)
        positions = np.flatnonzero(
            ~is_break & (pc.binary_length(tokens.values).to_numpy() > 0)
        )
        sentence_starts = np.flatnonzero(
            np.diff(np.cumsum(is_break, dtype=np.int32)[positions], prepend=-1)
        )
        n_parts = -(
            -np.diff(sentence_starts, append=len(positions)) // _MAX_SENTENCE_WORDS
        )
        self.n_texts = len(texts)
        self.words = tokens.values.take(positions)
        self.starts = sentence_starts.repeat(
            n_parts
        ) + _MAX_SENTENCE_WORDS * concat_ranges(np.zeros_like(n_parts), n_parts)
        self.lengths = np.diff(self.starts, append=len(positions))
        self.text_of = (
            np.searchsorted(
                tokens.offsets.to_numpy(), positions[self.starts], side="right"
            )
            - 1
        )

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the sentence with the highest value in each non-empty text."""
        order = np.lexsort([-values, self.text_of])
        return order[np.flatnonzero(np.diff(self.text_of, prepend=-1))]


def _normalise(text: bytes) -> bytes:
    lines = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_DELIMITER_TABLE)
        .replace(b". ", b"\n")
    )
    padded = b" " + lines.translate(None, _PUNCTUATION).replace(b"\n", b" \n ") + b" \n"
    return _SPACED_LETTERS_PATTERN.sub(
        lambda match: b" " + match[0].replace(b" ", b""), padded
    )


def _split_words(texts: list[bytes]) -> pa.ListArray:
    tokens = pc.split_pattern(pa.array(texts, pa.binary()), " ")
    if (pc.binary_length(tokens.values).to_numpy() > _MAX_WORD_BYTES).any():
        return _split_words(
            [
                re.sub(rb"\S{%d}(?=\S)" % _MAX_WORD_BYTES, rb"\g<0> ", text)
                for text in texts
            ]
        )
    return tokens


@dataclass
class SentenceMachine:
    """A fitted sentence SVM: landmark ``weights``, a sentence ``bias`` and text-level ``calibration`` coefficients."""

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: np.ndarray,
        sample_weights: np.ndarray,
        n_landmarks: int,
        max_sentences: int,
    ) -> "SentenceMachine":
        """Fit the model to texts with boolean labels; ``sample_weights`` is the number of texts each one represents.

        Each iteration scores all sentences. It trains on up to ``max_sentences`` evenly spaced
        positives and adds up to as many hard negatives to those from earlier iterations.
        """
        examples = _LabelledExamples(texts, labels)
        cue_ids, margins = examples.cues(n_landmarks // 2)
        if not len(cue_ids):
            prior = np.log(
                (sample_weights[labels].sum() + 1e-3) / (sample_weights.sum() + 1)
            )
            return cls(LandmarkIndex([b"none"]), np.zeros(1), 0.0, np.array([0, prior]))
        landmarks = LandmarkIndex(
            examples.spell(
                np.append(
                    cue_ids, examples.lookalikes(cue_ids, n_landmarks - len(cue_ids))
                )
            )
        )
        kernel, whitening = examples.kernel(landmarks), landmarks.whitening()
        sentences = examples.sentences
        clean_ids = np.flatnonzero(~examples.in_toxic_text)
        negatives = clean_ids[:: len(clean_ids) // max_sentences + 1]
        for _ in range(_RELABEL_ITERATIONS):
            candidates = np.union1d(
                sentences.highest(margins),
                np.flatnonzero(margins > _CONFIDENCE_THRESHOLD),
            )
            positives = candidates[examples.in_toxic_text[candidates]]
            positives = positives[:: len(positives) // max_sentences + 1]
            negatives = np.union1d(
                negatives,
                clean_ids[
                    np.argsort(-margins[clean_ids], kind="stable")[:max_sentences]
                ],
            )
            coefs = _fit_linear_svm(
                *(
                    examples.sum_by_sentence(kernel, ids, whitening)
                    for ids in (positives, negatives)
                )
            )
            weights, bias = whitening @ coefs[:-1], coefs[-1]
            word_scores = _score_words(kernel, weights, len(examples.vocabulary))
            margins = bias + np.add.reduceat(
                word_scores[examples.word_ids], sentences.starts
            )
        del examples, sentences, kernel
        uncalibrated = cls(landmarks, weights, bias, np.zeros(2))
        chunks = iter_chunks(pa.array(texts), _BYTES_PER_CALIBRATION)
        features = np.vstack(
            [uncalibrated._weigh_up(SentenceBatch(texts[chunk])) for chunk in chunks]
        )
        return cls(
            landmarks, weights, bias, _fit_calibration(features, labels, sample_weights)
        )

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        sentences = SentenceBatch(texts)
        has_words = np.bincount(sentences.text_of, minlength=len(texts)) > 0
        return sigmoid(self._weigh_up(sentences) @ self.calibration) * has_words

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """Return each word's contribution to the sentence margin, using its spelling as given."""
        batches = (
            words[chunk]
            for chunk in iter_chunks(pa.array(words, pa.binary()), _BYTES_PER_CALL)
        )
        return np.concatenate(
            [
                [],
                *(
                    _score_words(self.landmarks.kernel(batch), self.weights, len(batch))
                    for batch in batches
                ),
            ]
        )

    def _weigh_up(self, sentences: SentenceBatch) -> np.ndarray:
        scores = self._gapped_words.scores(
            sentences.words, sentences.text_of.repeat(sentences.lengths)
        )
        return _aggregate_margins(
            sentences, self.bias + np.add.reduceat(scores, sentences.starts), self.bias
        )

    @cached_property
    def _gapped_words(self) -> GappedWordScorer:
        return GappedWordScorer(
            self.score_words, self.landmarks.words, insult_score=max(-self.bias, 1)
        )


class _LabelledExamples:
    """Labelled training texts with dictionary-encoded words."""

    def __init__(self, texts: Sequence[bytes], labels: np.ndarray):
        self.sentences = SentenceBatch(texts)
        self.labels = labels
        encoded = self.sentences.words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.word_ids = encoded.indices.to_numpy()
        self.in_toxic_text = labels[self.sentences.text_of]
        text_ids = self.sentences.text_of.repeat(self.sentences.lengths)
        self._holders, self._held = _distinct_pairs(text_ids, self.word_ids)
        self._n_clean = np.bincount(
            self._held[~labels[self._holders]], minlength=len(self.vocabulary)
        )

    def spell(self, word_ids: np.ndarray) -> list[bytes]:
        """Look up the words for the given vocabulary ids."""
        return self.vocabulary.take(word_ids).to_pylist()

    def cues(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of cue words that indicate toxicity, and the highest cue score in each sentence.

        A word absent from clean texts can inherit the lift of its prefix, which helps when labels are scarce.
        A text's weight is halved for each selected cue it contains, so duplicates of one text cannot dominate the selection.
        """
        lift = self._lift(np.arange(len(self.vocabulary)))
        lengths = pc.binary_length(self.vocabulary).to_numpy()
        for n_bytes in _STEM_LENGTHS:
            prefix_ids = (
                pc.binary_slice(self.vocabulary, 0, n_bytes)
                .dictionary_encode()
                .indices.to_numpy()
            )
            prefix_lift = self._lift(np.where(lengths > n_bytes, prefix_ids + 1, 0))
            lift = np.where(
                (lengths > n_bytes) & (self._n_clean == 0),
                np.maximum(lift, prefix_lift),
                lift,
            )
        is_informative = self.labels[self._holders] & (lift[self._held] > 0)
        text_ids = self._holders[is_informative]
        word_ids = self._held[is_informative]
        candidates, word_ids = np.unique(word_ids, return_inverse=True)
        candidate_lift = lift[candidates]
        text_weights = np.ones(len(self.labels))
        selected = []
        for _ in range(min(limit, len(candidates))):
            best = (
                np.bincount(word_ids, text_weights[text_ids]) * candidate_lift
            ).argmax()
            text_weights[text_ids[word_ids == best]] /= 2
            candidate_lift[best] = -1
            selected.append(candidates[best])
        cue_scores = np.zeros(len(self.vocabulary))
        cue_scores[selected] = lift[selected]
        return np.array(selected, np.int64), np.maximum.reduceat(
            cue_scores[self.word_ids], self.sentences.starts
        )

    def lookalikes(self, cue_ids: np.ndarray, limit: int) -> np.ndarray:
        """Return the ids of frequent clean words most similar to the cues, so the model can learn to distinguish them."""
        similarity = _score_words(
            self.kernel(LandmarkIndex(self.spell(cue_ids))),
            np.ones(len(cue_ids)),
            len(self.vocabulary),
        )
        confusion_scores = similarity**2 * self._n_clean
        confusion_scores[cue_ids] = 0
        order = np.argsort(-confusion_scores, kind="stable")[:limit]
        return order[confusion_scores[order] > 0]

    def kernel(self, landmarks: LandmarkIndex) -> SparseEntries:
        """Return the kernel matrix between the full vocabulary and the landmarks."""
        blocks = []
        for chunk in iter_chunks(self.vocabulary, _BYTES_PER_CALL):
            block = landmarks.kernel(self.vocabulary[chunk].to_pylist())
            blocks.append(block._replace(rows=block.rows + chunk.start))
        return SparseEntries(*map(np.concatenate, zip(*blocks, strict=True)))

    def sum_by_sentence(
        self, kernel: SparseEntries, sentence_ids: np.ndarray, whitening: np.ndarray
    ) -> np.ndarray:
        """Return the Nystroem features of the given sentences."""
        row_offsets = np.searchsorted(kernel.rows, np.arange(len(self.vocabulary) + 1))
        n_landmarks = len(whitening)
        blocks = []
        for chunk in np.array_split(sentence_ids, len(sentence_ids) // 1024 + 1):
            lengths = self.sentences.lengths[chunk]
            word_ids = self.word_ids[
                concat_ranges(self.sentences.starts[chunk], lengths)
            ]
            counts = row_offsets[word_ids + 1] - row_offsets[word_ids]
            entries = concat_ranges(row_offsets[word_ids], counts)
            flat_indices = (np.arange(len(chunk)) * n_landmarks).repeat(lengths).repeat(
                counts
            ) + kernel.columns[entries]
            sums = np.bincount(
                flat_indices, kernel.values[entries], len(chunk) * n_landmarks
            ).reshape(-1, n_landmarks)
            blocks.append((sums @ whitening).astype(np.float32))
        return np.concatenate(blocks)

    def _lift(self, word_groups: np.ndarray) -> np.ndarray:
        """Return for each word the smoothed log ratio of observed to expected toxic texts containing its group, minus 1."""
        text_ids, group_ids = _distinct_pairs(self._holders, word_groups[self._held])
        n_toxic, n_all = (
            np.bincount(group_ids, weights, len(word_groups) + 1)
            for weights in (self.labels[text_ids], None)
        )
        expected = (
            (n_all - n_toxic + 1)
            * (n_toxic.sum() + 1)
            / (n_all.sum() - n_toxic.sum() + 1)
        )
        return (np.log((n_toxic + 1) / (expected + 1)) - 1)[word_groups]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[find_runs(pairs)[0]]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _score_words(
    kernel: SparseEntries, weights: np.ndarray, n_words: int
) -> np.ndarray:
    return np.bincount(kernel.rows, kernel.values * weights[kernel.columns], n_words)


def _fit_linear_svm(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Minimise the squared hinge loss with Newton's method and return the weights followed by the bias."""
    features = np.pad(
        np.vstack([positives, negatives]), [(0, 0), (0, 1)], constant_values=1
    )
    targets = np.float32([1, -1]).repeat([len(positives), len(negatives)])
    penalty = np.diag([1.0] * (features.shape[1] - 1) + [1e-3]) / (2 * _SVM_C)
    is_support = np.ones(len(features), bool)
    for _ in range(_NEWTON_STEPS):
        support_vectors = features[is_support]
        coefs = np.linalg.solve(
            support_vectors.T @ support_vectors + penalty,
            support_vectors.T @ targets[is_support],
        )
        was_support = is_support
        is_support = targets * (features @ coefs.astype(np.float32)) < 1
        if np.array_equal(was_support, is_support) or not is_support.any():
            break
    return coefs


def _aggregate_margins(
    sentences: SentenceBatch, margins: np.ndarray, bias: float
) -> np.ndarray:
    """Return calibration features from the density of above-baseline margins in each text or its top-scoring passage."""
    excess = (margins - max(bias, -1)).clip(0) ** 2
    text_ids = sentences.text_of
    passage_excess = excess.copy()
    n_passage_words = sentences.lengths.copy()
    for lag in range(1, _PASSAGE_SENTENCES):
        is_same_text = text_ids[lag:] == text_ids[:-lag]
        passage_excess[lag:] += excess[:-lag] * is_same_text
        n_passage_words[lag:] += sentences.lengths[:-lag] * is_same_text
    total_excess, n_words = (
        np.bincount(text_ids, values, sentences.n_texts)
        for values in (excess, sentences.lengths)
    )
    density = total_excess / (n_words + _DENSITY_SMOOTHING)
    np.maximum.at(
        density,
        text_ids,
        _PASSAGE_WEIGHT * passage_excess / (n_passage_words + _DENSITY_SMOOTHING),
    )
    return np.column_stack(
        [np.sqrt(_DENSITY_SMOOTHING * density), np.ones(sentences.n_texts)]
    )


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weakly L2-regularised logistic regression with Newton's method."""
    sample_weights = sample_weights / sample_weights.mean()
    penalty = np.diag([0.03, 1e-3])
    coefs = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefs)
        hessian = (
            features.T * (sample_weights * probs * (1 - probs)) @ features + penalty
        )
        coefs += np.linalg.solve(
            hessian, features.T @ (sample_weights * (labels - probs)) - penalty @ coefs
        )
    return coefs
