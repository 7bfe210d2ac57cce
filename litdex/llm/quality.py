"""Score document quality using language-agnostic features of the full text.

Text is read only once, by ``add_quality_features``. Fitting and scoring use the resulting small feature vectors.
"""

import operator
import string
import zlib
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, transform, zeroifnull

from litdex.functions.arrays import null_to_empty_array
from litdex.llm.additive_model import AdditiveModel
from litdex.llm.batches import add_columns, utf8
from litdex.llm.cells import to_matrix
from litdex.llm.sampling import bounded_sample, clean_binary_labels
from litdex.operators.joins import skew_join
from litdex.sources.scratch import materialize_with_metric

_STOPS, _PAUSES = ".!?", ",;:'\"()-"
_SYMBOLS = set(string.punctuation) - set(_STOPS + _PAUSES)
_BYTE_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            _STOPS,
            _PAUSES,
            _SYMBOLS,
        )
    ],
    float,
)


class TextFeatures(NamedTuple):
    """Model input features for one text. The five ``*_share`` fields are fractions of its bytes."""

    n_words: float
    bytes_per_word: float
    words_per_line: float
    upper_share: float
    digit_share: float
    stop_share: float
    pause_share: float
    symbol_share: float
    byte_entropy: float
    compression: float
    distinct_words: float
    distinct_word_pairs: float
    commonest_word: float
    doubled_words: float
    distinct_lines: float
    closed_lines: float


def add_quality_features(documents: DataFrame) -> DataFrame:
    """Add a ``features`` array with the ``TextFeatures`` of each ``text``; empty text yields zeros.

    Runs in linear time. A worker holds each text and its words in memory, using about 40 times the text's size.
    """
    return add_columns(
        documents, "features array<float>", _extract_features_batch, utf8("text")
    )


def fit_quality_model(
    features_df: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> AdditiveModel:
    """Fit a model on ``(doc_id, features)`` rows and binary ``(doc_id, quality)`` labels.

    At most ``max_examples`` labelled rows are sampled and collected to the driver. Null ids and labels are dropped,
    and duplicate documents count as separate examples. With no examples, the model always predicts 0.5.
    """
    labelled = skew_join(
        features_df.select("doc_id", _null_safe_features()),
        clean_binary_labels(labels, "quality"),
        ["doc_id"],
    )
    labelled, n_labelled = materialize_with_metric(labelled, count("*"))
    sample = bounded_sample(labelled, "doc_id", max_examples, n_labelled).toArrow()
    return AdditiveModel.fit(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
    )


def score_quality(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that each document is high quality given its ``features``.

    Null features are treated as zeros, as in ``fit_quality_model``.
    """
    return add_columns(
        features_df,
        "score double",
        lambda batch: [model.predict(_to_feature_matrix(batch))],
        _null_safe_features(),
    )


def _null_safe_features() -> Column:
    return transform(
        null_to_empty_array(col("features")), lambda value: zeroifnull(value)
    ).alias("features")


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return to_matrix(features, len(TextFeatures._fields))


def _extract_features_batch(texts: pa.Array) -> list[list[TextFeatures]]:
    return [list(map(_extract_features, texts.to_pylist()))]


def _extract_features(text: bytes) -> TextFeatures:
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_counts = Counter(words)
    return TextFeatures(
        len(words),
        len(text) / n_words,
        len(words) / n_lines,
        *(_BYTE_CLASS_MASKS @ byte_freqs),
        byte_entropy=-(nonzero_freqs @ np.log2(nonzero_freqs)),
        compression=len(text) / len(zlib.compress(text, 1)),
        distinct_words=len(word_counts) / n_words,
        distinct_word_pairs=len(set(pairwise(words))) / max(n_words - 1, 1),
        commonest_word=max(word_counts.values(), default=0) / n_words,
        doubled_words=sum(map(operator.eq, words, words[1:])) / n_words,
        distinct_lines=len(set(lines)) / n_lines,
        closed_lines=sum(chr(line[-1]) in _STOPS for line in lines) / n_lines,
    )
