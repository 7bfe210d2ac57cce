"""Train word vectors on the abstracts by latent semantic analysis, and find each word's nearest neighbours.

The vectors span the leading singular subspace of the TF-IDF document-term matrix, computed by
randomised power iteration (Halko, Martinsson and Tropp, "Finding structure with randomness").
They stay in a DataFrame throughout, so there is no limit on vocabulary size.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    avg,
    col,
    count,
    expr,
    inline_outer,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sqrt,
    xxhash64,
    zip_with,
)

from litdex.functions.arrays import term_counts
from litdex.functions.scoring import log_tf
from litdex.functions.text import split_lowercase_words
from litdex.operators.buckets import BLOCK_ROWS, top_k_in_buckets
from litdex.operators.joins import skew_join
from litdex.sources.scratch import materialize, materialize_with_metric
from litdex.sources.store import Store, Table

WORD_VECTORS = Table("word_vectors")

_DIMENSIONS = 32
_ITERATIONS = 3
_MIN_COUNT = 10
_N_HASH_TABLES = 16


def train_word_vectors(books: DataFrame, path: str) -> DataFrame:
    """Save a ``(word, vector)`` row at ``path`` for every word that occurs at least ten times in the abstracts."""
    entries = materialize(_build_term_matrix(books))
    init_expr = f"transform(sequence(1, {_DIMENSIONS}), axis -> signum(xxhash64(word, axis))) AS vector"
    words = entries.select("word").distinct().selectExpr("word", init_expr)
    for _ in range(_ITERATIONS):
        words = _orthonormalise(
            materialize(
                _multiply(
                    entries, _multiply(entries, words, "word", "text"), "text", "word"
                )
            )
        )
    with Store(books.sparkSession, path).replace() as commit:
        return commit.write(
            WORD_VECTORS, words.withColumn("vector", col("vector").cast("array<float>"))
        )


def find_nearest_words(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(word, rank, related_word, similarity)`` for each word's ``k`` nearest neighbours by cosine similarity.

    Vectors are mean-centred first. Words are compared within random-hyperplane LSH buckets of a
    few hundred, so a true neighbour may be missed in a large vocabulary.
    """
    axis_stats = (
        vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(avg("col"), count("*"))
        .collect()
    )
    mean = np.array([average for _, average, _ in sorted(axis_stats)] or [0.0])
    n_bits = (
        math.ceil(math.log2(max(axis_stats[0][2] / BLOCK_ROWS, 1))) if axis_stats else 0
    )
    planes = np.random.default_rng(1).normal(
        size=(_N_HASH_TABLES if n_bits else 0, len(mean), n_bits)
    )

    def hash_to_buckets(matrix: np.ndarray) -> np.ndarray:
        return ((matrix @ planes > 0) @ (1 << np.arange(n_bits))).T + (
            np.arange(1, len(planes) + 1) << n_bits
        )

    # An extra bucket based on the word's hash ensures that even an outlier has enough candidates.
    fallback_bucket = pmod(xxhash64("word"), 2**n_bits)

    centred = vectors.withColumn(
        "vector",
        zip_with("vector", lit(mean), lambda value, axis_mean: value - axis_mean),
    )
    buckets = array_append(_map_vectors(hash_to_buckets, "bigint"), fallback_bucket)
    bucketed = materialize(
        centred.withColumn("buckets", buckets).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    vocabulary = bucketed.select("id", "word")
    neighbours = top_k_in_buckets(bucketed, _cosine_similarities, k).join(
        vocabulary, "id"
    )
    word_pairs = skew_join(
        materialize(neighbours), vocabulary.toDF("other", "related_word"), ["other"]
    )
    return word_pairs.select("word", "rank", "related_word", "similarity")


def _build_term_matrix(books: DataFrame) -> DataFrame:
    """Return TF-IDF entries ``(text, word, weight)``. Duplicate abstracts share a ``text`` but count towards ``_MIN_COUNT``."""
    abstracts = books.select("abstract").dropna().groupBy("abstract").count()
    texts, n_texts = materialize_with_metric(
        abstracts.withColumn("text", monotonically_increasing_id()), count("*")
    )
    tokenised = texts.withColumn(
        "counts", term_counts(split_lowercase_words(col("abstract")))
    )
    counts = materialize(
        tokenised.select(
            "text",
            "count",
            size("counts").alias("n_words"),
            inline_outer("counts").alias("word", "tf"),
        )
    )
    word_stats = counts.groupBy("word").agg(
        F.sum(col("tf") * col("count")).alias("cf"), count("*").alias("df")
    )
    weight = log_tf(col("tf")) * log1p(n_texts / col("df")) / sqrt("n_words")
    frequent_terms = skew_join(
        counts, word_stats.where(col("cf") >= _MIN_COUNT), ["word"]
    )
    return frequent_terms.select("text", "word", weight.alias("weight"))


def _multiply(
    entries: DataFrame, vectors: DataFrame, source: str, target: str
) -> DataFrame:
    """Multiply the sparse matrix by ``vectors``: join on ``source`` and sum the weighted vectors per ``target``."""
    sums = ", ".join(f"sum(weight * vector[{axis}])" for axis in range(_DIMENSIONS))
    return (
        skew_join(entries, vectors, [source])
        .groupBy(target)
        .agg(expr(f"array({sums})").alias("vector"))
    )


def _orthonormalise(words: DataFrame) -> DataFrame:
    """Orthonormalise the dimensions so that they do not all converge to the dominant singular vector."""
    products = (expr(f"sum(col * vector[{axis}])") for axis in range(_DIMENSIONS))
    gram = np.zeros((_DIMENSIONS, _DIMENSIONS))
    for axis, *sums in (
        words.select("vector", posexplode("vector"))
        .groupBy("pos")
        .agg(*products)
        .collect()
    ):
        gram[axis] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    scales = (
        np.where(eigenvalues > 1e-10 * eigenvalues.max(), eigenvalues, np.inf) ** -0.5
    )
    whitening = eigenvectors * scales @ eigenvectors.T
    return materialize(
        words.withColumn(
            "vector", _map_vectors(lambda matrix: matrix @ whitening, "double")
        )
    )


def _map_vectors(
    function: Callable[[np.ndarray], np.ndarray], item_type: str
) -> Column:
    """Apply ``function`` to the ``vector`` column, passing each Arrow batch as a NumPy matrix."""

    def apply(vectors: pa.Array) -> pa.Array:
        result = function(vectors.flatten().to_numpy().reshape(len(vectors), -1))
        return pa.ListArray.from_arrays(
            np.arange(len(result) + 1, dtype=np.int32) * result.shape[1], result.ravel()
        )

    return arrow_udf(apply, f"array<{item_type}>")("vector")


def _cosine_similarities(
    vectors: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(
        min=1e-12
    )
    return (unit_vectors[left] @ unit_vectors[right].T).clip(-1, 1)
