"""Cluster abstracts into topics by spherical k-means over hashed TF-IDF vectors, without pruning the vocabulary."""

from collections.abc import Callable

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from litdex.functions.text import split_lowercase_words
from litdex.operators.joins import skew_join
from litdex.operators.ranking import top_k
from litdex.sources.scratch import materialize, materialize_with_metric
from litdex.sources.store import Store, Table

TOPICS = Table("topics")

_ITERATIONS = 10
_N_FEATURES = 1 << 16

# Rare and very common words are down-weighted, not dropped, so a book with no other words can still be clustered.
_MIN_DOC_FREQ = 4
_MAX_DOC_FREQ_RATIO = 0.15
_TRACE = 1e-2


def assign_topics(
    books: DataFrame, path: str, n_topics: int = 12, n_top_words: int = 10
) -> DataFrame:
    """Replace each book's ``abstract`` with its ``topic`` and that topic's ``top_words``.

    Books whose abstract has no words are dropped. The topics are saved at ``path``.
    """
    tokenised = materialize(
        books.withColumn("words", split_lowercase_words(col("abstract"))).drop(
            "abstract"
        )
    )
    tokenised = tokenised.where(size("words") > 0)
    # Deduplicate so that a frequently repeated abstract cannot seed several initial centroids.
    texts, n_texts = materialize_with_metric(
        tokenised.select("words").distinct(), count("*")
    )
    clustered = tokenised.withColumn("topic", lit(0))
    if n_texts:
        vectorizer = _fit_vectorizer(texts, n_texts)
        kmeans = KMeans(
            k=n_topics,
            maxIter=_ITERATIONS,
            distanceMeasure="cosine",
            initMode="random",
            seed=1,
            predictionCol="topic",
        )
        clustered = materialize(
            kmeans.fit(vectorizer(texts))
            .transform(vectorizer(tokenised))
            .drop("counts", "features")
        )
    with Store(books.sparkSession, path).replace() as commit:
        topics = commit.write(TOPICS, _describe_topics(clustered, n_top_words))
    return skew_join(clustered.drop("words"), topics, ["topic"])


def _fit_vectorizer(texts: DataFrame, n_texts: int) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds TF-IDF ``features`` to rows with ``words``."""
    hashing_tf = HashingTF(
        numFeatures=_N_FEATURES, inputCol="words", outputCol="counts"
    )
    doc_freq = (
        hashing_tf.transform(texts)
        .agg(Summarizer.numNonZeros(col("counts")))
        .first()[0]
        .toArray()
    )
    is_informative = (doc_freq >= _MIN_DOC_FREQ) & (
        doc_freq <= _MAX_DOC_FREQ_RATIO * n_texts
    )
    weights = np.log1p(n_texts / doc_freq.clip(1)) * np.where(is_informative, 1, _TRACE)
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="counts", outputCol="features"
    )
    return lambda df: scaler.transform(hashing_tf.transform(df))


def _describe_topics(clustered: DataFrame, n_words: int) -> DataFrame:
    """Return each topic's top words: those with high document frequency in the topic and low frequency elsewhere."""
    words = clustered.select("topic", explode(array_distinct("words")).alias("word"))
    doc_counts = materialize(words.groupBy("topic", "word").count())
    word_stats = skew_join(
        doc_counts,
        doc_counts.groupBy("word").agg(F.sum("count").alias("total")),
        ["word"],
    )
    ranked = top_k(
        word_stats,
        ["topic"],
        [desc(col("count") ** 3 / col("total") ** 2), "word"],
        n_words,
    )
    return ranked.groupBy("topic").agg(
        sort_array(collect_list(struct("rank", "word")))["word"].alias("top_words")
    )
