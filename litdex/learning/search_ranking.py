"""Train a ranking model for keyword queries from manual relevance judgments."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    col,
    count_if,
    desc,
    greatest,
    lit,
    size,
    transform,
)

from litdex.functions.arrays import count_occurrences, null_to_empty_array, sum_by
from litdex.functions.text import split_lowercase_words
from litdex.learning.text_classifier import MODEL_DIR
from litdex.operators.abstract_search import QUERY_FILE_KEY
from litdex.operators.ranking import rank_within
from litdex.operators.search_quality import measure_pairwise_accuracy
from litdex.sources.scratch import materialize_with_metric
from litdex.sources.store import Snapshot, Store, Table

HELD_OUT_PAIRS = Table("held_out_pairs")

# The model fits the residual over a weighted TF-IDF prior. The prior weight and the extra regularisation are
# halved at this many training pairs, so small training sets barely change the ranking and large ones dominate it.
_PRIOR_PAIRS = 20
_MIN_REG_PARAM = 0.02

# Added to the abstract length, so that a single match in a very short abstract does not inflate match density.
_DENSITY_SMOOTHING = 10

log = logging.getLogger(__name__)


def train_ranking_model(pairs: DataFrame, path: str) -> DataFrame:
    """Fit a model to the gains from ``score_graded_pairs``, save it at ``path`` and rank the held-out pairs.

    The ``agreement`` note records the held-out pairwise accuracy of both the learned and the TF-IDF score.
    """
    features_df = add_ranking_features(pairs).select(
        *QUERY_FILE_KEY, "gain", "held_out", "tfidf", "features"
    )
    examples, n_train = materialize_with_metric(features_df, count_if(~col("held_out")))
    with Store(pairs.sparkSession, path).replace() as commit:
        commit.notes["tfidf_share"] = prior_weight = _PRIOR_PAIRS / (
            _PRIOR_PAIRS + n_train
        )
        if n_train:
            train_df = examples.where(~col("held_out")).withColumn(
                "label", col("gain") - prior_weight * col("tfidf")
            )
            estimator = LinearRegression(
                predictionCol="correction",
                regParam=_MIN_REG_PARAM + prior_weight,
                solver="normal",
            )
            estimator.fit(train_df).save(commit.new_folder(MODEL_DIR))
        scored = score_pairs(examples.where("held_out"), commit).select(
            *QUERY_FILE_KEY, "gain", "tfidf", "score"
        )
        scored = commit.write_counting(HELD_OUT_PAIRS, scored, "n_held_out")
        n_held_out = commit.notes["n_held_out"]
        commit.notes["agreement"] = measure_pairwise_accuracy(
            scored, "score", "tfidf", max_group_rows=n_held_out
        )
    log.info(
        "Held-out agreement of the ranking at %s: %s", path, commit.notes["agreement"]
    )
    return rank_within(
        scored.drop("tfidf"), ["query_id"], [desc("score"), "file_id"], n_held_out
    )


def add_ranking_features(pairs: DataFrame) -> DataFrame:
    """Add match ``features`` for ``query_text`` against a book's title and ``words``; rename ``score`` to ``tfidf``."""
    query_words = col("asked")
    counts = col("counts")
    df = pairs.withColumn(
        "asked", null_to_empty_array(split_lowercase_words(col("query_text")))
    )
    df = df.withColumn(
        "counts",
        transform(query_words, lambda word: count_occurrences(col("words"), word)),
    )
    n_query_words = greatest(size(query_words), lit(1))
    n_matched = size(array_remove(counts, 0))
    n_in_title = size(
        array_intersect(
            query_words, null_to_empty_array(split_lowercase_words(col("title")))
        )
    )
    features = array(
        col("score"),
        col("score") / n_query_words,
        n_matched / n_query_words,
        (n_matched > 0).cast("double"),
        n_in_title / n_query_words,
        sum_by(counts, lambda count: count) / (size("words") + _DENSITY_SMOOTHING),
    )
    return df.withColumn("features", array_to_vector(features)).withColumnRenamed(
        "score", "tfidf"
    )


def score_pairs(features_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the model's ``score`` to the output of ``add_ranking_features``; fall back to ``tfidf`` if none was trained."""
    if MODEL_DIR not in snapshot.parts:
        return features_df.withColumn("score", col("tfidf"))
    predictions = LinearRegressionModel.load(snapshot.folder(MODEL_DIR)).transform(
        features_df
    )
    score = snapshot.note("tfidf_share") * col("tfidf") + col("correction")
    return predictions.withColumn("score", score).drop("correction")
