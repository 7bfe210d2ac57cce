"""Train a genre family classifier on abstracts to impute missing book genres."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from litdex.functions.text import split_lowercase_words
from litdex.learning import text_classifier
from litdex.sources.scratch import materialize

# Books whose id is a multiple of this are held out for evaluation.
HOLD_OUT_EVERY = 5

_N_FEATURES = 1 << 16


def train_genre_classifier(books: DataFrame, path: str) -> DataFrame:
    """Train on the books with a ``family``, save the model at ``path`` and return predictions for every book."""
    has_family = isnotnull("family")
    examples = materialize(
        books.select(
            "file_id",
            split_lowercase_words(col("abstract")).alias("tokens"),
            col("family").alias("label"),
            (has_family & (col("file_id") % HOLD_OUT_EVERY == 0)).alias("held_out"),
        )
    )
    train_df = examples.where(isnotnull("label") & ~col("held_out"))
    # Complement naive Bayes handles class imbalance, so the largest family does not dominate the predictions.
    text_classifier.train(
        train_df, NaiveBayes(modelType="complement"), _N_FEATURES, path
    )
    predictions = text_classifier.save_predictions(
        text_classifier.predict(examples, NaiveBayesModel, path), path
    )
    return predictions.withColumnsRenamed(
        {"label": "family", "predicted": "predicted_family"}
    )
