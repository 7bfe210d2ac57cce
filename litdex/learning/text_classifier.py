"""Train, save and apply a bag-of-words classifier."""

import logging

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, avg, col, lit

from litdex.sources.store import Store, Table

MODEL_DIR = "model"
PREDICTIONS = Table("predictions")

# Limits the model size: it has one weight per label and feature, and is copied to every task.
_MAX_LABELS = 1_000

log = logging.getLogger(__name__)


def train(
    examples: DataFrame, estimator: ProbabilisticClassifier, n_features: int, path: str
) -> None:
    """Fit ``estimator`` to ``(tokens, label)`` rows and save the model at ``path``; empty input saves no model."""
    labels = sorted(
        row["label"]
        for row in examples.select("label").distinct().take(_MAX_LABELS + 1)
    )
    if len(labels) > _MAX_LABELS:
        raise ValueError(f"A classifier can tell at most {_MAX_LABELS} labels apart.")
    with Store(examples.sparkSession, path).replace() as commit:
        commit.notes.update(labels=labels, n_features=n_features)
        if labels:
            indexed = examples.withColumn(
                "label", array_position(lit(labels), col("label")) - 1
            )
            estimator.fit(_add_hashed_features(indexed, n_features)).save(
                commit.new_folder(MODEL_DIR)
            )


def predict(
    df: DataFrame, model_type: type[ProbabilisticClassificationModel], path: str
) -> DataFrame:
    """Add ``predicted`` and ``confidence`` to rows with ``tokens``; both are null if no model was trained."""
    snapshot = Store(df.sparkSession, path).head()
    labels = snapshot.note("labels")
    if not labels:
        return df.withColumns(
            {
                "predicted": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    scored = model_type.load(snapshot.folder(MODEL_DIR)).transform(
        _add_hashed_features(df, snapshot.note("n_features"))
    )
    return scored.select(
        *df.columns,
        lit(labels)[col("prediction").cast("int")].alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def save_predictions(predictions: DataFrame, path: str) -> DataFrame:
    """Save predictions alongside the model, record their ``accuracy`` on the ``held_out`` rows, and return them."""
    with Store(predictions.sparkSession, path).update() as commit:
        commit.drop(PREDICTIONS)
        saved = commit.write(PREDICTIONS, predictions.drop("tokens"))
        is_correct = (col("predicted") == col("label")).cast("int")
        commit.notes["accuracy"] = (
            saved.where("held_out").agg(avg(is_correct)).first()[0]
        )
    log.info("Held-out accuracy of the model at %s: %s", path, commit.notes["accuracy"])
    return saved


def _add_hashed_features(df: DataFrame, n_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=n_features, binary=True
    ).transform(df)
