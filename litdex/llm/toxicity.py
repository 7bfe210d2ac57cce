"""Detect toxic documents with a string-kernel SVM that is robust to obfuscated spellings.

The model is fitted on a bounded sample of labelled documents and then broadcast. Scoring reads every
sentence of every text and requires no shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, struct

from litdex.llm.batches import add_columns, temp_column_name, utf8
from litdex.llm.sampling import bounded_sample, clean_binary_labels, uniform
from litdex.llm.sentence_svm import SentenceMachine
from litdex.operators.joins import skew_join
from litdex.sources.scratch import materialize

# Large enough that most words occur more than once within a batch.
_BATCH_BYTES = 4 << 20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_per_class: int = 2_500,
    max_bytes_per_class: int = 7 << 20,
    max_sentences: int = 4_000,
    n_landmarks: int = 384,
) -> SentenceMachine:
    """Fit a classifier on ``(doc_id, text)`` rows, which may be single sentences, and 0/1 ``(doc_id, toxic)`` labels.

    At most ``max_per_class`` documents are sampled per class, and their full texts are collected
    until they reach ``max_bytes_per_class``. Each of the solver's three passes uses up to
    ``max_sentences`` toxic sentences and as many additional clean ones. Null ids and labels are dropped,
    and identical texts are deduplicated. Without toxic examples, the model classifies nothing as toxic.
    """
    labelled = materialize(
        skew_join(
            documents.select("doc_id").distinct(),
            clean_binary_labels(labels, "toxic"),
            ["doc_id"],
        )
    )
    class_counts = dict(labelled.groupBy("label").count().collect())
    clean_sample, toxic_sample = (
        bounded_sample(
            labelled.where(col("label") == label),
            "doc_id",
            max_per_class,
            class_counts.get(label, 0),
        )
        for label in (0, 1)
    )
    sampled_docs = documents.select("doc_id", utf8("text").alias("content")).join(
        broadcast(clean_sample.union(toxic_sample)), "doc_id"
    )
    deduplicated = sampled_docs.groupBy("label", "content").agg(
        F.min(uniform(col("doc_id"))).alias("draw")
    )
    n_bytes = length("content")
    bytes_before = (
        F.sum(n_bytes).over(Window.partitionBy("label").orderBy("draw", "content"))
        - n_bytes
    )
    sample = (
        deduplicated.withColumn("before", bytes_before)
        .where(col("before") < max_bytes_per_class)
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("before", "ascending")])

    sample_labels = sample["label"].to_numpy()
    class_weights = np.array(
        [class_counts.get(0, 0), class_counts.get(1, 0)]
    ) / np.bincount(sample_labels, minlength=2).clip(1)
    return SentenceMachine.fit(
        sample["content"].to_pylist(),
        sample_labels == 1,
        class_weights[sample_labels],
        n_landmarks,
        max_sentences,
    )


def score_toxicity(documents: DataFrame, model: SentenceMachine) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` is toxic. A text without words scores 0."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        documents,
        "score double",
        lambda texts: [broadcast_model.value.predict(texts.to_pylist())],
        utf8("text"),
        slab_size=_BATCH_BYTES,
    )


def drop_toxic(
    documents: DataFrame, model: SentenceMachine, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all input columns."""
    row_col = temp_column_name("row")
    scored = score_toxicity(documents.select("text", struct("*").alias(row_col)), model)
    return scored.where(col("score") < threshold).select(f"{row_col}.*")
