"""Classify pages as books, writers or other, using manually labelled training data."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, lower, transform

from litdex.functions.arrays import null_to_empty_array
from litdex.functions.sections import first_sentence
from litdex.functions.text import all_matches, split_terms
from litdex.learning import text_classifier
from litdex.sources.scratch import materialize

_N_FEATURES = 1 << 14


def train_page_classifier(pages: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Train on the ``train`` fold, save the model at ``path`` and return predictions for every page."""
    examples = materialize(
        pages.select("page_id", extract_page_features().alias("tokens"))
        .join(labels, "page_id", "left")
        .withColumnRenamed("page_kind", "label")
        .withColumn("held_out", col("fold") == "test")
    )
    train_df = examples.where((col("fold") == "train") & isnotnull("label"))
    estimator = LogisticRegression(
        family="multinomial", maxIter=12, regParam=0.003, standardization=False
    )
    text_classifier.train(train_df, estimator, _N_FEATURES, path)
    predictions = text_classifier.save_predictions(
        text_classifier.predict(examples, LogisticRegressionModel, path), path
    )
    renamed = predictions.withColumnsRenamed(
        {"label": "labelled_kind", "predicted": "predicted_kind"}
    )
    return renamed.select(
        "page_id", "predicted_kind", "confidence", "labelled_kind", "fold"
    )


def extract_page_features() -> Column:
    """Return a page's feature tokens, each prefixed with its source. Body text is excluded as noise."""
    text = lower("wikitext")
    tokens_by_source = {
        "title": split_terms(col("title")),
        "sentence": split_terms(first_sentence(text)),
        "template": all_matches(text, r"\{\{\s*+([\p{L} ]+)", 1),
        "parameter": all_matches(text, r"\|\s*+(\w++)\s*+=", 1),
        "heading": all_matches(text, r"==++ *+([^=\n]*[^=\n ])", 1),
        "category": all_matches(text, r"\[\[category:[^\]]*?(\p{L}++)\]\]", 1),
        "redirect": all_matches(text, r"\A\s*+#redirect"),
    }
    return concat(
        *(_prefix_tokens(source, tokens) for source, tokens in tokens_by_source.items())
    )


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return transform(
        null_to_empty_array(tokens), lambda token: concat(lit(f"{prefix}:"), token)
    )
