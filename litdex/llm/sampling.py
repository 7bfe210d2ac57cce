"""Deterministic hash-based sampling, keyed on each row and stable across partitionings, retries and runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, shiftrightunsigned, xxhash64


def uniform(key: Column, seed: int = 0) -> Column:
    """Hash ``key`` to a uniform value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / 2**52


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, n_rows: int, seed: int = 0
) -> DataFrame:
    """Sample ``max_rows`` of the ``n_rows`` input rows for model fitting, or all of them if there are fewer.

    An oversampling pre-filter keeps the number of rows sent to the final limit from growing with the task count.
    """
    random_value = uniform(col(key), seed)
    return (
        df.where(random_value < (1.2 * max_rows + 100) / max(n_rows, 1))
        .orderBy(random_value, *df.columns)
        .limit(max_rows)
    )


def clean_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per document labelled 0 or 1, resolving conflicting labels to 1."""
    label = col(label_column).cast("int")
    valid_labels = labels.where(isnotnull("doc_id") & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))
