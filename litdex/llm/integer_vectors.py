"""Integer vectors, whose exact inner products make comparisons and ties reproducible across platforms."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt, transform, when

from litdex.functions.arrays import sum_by
from litdex.llm.cells import squared_norms
from litdex.operators.barriers import block_pushdown
from litdex.operators.sieves import deduplicate_by_key
from litdex.sources.scratch import materialize

# Sentinel lower than any valid score.
MIN_SCORE = -(2**63 - 1)

# Maximum rounding error of a double-precision bound, relative to the product of the two vector norms.
ROUNDING_TOLERANCE = 1e-9

# Just below the square root of the largest 64-bit integer.
_MAX_NORM = 3_037_000_000


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantise each component ``x`` of ``embedding`` to ``floor(scale * x)``; null or non-finite values become null."""

    def quantise_component(value: Column) -> Column:
        # Spark orders NaN above infinity, so this comparison also excludes NaN.
        return when(F.abs(value) < float("inf"), floor(scale * value))

    return vectors.withColumn(
        "embedding",
        transform(col("embedding").cast("array<double>"), quantise_component),
    )


def prepare_vectors(vectors: DataFrame, *extra_columns: str) -> DataFrame:
    """Validate and materialize ``vec_id``, the integer ``embedding``, ``extra_columns`` and ``length`` (the L2 norm).

    Drops rows with a null in any of these columns or in a component, and vectors whose norm is large enough
    that a score could overflow 64 bits. Deduplicates by id, keeping the row that sorts first.
    """
    if vectors.schema["embedding"].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError("The embeddings must hold integers; see quantise.")
    norm = sqrt(
        sum_by(col("embedding").cast("array<double>"), lambda value: value * value)
    ).alias("length")
    with_norms = block_pushdown(
        vectors.select(col("vec_id").cast("bigint"), "embedding", *extra_columns, norm),
        "length",
    )
    valid_vectors = materialize(with_norms.dropna().where(col("length") < _MAX_NORM))
    return deduplicate_by_key(valid_vectors, "vec_id", ["embedding", *extra_columns])


def cast_for_exact_products(*matrices: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keep integer-valued matrices as doubles for speed, or cast them to int64 if a product could lose precision."""
    is_exact = all(squared_norms(matrix).max() < 2**52 for matrix in matrices)
    return (
        matrices if is_exact else tuple(matrix.astype(np.int64) for matrix in matrices)
    )
