"""Optimizer barriers and partition sizing for text expressions that cost far more than their input size suggests."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from litdex.settings import MAX_SORT_ROWS, ConfigurableLimit

# Above this many shuffle partitions, each map task buffers all its rows in memory until they spill.
_BYPASS_MERGE_THRESHOLD = ConfigurableLimit(
    "spark.shuffle.sort.bypassMergeThreshold", 200
)

# That buffering costs more than larger partitions, so partitions first grow to this multiple of their target size.
_MAX_SCALE_FACTOR = 4


def block_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that later filters and joins reuse the computed values of ``columns``.

    Spark pushes a filter below a projection by inlining the column's whole expression once per
    reference, which can evaluate a chain of regexes several times per row. Filters on a generator's
    output are not pushed down, and the generator used here emits exactly one row per input row.
    """
    return df.select(
        *(name for name in df.columns if name not in columns),
        inline(array(struct(*columns)))
    ).select(*df.columns)


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count so that AQE does not coalesce rows that are about to fan out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_sort_partitions(df: DataFrame, row_weight: int = 1) -> int:
    """Count ``df`` and return the number of partitions for sorting it, treating each row as ``row_weight`` short rows.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory that repetitive rows use.
    """
    n_tasks = df.count() * row_weight // MAX_SORT_ROWS.of(df.sparkSession) + 1
    return max(
        min(n_tasks, _BYPASS_MERGE_THRESHOLD.of(df.sparkSession)),
        math.ceil(n_tasks / _MAX_SCALE_FACTOR),
    )
