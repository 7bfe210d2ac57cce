"""Partition pruning for key lookups on hash-partitioned tables.

Lookup keys are never collected in driver code. Their buckets are broadcast for a semi join on the
partition columns, and Spark's dynamic partition pruning reuses that broadcast to select partitions.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, pmod, xxhash64

from litdex.operators.joins import fits_broadcast
from litdex.sources.scratch import materialize

BUCKET_COLUMN = "bucket"

ScanFilter = Callable[[DataFrame], DataFrame]


def compute_bucket(columns: Sequence[str], n_buckets: int) -> Column:
    """Return a row's hash bucket ID. IDs start at ``n_buckets``, so power-of-two bucket counts never overlap."""
    return (n_buckets + pmod(xxhash64(*columns), n_buckets)).cast("int")


def build_pruning_filter(
    lookup_keys: DataFrame, bucket_by: Sequence[str], bucket_counts: Collection[int]
) -> ScanFilter:
    """Return a scan filter that keeps all rows matching ``lookup_keys``, possibly with false positives.

    The scanned folders may use any of ``bucket_counts``. If the keys are too large to broadcast,
    the filter falls back to their distinct bucket IDs, of which there are at most ``sum(bucket_counts)``.
    """
    buckets = explode(
        array(*(compute_bucket(bucket_by, n_buckets) for n_buckets in bucket_counts))
    )
    keys = materialize(lookup_keys.distinct().withColumn(BUCKET_COLUMN, buckets))
    if not fits_broadcast(keys):
        keys = materialize(keys.select(BUCKET_COLUMN).distinct())
    # Dynamic partition pruning requires a filter on the build side, so add an always-true predicate.
    broadcast_keys = broadcast(keys.where(col(BUCKET_COLUMN) > 0))
    return lambda df: df.join(broadcast_keys, keys.columns, "left_semi")
