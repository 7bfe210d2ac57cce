"""Size thresholds for switching between simple and large-data execution plans; they never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are sorted across multiple tasks instead of one. Searches
# with more postings than this prune their postings.
MAX_GROUP_ROWS = ConfigurableLimit("spark.litdex.maxGroupRows", 250_000)

# Rows that fan out within a task are sorted in chunks of roughly this many rows.
MAX_SORT_ROWS = ConfigurableLimit("spark.litdex.maxSortRows", 500_000)

# Lists with more values than this are joined instead of being inlined as literals in the query plan.
MAX_INLINE_VALUES = ConfigurableLimit("spark.litdex.maxInlineValues", 2_000)

# Target hash bucket size when partitioning saved tables for key lookups.
BUCKET_BYTES = ConfigurableLimit("spark.litdex.bucketBytes", 128 << 20)
