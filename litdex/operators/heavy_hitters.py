"""Find the most frequent values of a column in one pass, with bounded memory and without shuffling input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

# Per-task sketches are merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def find_heavy_hitters(
    df: DataFrame, value: Column, k: int, n_tracked: int
) -> DataFrame:
    """Return a single row with ``heaviest`` (up to ``k`` structs of ``item`` and ``count``) and the ``total`` row count.

    ``value`` must not be null. Counts are approximate, with an error of at most ``total * 6 / n_tracked``.
    """
    grouped_values = df.select(
        value.alias("value"), pmod(spark_partition_id(), _MERGE_GROUPS).alias("group")
    )
    sketch = expr(f"approx_top_k(value, {n_tracked}, {n_tracked})")
    # Carry the total row count through the aggregation as the count of a sentinel null item.
    row_count_entry = struct(lit(None).alias("item"), F.count("*").alias("count"))
    item, count = col("item"), col("count")
    return (
        grouped_values.groupBy("group")
        .agg(concat(sketch, array(row_count_entry)).alias("counts"))
        .select(inline("counts"))
        .groupBy(item)
        .agg(F.sum(count).alias("count"))
        .orderBy(item.isNotNull(), count.desc())
        .limit(k + 1)
        .agg(
            collect_list(when(item.isNotNull(), struct(item, count))).alias("heaviest"),
            zeroifnull(F.sum(when(item.isNull(), count))).alias("total"),
        )
    )
