"""Skew-resistant ranking within groups that avoids sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from litdex.settings import MAX_GROUP_ROWS
from litdex.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group and add a 1-based integer ``rank``.

    For a small ``k``, Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = rank_within(df, keys, order, max_group_rows)
    return ranked.where(col("rank") <= k).withColumn("rank", col("rank").cast("int"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that comes first in ``order``."""
    return top_k(df, keys, order, 1).drop("rank")


def assign_ordered_ids(df: DataFrame, order: Order, id_col: str) -> DataFrame:
    """Add ids that increase monotonically, with gaps, in ``order``. The result is materialized to keep them stable."""
    return materialize(
        df.orderBy(*order).withColumn(id_col, monotonically_increasing_id())
    )


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Order, max_group_rows: int | None = None
) -> DataFrame:
    """Add a 1-based bigint ``rank`` within each group. Keys must not be null and ``order`` must have no ties.

    Uses a plain window if ``max_group_rows`` guarantees that every group is small. Otherwise the groups
    are range-partitioned, and only the per-partition row counts are brought together to compute offsets.
    """
    if _fits_one_task(df, max_group_rows):
        return df.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint"),
        )
    partitioned = materialize(
        df.orderBy(*keys, *order).withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*keys, "slice").agg(
        count("*").alias("n_rows"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets = partition_stats.select(
        *keys, "slice", (cumulative_count - col("last")).alias("offset")
    )
    return partitioned.join(offsets, [*keys, "slice"]).select(
        *df.columns, (col("serial") + col("offset")).alias("rank")
    )


def rank_with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add ``rank`` as in ``rank_within``, and ``previous``, which is ``value`` lagged by one row."""
    ranked = rank_within(df, keys, order, max_group_rows)
    if _fits_one_task(df, max_group_rows):
        return ranked.withColumn(
            "previous", lag(value).over(Window.partitionBy(*keys).orderBy(*order))
        )
    lagged = ranked.select(
        *keys, (col("rank") + 1).alias("rank"), value.alias("previous")
    )
    return ranked.join(lagged, [*keys, "rank"], "left").select(
        *ranked.columns, "previous"
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value_col`` within each group, including the current row.

    Keys must not be null. The groups are range-partitioned and each partition is summed independently,
    so only the per-partition totals are brought together.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("slice", spark_partition_id())
    )
    partition_totals = partitioned.groupBy(*keys, "slice").agg(
        F.sum(value_col).alias("amount")
    )
    offset = F.sum("amount").over(Window.partitionBy(*keys).orderBy("slice")) - col(
        "amount"
    )
    cumulative_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(
        partition_totals.select(*keys, "slice", offset.alias("before")),
        [*keys, "slice"],
    ).select(
        *df.columns,
        (col("before") + F.sum(value_col).over(cumulative_window)).alias(output_col)
    )


def _fits_one_task(df: DataFrame, n_rows: int | None) -> bool:
    return n_rows is not None and n_rows <= MAX_GROUP_ROWS.of(df.sparkSession)
