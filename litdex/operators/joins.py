"""Equi-joins that handle key skew and avoid shuffling a large table to look up a few rows."""

from collections.abc import Callable, Sequence
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from litdex.operators.heavy_hitters import find_heavy_hitters
from litdex.sources.files import FileSystemPath
from litdex.sources.scratch import materialize

# Safety factor for plans containing an explode, since Spark's size estimate ignores the extra rows.
_EXPLODE_MARGIN = 64

# Lower bound on the size of a broadcast row, and the most Parquet footers worth reading for a row count.
_MIN_ROW_BYTES = 8
_MAX_FOOTERS = 1_000

# Sized to keep the hot-key sketch's count error below half a salt bucket; Spark caps the sketch at a million items.
_TRACKED_KEYS_PER_SALT = 16
_MAX_TRACKED_KEYS = 1_000_000
_SALTS_PER_PARTITION = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate counts compressed bytes, in which repeated values take next to no room. So the
    rows that the Parquet files below the plan declare must fit as well.
    """
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    plan = df._jdf.queryExecution().optimizedPlan()
    estimated_bytes = int(str(plan.stats().sizeInBytes()))
    if estimated_bytes > threshold or (
        estimated_bytes * _EXPLODE_MARGIN > threshold and "Generate " in plan.toString()
    ):
        return False
    files = [file for file in df.inputFiles() if file.endswith(".parquet")]
    return (
        len(files) <= _MAX_FOOTERS
        and sum(_read_parquet_row_count(spark, file) for file in files) * _MIN_ROW_BYTES
        <= threshold
    )


@lru_cache(maxsize=4096)
def _read_parquet_row_count(spark: SparkSession, file: str) -> int:
    return FileSystemPath(spark, unquote(file)).parquet_rows()


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    right_repeats: bool = False,
) -> DataFrame:
    """Join ``left``, which may have hot keys, to ``right``; ``how`` is inner, left, left_semi or left_anti.

    ``right`` is broadcast if it fits; if its estimate is too large, it is materialized and checked
    again. If no broadcast is possible, hot keys are detected in one pass and salted. Set
    ``right_repeats`` if ``right`` may have hot keys too.
    """
    if not fits_broadcast(right):
        right = materialize(right)
    if fits_broadcast(right):
        return left.join(broadcast(right), list(on), how)
    if how == "inner" and fits_broadcast(left):
        return broadcast(left).join(right, list(on))
    return _salted_join(
        left, right, on, how, right_repeats and how in ("inner", "left")
    )


def lookup_join(hits: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Inner-join ``hits`` to a lookup ``table`` that is unique on the join key ``on``.

    If the table is large, the hits are materialized first. Their actual size lets Spark broadcast
    them when they are small, so the table is scanned but not shuffled.
    """
    return (hits if fits_broadcast(table) else materialize(hits)).join(table, on)


def pruned_lookup_join(
    hits: DataFrame,
    table: DataFrame,
    on: str,
    read_pruned: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like ``lookup_join``, but for a large table scan only the rows that ``read_pruned`` returns for the hits."""
    if fits_broadcast(table):
        return hits.join(table, on)
    hits = materialize(hits)
    return hits.join(read_pruned(hits).select(*table.columns), on)


def prefilter_for_join(
    table: DataFrame, other: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows of a large ``table`` that have no match in ``other``, using a broadcast semi-join before any shuffle.

    The table is returned unchanged if it is small or the distinct join keys are too large to broadcast.
    """
    if fits_broadcast(table):
        return table
    keys = materialize(other.select(*on).distinct())
    return (
        table.join(broadcast(keys), list(on), "left_semi")
        if fits_broadcast(keys)
        else table
    )


def select_affected_rows(
    table: DataFrame, changes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return exactly the rows of ``table`` whose join key appears in ``changes``."""
    return skew_join(table, changes.select(*on).distinct(), on, "left_semi")


def with_group_share(
    counts: DataFrame, count_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's share of its group's total ``count_col``; null keys form their own group."""
    keyed = counts.withColumn("group", struct(*group_cols))
    totals = keyed.groupBy("group").agg(F.sum(count_col).alias("total"))
    with_totals = skew_join(keyed, totals, ["group"])
    return with_totals.select(
        *counts.columns, (col(count_col) / col("total")).alias(output_col)
    )


def _salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, salt_right: bool
) -> DataFrame:
    """Split each hot key into salt buckets and replicate the other side's matching rows to every bucket."""
    key_hash = xxhash64(*on)
    right = right.dropna(subset=list(on))
    n_left_salts = _salt_count_per_key(left, key_hash)
    n_right_salts = _salt_count_per_key(right, key_hash) if salt_right else lit(1)

    def add_salts(
        df: DataFrame,
        salt_col: str,
        n_salts: Column,
        other_salt_col: str,
        n_other_salts: Column,
    ) -> DataFrame:
        # Hashing keeps salts deterministic across task retries; including the partition ID also spreads duplicate rows.
        return df.withColumn("origin", spark_partition_id()).select(
            *df.columns,
            pmod(F.hash(*df.columns, col("origin")), n_salts).alias(salt_col),
            explode(sequence(lit(0), n_other_salts - 1)).alias(other_salt_col),
        )

    salted_left = add_salts(
        left, "left_slice", n_left_salts, "right_slice", n_right_salts
    )
    salted_right = add_salts(
        right, "right_slice", n_right_salts, "left_slice", n_left_salts
    )
    # Force a sort-merge join, or Spark would broadcast the oversized side based on its compressed size.
    hinted_right = salted_right.withColumn("matched", lit(True)).hint("merge")
    joined = salted_left.join(hinted_right, [*on, "left_slice", "right_slice"], how)
    if how == "left" and salt_right:
        # A key that is hot on the right always has matches, so drop the unmatched rows caused by empty salt buckets.
        joined = joined.where(isnotnull("matched") | (n_right_salts == 1))
    return joined.drop("left_slice", "right_slice", "matched")


def _salt_count_per_key(df: DataFrame, key: Column) -> Column:
    """Return an expression for the number of salts that keeps each bucket of ``key`` well below a partition's size."""
    salt_budget = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALTS_PER_PARTITION
    )
    # At most this many keys can be frequent enough to get two salts each.
    max_hot_keys = min(salt_budget // 2, _MAX_TRACKED_KEYS)
    heavy_hitters, total = find_heavy_hitters(
        df,
        key,
        max_hot_keys,
        min(_TRACKED_KEYS_PER_SALT * salt_budget, _MAX_TRACKED_KEYS),
    ).first()
    salt_counts = {
        item: min(count, count * salt_budget // total) for item, count in heavy_hitters
    }
    hot_key_salts = {item: n for item, n in salt_counts.items() if n > 1}
    if not hot_key_salts:
        return lit(1)
    salt_count_map = expr(
        f"map({', '.join(f'{item}L, {n}' for item, n in hot_key_salts.items())})"
    )
    return when(key.isin(list(hot_key_salts)), salt_count_map[key]).otherwise(1)
