"""Filter a large table by the keys of another without shuffling the non-matching rows.

Key sets too large to broadcast are encoded in a Bloom filter of bounded size. The filter is a table of
64-bit words, so the membership test is a broadcast join and a bitmask. Beyond a few million keys
the false positive rate rises, which costs time but never changes a result.
"""

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from litdex.operators.joins import fits_broadcast, skew_join
from litdex.operators.ranking import Order, first_per_key
from litdex.sources.scratch import materialize, materialize_with_metric

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 20

# Offsets of the 6-bit hash slices that select which bits a key sets.
_BIT_SHIFTS = (40, 46, 52, 58)


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows of ``df`` that match ``keys`` on the key columns, possibly with some false positives."""
    keys, n_keys = materialize_with_metric(keys, count("*"))
    if fits_broadcast(keys):
        return df.join(broadcast(keys), keys.columns, "left_semi")
    return _split_by_bloom_filter(df, keys, n_keys)[0]


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a materialized ``df`` into the rows that match the distinct ``keys`` and the rest, with no false positives."""
    keys, n_keys = materialize_with_metric(keys, count("*"))
    if not n_keys:
        return df.limit(0), df
    candidates, non_candidates = (
        (df, df.limit(0))
        if fits_broadcast(keys)
        else _split_by_bloom_filter(df, keys, n_keys)
    )
    matched, unmatched = (
        skew_join(candidates, keys, keys.columns, how)
        for how in ("left_semi", "left_anti")
    )
    return matched.select(*df.columns), non_candidates.unionByName(unmatched)


def deduplicate_by_key(df: DataFrame, key: str, order: Order) -> DataFrame:
    """Deduplicate a materialized table like ``first_per_key``, but sort only the rows with a duplicate ``key``.

    Intended for tables with few duplicates. Rows with a null key are dropped.
    """
    non_null_rows = df.where(isnotnull(key))
    duplicate_rows, unique_rows = split_by_keys(
        non_null_rows, non_null_rows.groupBy(key).count().where("count > 1").select(key)
    )
    return unique_rows.unionByName(first_per_key(duplicate_rows, [key], order))


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that may match a key and those that definitely do not."""
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(key_hash, lit(min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)))
    bits = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), _extract_bit_index(key_hash, shift)
        )
        for shift in _BIT_SHIFTS
    )
    mask = reduce(Column.bitwiseOR, bits)

    index_col, word_col = (f"{name}_{uuid4().hex}" for name in ("number", "word"))
    bloom_filter = materialize(
        keys.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(word_col))
    )
    joined = df.join(broadcast(bloom_filter), word_index == col(index_col), "left")
    might_match = col(word_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(might_match).drop(index_col, word_col), joined.where(
        ~might_match
    ).drop(index_col, word_col)


def _extract_bit_index(key_hash: Column, shift: int) -> Column:
    return shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
