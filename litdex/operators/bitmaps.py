"""Intersect large id sets as bitmaps, shuffling one bit per id instead of one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_and_agg,
    bitmap_construct_agg,
    bitmap_count,
    col,
    conv,
    count,
    lit,
    posexplode,
    regexp_extract_all,
    shiftright,
)

from litdex.operators.joins import skew_join
from litdex.sources.scratch import materialize

# Spark's bitmaps have 2 ** 15 bits. Results are split into words of 2 ** 6 bits.
_BITMAP_BITS = 15
_WORD_BITS = 6
_WORDS_PER_BITMAP = 1 << (_BITMAP_BITS - _WORD_BITS)

# Words are parsed as big-endian, so a bit position within a word must be XORed with this mask.
_BYTE_ORDER = 0b111000


def intersect_sets(
    df: DataFrame, key_col: str, set_id_col: str, n_sets_col: str, item_col: str
) -> DataFrame:
    """Keep the rows of a materialized table whose integer ``item_col`` is in all ``n_sets_col`` sets of their key.

    Each row assigns its item to the set in ``set_id_col``. Each range of 32,768 ids is intersected
    independently, so a key with very many items does not cause skew.
    """
    position = col(item_col).bitwiseAND((1 << _BITMAP_BITS) - 1)
    intersections = (
        df.groupBy(
            key_col,
            n_sets_col,
            shiftright(item_col, _BITMAP_BITS).alias("range_no"),
            set_id_col,
        )
        .agg(bitmap_construct_agg(position).alias("bitmap"))
        .groupBy(key_col, n_sets_col, "range_no")
        .agg(bitmap_and_agg("bitmap").alias("bitmap"), count("*").alias("n_present"))
        .where((col("n_present") == col(n_sets_col)) & (bitmap_count("bitmap") > 0))
    )
    hex_words = regexp_extract_all(F.hex("bitmap"), lit(".{16}"), 0)
    bitmap_words = (
        intersections.select(
            key_col, "range_no", posexplode(hex_words).alias("place", "digits")
        )
        .where(col("digits") != "0" * 16)
        .select(
            key_col,
            (col("range_no") * _WORDS_PER_BITMAP + col("place")).alias("word_no"),
            conv("digits", 16, -10).cast("bigint").alias("word"),
        )
    )
    joined = skew_join(
        df.withColumn("word_no", shiftright(item_col, _WORD_BITS)),
        materialize(bitmap_words),
        [key_col, "word_no"],
    )
    bit_index = (
        col(item_col)
        .bitwiseAND((1 << _WORD_BITS) - 1)
        .bitwiseXOR(_BYTE_ORDER)
        .cast("int")
    )
    return joined.where(bit_get("word", bit_index) == 1).select(*df.columns)
