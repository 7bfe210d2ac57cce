"""Flag and filter values using manually curated lists, such as stop words and genres."""

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    contains,
    explode,
    isnotnull,
    left,
    length,
    lit,
    lower,
    right,
    sequence,
)

from litdex.functions.arrays import null_to_empty_array
from litdex.operators.joins import skew_join
from litdex.settings import MAX_INLINE_VALUES


class WordList:
    """A list of lower-case entries backed by a single-column DataFrame; duplicates have no effect.

    A short list is inlined into the query plan as literals to avoid a join. A long one is joined.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries.toDF("entry").dropna()

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read a single-column ``.parquet`` table, or otherwise a text file with one entry per line."""
        if path.rstrip("/").endswith(".parquet"):
            return cls(spark.read.parquet(path))
        return cls(spark.read.text(path).where("value != ''"))

    def flag_listed(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is true where ``column`` equals an entry."""
        if self._inline is None:
            return _flag_by_join(df, column, flag_col, self.entries)
        return df.withColumn(
            flag_col, coalesce(col(column).isin(self._inline), lit(False))
        )

    def flag_part_of_entry(
        self, df: DataFrame, column: str, flag_col: str
    ) -> DataFrame:
        """Add a boolean ``flag_col`` that is true where ``column``, a single line of text, is a substring of an entry."""
        if not self._inline:
            return _flag_by_join(df, column, flag_col, self._substrings())
        return df.withColumn(
            flag_col,
            coalesce(contains(lit("\n".join(self._inline)), column), lit(False)),
        )

    def remove_from(self, df: DataFrame, column: str, key: str) -> DataFrame:
        """Remove words whose lower-case form is listed from the array ``column``; ``key`` is the row id column."""
        if self._inline is not None:
            return df.withColumn(
                column, F.filter(column, lambda word: ~lower(word).isin(self._inline))
            )

        def is_unlisted(word: Column) -> Column:
            return ~array_contains(null_to_empty_array(col("listed")), lower(word))

        words = df.select(key, explode(column).alias("word")).select(
            key, lower("word").alias("entry")
        )
        listed_words = skew_join(words, self.entries, ["entry"], "left_semi")
        listed_per_row = listed_words.groupBy(key).agg(
            collect_set("entry").alias("listed")
        )
        return (
            df.join(listed_per_row, key, "left")
            .withColumn(column, F.filter(column, is_unlisted))
            .select(*df.columns)
        )

    @cached_property
    def _inline(self) -> list[str] | None:
        limit = MAX_INLINE_VALUES.of(self.entries.sparkSession)
        rows = self.entries.take(limit + 1)
        return sorted({row["entry"] for row in rows}) if len(rows) <= limit else None

    def _substrings(self) -> DataFrame:
        lengths = sequence(lit(0), length("entry"))
        suffixes = self.entries.select("entry", explode(lengths).alias("n")).select(
            right("entry", "n").alias("entry")
        )
        return suffixes.select("entry", explode(lengths).alias("n")).select(
            left("entry", "n").alias("entry")
        )


def _flag_by_join(
    df: DataFrame, column: str, flag_col: str, entries: DataFrame
) -> DataFrame:
    flags = entries.distinct().select(
        col("entry").alias(column), lit(True).alias(flag_col)
    )
    return skew_join(df, flags, [column], "left").select(
        *df.columns, isnotnull(flag_col).alias(flag_col)
    )
