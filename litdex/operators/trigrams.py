"""Expand wildcards at any position in a pattern using a character trigram index of the vocabulary.

Each term is padded with boundary markers and indexed by all of its trigrams. A pattern
is tested only against the terms that contain its rarest literal n-gram.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    like,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    zeroifnull,
)

from litdex.operators.joins import skew_join
from litdex.settings import MAX_SORT_ROWS
from litdex.sources.scratch import materialize, materialize_with_metric

# Marks the start and end of a term.
_BOUNDARY_MARKER = "\n"
_GRAM_LENGTH = 3

_PATTERN_KEY = ["field", "word"]


def build_trigram_postings(vocabulary: DataFrame) -> DataFrame:
    """Explode distinct ``(field, term)`` rows into distinct ``(field, gram, term)`` rows, without a shuffle."""
    padded = vocabulary.withColumn(
        "framed",
        concat(
            lit(_BOUNDARY_MARKER), "term", lit(_BOUNDARY_MARKER * (_GRAM_LENGTH - 1))
        ),
    )
    return padded.select(
        "field", explode(_extract_trigrams(col("framed"))).alias("gram"), "term"
    )


def repartition_terms(vocabulary: DataFrame) -> DataFrame:
    """Repartition distinct ``(field, term)`` rows so that each task can sort the trigrams of its own terms.

    Spark would size the partitions by the vocabulary's compressed bytes, about 1% of its trigrams' in-memory size.
    """
    terms, n_postings = materialize_with_metric(
        vocabulary.select("field", "term"), F.sum(F.length("term") + 1)
    )
    return terms.repartition(
        n_postings // MAX_SORT_ROWS.of(terms.sparkSession) + 1, "field", "term"
    )


def count_trigrams(postings: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_trigram_postings`` into ``(field, gram, n_terms)``."""
    return postings.groupBy("field", "gram").agg(count("*").alias("n_terms"))


@dataclass(frozen=True)
class TrigramIndex:
    """Trigram ``counts``, one or more rows per trigram, and a reader for a superset of the requested postings."""

    counts: DataFrame
    read_entries: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "TrigramIndex":
        """Index a materialized vocabulary on the fly, for a single batch."""
        postings = build_trigram_postings(vocabulary)
        return cls(count_trigrams(postings), lambda _: postings)

    def expand(self, patterns: DataFrame) -> DataFrame:
        """Join each row to every ``term`` in its ``field`` that matches the ``*`` and ``?`` pattern in ``word``."""
        like_pattern = translate(regexp_replace("word", r"[\\%_]", r"\\$0"), "*?", "%_")
        matches = self.candidates(patterns).where(like("term", like_pattern)).distinct()
        return skew_join(matches, patterns, _PATTERN_KEY, right_repeats=True)

    def candidates(self, patterns: DataFrame) -> DataFrame:
        """Return ``(field, word, term)`` for the terms that contain each pattern's rarest n-gram.

        An n-gram shorter than three characters matches all trigrams that start with it.
        """
        literals = array_remove(
            split(concat(lit(_BOUNDARY_MARKER), "word", lit(_BOUNDARY_MARKER)), "[*?]"),
            "",
        )
        exploded_ngram = explode(flatten(transform(literals, _extract_trigrams))).alias(
            "piece"
        )
        pattern_ngrams = materialize(
            patterns.select(*_PATTERN_KEY, exploded_ngram).distinct()
        )

        prefixes = array(
            *(substring("gram", 1, length + 1) for length in range(_GRAM_LENGTH))
        )
        prefix_counts = self.counts.withColumn("piece", explode(prefixes))
        matched_counts = skew_join(
            prefix_counts, pattern_ngrams, ["field", "piece"], right_repeats=True
        )
        # The union keeps n-grams that occur in no term, so they get zero cost and are selected as the rarest.
        costs = matched_counts.unionByName(
            pattern_ngrams, allowMissingColumns=True
        ).groupBy(*_PATTERN_KEY, "piece")
        costs = costs.agg(
            zeroifnull(F.sum("n_terms")).alias("cost"),
            collect_set("gram").alias("grams"),
        )
        rarest = costs.groupBy(*_PATTERN_KEY).agg(
            min_by("grams", "cost").alias("grams")
        )
        lookup_grams = materialize(
            rarest.select(*_PATTERN_KEY, explode("grams").alias("gram"))
        )
        postings = skew_join(
            self.read_entries(lookup_grams),
            lookup_grams,
            ["field", "gram"],
            right_repeats=True,
        )
        return postings.select(*_PATTERN_KEY, "term")


def _extract_trigrams(text: Column) -> Column:
    """Return an array of the text's distinct trigrams, or of the text itself if it is shorter than a trigram."""
    return array_distinct(
        regexp_extract_all(text, lit(rf"(?s)(?=(.{{{_GRAM_LENGTH}}}|\A.+))."), 1)
    )
