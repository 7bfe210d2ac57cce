"""A multi-field inverted index over book records, represented as DataFrames.

Postings are computed within each record's row, so a term that appears in every book causes no skew.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline_outer,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from litdex.functions.arrays import null_to_empty_array, term_counts, term_positions
from litdex.functions.clauses import FIELDS
from litdex.functions.scoring import bm25_idf, bm25_tf
from litdex.functions.text import field_terms
from litdex.operators.joins import (
    lookup_join,
    pruned_lookup_join,
    skew_join,
    select_affected_rows,
)
from litdex.operators.near_words import join_by_prefix
from litdex.operators.records import DISPLAY_COLUMNS
from litdex.operators.trigrams import TrigramIndex
from litdex.sources.scratch import materialize

TERM_KEY = ("field", "term")


@dataclass(frozen=True)
class RecordIndex(ABC):
    """A searchable view of stored ``records``; ``n_records`` and ``trigrams`` are None when unavailable."""

    records: DataFrame
    n_records: int | None
    trigrams: TrigramIndex | None = field(default=None, kw_only=True)

    @abstractmethod
    def vocabulary(self) -> DataFrame:
        """Return each distinct ``(field, term)``."""

    @abstractmethod
    def field_lengths(self) -> DataFrame:
        """Return ``(field, length)`` for each field of each record."""

    @abstractmethod
    def postings_near(self, query_terms: DataFrame) -> DataFrame:
        """Return a superset of the postings for ``query_terms``, in the format of ``invert_term_vectors``."""

    @abstractmethod
    def look_up_beginnings(self, query_terms: DataFrame, prefix_col: str) -> DataFrame:
        """Join ``query_terms`` to each ``term`` matching the prefix in ``prefix_col``; ``tf`` is additive per ``record_id``."""

    @abstractmethod
    def look_up_books(self, query_terms: DataFrame) -> DataFrame:
        """Like ``look_up``, but add the ``book_id`` shared by all records with the same title and author."""

    def with_stored(self, hits: DataFrame, *columns: str) -> DataFrame:
        """Join the given stored columns to ``hits`` on ``record_id``."""
        return lookup_join(
            hits, self.records.select("record_id", *columns), "record_id"
        )

    def with_book(self, hits: DataFrame) -> DataFrame:
        """Join ``title`` and ``author`` to ``hits`` on ``record_id``."""
        return self.with_stored(hits, "title", "author")

    def look_up(self, query_terms: DataFrame) -> DataFrame:
        """Join the postings to ``query_terms`` on ``field`` and ``term``."""
        return skew_join(
            self.postings_near(query_terms), query_terms, TERM_KEY, right_repeats=True
        )

    def look_up_weighted(self, query_terms: DataFrame) -> DataFrame:
        """Like ``look_up``, but add each posting's BM25 ``weight``."""
        return skew_join(
            self.weighted_postings(query_terms),
            query_terms,
            TERM_KEY,
            right_repeats=True,
        )

    def weighted_postings(self, query_terms: DataFrame) -> DataFrame:
        """Return each posting for the fields and terms in ``query_terms`` once, with its BM25 ``weight``."""
        postings = materialize(
            select_affected_rows(self.postings_near(query_terms), query_terms, TERM_KEY)
        )
        field_stats = (
            self.field_lengths()
            .groupBy("field")
            .agg(
                count_if(col("length") > 0).alias("n_with_terms"),
                F.sum("length").alias("n_tokens"),
            )
        )
        doc_frequencies = postings.groupBy(*TERM_KEY).agg(count("*").alias("df"))
        with_stats = skew_join(postings, doc_frequencies, TERM_KEY).join(
            broadcast(field_stats), "field"
        )
        idf = bm25_idf(col("n_with_terms"), col("df"))
        weight = idf * bm25_tf(
            col("tf"), col("length"), col("n_tokens") / col("n_with_terms")
        )
        return with_stats.select(*postings.columns, weight.alias("weight"))


@dataclass(frozen=True)
class SavedRecordIndex(RecordIndex):
    """An index backed by persisted term vectors, postings and term statistics.

    ``read_records`` and ``read_postings`` return the full table or, given a DataFrame of lookup keys,
    a pruned superset of the matching rows.
    """

    vectors: DataFrame
    terms: DataFrame
    read_records: Callable[..., DataFrame]
    read_postings: Callable[..., DataFrame]

    def with_stored(self, hits: DataFrame, *columns: str) -> DataFrame:
        return pruned_lookup_join(
            hits,
            self.records.select("record_id", *columns),
            "record_id",
            self.read_records,
        )

    def vocabulary(self) -> DataFrame:
        return self.terms.select(*TERM_KEY)

    def field_lengths(self) -> DataFrame:
        return self.vectors.select("field", "length")

    def postings_near(self, query_terms: DataFrame) -> DataFrame:
        return self.read_postings(query_terms)

    def look_up_beginnings(self, query_terms: DataFrame, prefix_col: str) -> DataFrame:
        return self.look_up(
            materialize(join_by_prefix(self.vocabulary(), query_terms, prefix_col))
        )

    def look_up_books(self, query_terms: DataFrame) -> DataFrame:
        return self.look_up(query_terms).withColumn(
            "book_id", coalesce("copy_of", "record_id")
        )


@dataclass(frozen=True)
class ScannedRecordIndex(RecordIndex):
    """An index that scans the records directly and counts only the query terms, which is cheaper for a single batch."""

    n_records: int | None = None

    def vocabulary(self) -> DataFrame:
        return self._occurrences().select(*TERM_KEY).distinct()

    def field_lengths(self) -> DataFrame:
        return _tokenize(self.records).select("field", "length")

    def postings_near(self, query_terms: DataFrame) -> DataFrame:
        return (
            select_affected_rows(self._occurrences(), query_terms, TERM_KEY)
            .groupBy(*TERM_KEY, "record_id", "length")
            .agg(
                count("*").cast("int").alias("tf"),
                sort_array(collect_list("position")).alias("positions"),
            )
        )

    def look_up_beginnings(self, query_terms: DataFrame, prefix_col: str) -> DataFrame:
        return join_by_prefix(
            self._occurrences().withColumn("tf", lit(1)), query_terms, prefix_col
        )

    def look_up_books(self, query_terms: DataFrame) -> DataFrame:
        duplicates = (
            mark_duplicates(self.records, assign_book_ids(self.records))
            .select("record_id", "copy_of")
            .dropna()
        )
        joined = skew_join(self.look_up(query_terms), duplicates, ["record_id"], "left")
        return joined.withColumn("book_id", coalesce("copy_of", "record_id"))

    def _occurrences(self) -> DataFrame:
        exploded_terms = posexplode_outer("terms").alias("position", "term")
        return (
            _tokenize(self.records)
            .select("field", "record_id", "length", exploded_terms)
            .where(isnotnull("term"))
        )


def assign_book_ids(records: DataFrame) -> DataFrame:
    """Return each distinct ``book`` (title and author) with its lowest ``record_id`` as ``book_id``."""
    return records.groupBy(struct("title", "author").alias("book")).agg(
        F.min("record_id").alias("book_id")
    )


def mark_duplicates(records: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``copy_of``: the ``book_id`` for duplicate records, and null otherwise to save storage."""
    with_book_ids = skew_join(
        records.withColumn("book", struct("title", "author")), books, ["book"], "left"
    )
    return with_book_ids.select(
        *records.columns, nullif("book_id", "record_id").alias("copy_of")
    )


def keyword_text() -> Column:
    """Return the text of a stored record's keyword field."""
    return array_join("keywords", " ")


def build_term_vectors(
    records: DataFrame, *extra_cols: str, positions: bool = True
) -> DataFrame:
    """Return ``(record_id, *extra_cols, field, length, vector)``.

    Each vector lists the field's terms with their ``tf`` and, optionally, ``positions``.
    """
    vector = (term_positions if positions else term_counts)(col("terms"))
    return _tokenize(records, *extra_cols).select(
        "record_id", *extra_cols, "field", "length", vector.alias("vector")
    )


def invert_term_vectors(vectors: DataFrame) -> DataFrame:
    """Explode term vectors into postings, replacing ``vector`` with ``term`` and the entry's other fields."""
    return vectors.select(
        *vectors.drop("vector").columns, inline_outer("vector")
    ).where(isnotnull("term"))


def compute_term_statistics(postings: DataFrame) -> DataFrame:
    """Return the term dictionary: frequencies and first and last record id for each field and term."""
    return postings.groupBy(*TERM_KEY).agg(
        count("*").alias("df"),
        F.sum("tf").alias("total_tf"),
        F.max("tf").alias("max_tf"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )


def merge_term_statistics(statistics: DataFrame) -> DataFrame:
    """Merge the ``compute_term_statistics`` results of disjoint sets of records."""
    return statistics.groupBy(*TERM_KEY).agg(
        F.sum("df").alias("df"),
        F.sum("total_tf").alias("total_tf"),
        F.max("max_tf").alias("max_tf"),
        F.min("first_record_id").alias("first_record_id"),
        F.max("last_record_id").alias("last_record_id"),
    )


def _tokenize(records: DataFrame, *extra_cols: str) -> DataFrame:
    text_cols = (*map(col, DISPLAY_COLUMNS), keyword_text())
    field_texts = records.select(
        "record_id",
        *extra_cols,
        *(text.alias(name) for name, text in zip(FIELDS, text_cols, strict=True))
    )
    unpivoted = field_texts.unpivot(
        ["record_id", *extra_cols], list(FIELDS), "field", "text"
    )
    return unpivoted.withColumn(
        "terms", null_to_empty_array(field_terms(col("text")))
    ).withColumn("length", size("terms"))
