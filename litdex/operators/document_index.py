"""Inverted index over book and writer documents, with document and collection frequencies."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import KW_ONLY, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    inline,
    isnotnull,
    size,
    when,
)

from litdex.functions.arrays import term_counts
from litdex.functions.scoring import score_desc, log_tf, idf
from litdex.functions.text import (
    TermRule,
    field_terms,
    split_lowercase_words,
    split_terms,
)
from litdex.functions.word_breaks import unicode_terms
from litdex.operators.barriers import block_pushdown
from litdex.operators.joins import (
    lookup_join,
    pruned_lookup_join,
    skew_join,
    select_affected_rows,
)
from litdex.operators.ranking import top_k
from litdex.operators.trigrams import TrigramIndex
from litdex.sources.scratch import materialize

ABSTRACT_FIELD = "abstract"
WRITER_FIELD = "writers_name"
NAME_FIELDS = ("file_name", "title", "author", WRITER_FIELD)
STORED_COLUMNS = (
    "file_id",
    "file_name",
    "kind",
    "title",
    "author",
    "nationality",
    "abstract",
)


@dataclass(frozen=True)
class DocumentIndex(ABC):
    """A searchable view of ``documents``, which holds the ``STORED_COLUMNS`` of all ``n_documents`` files.

    ``term_rule`` tokenizes both field values and queries. ``trigrams`` is set if a trigram index was saved.
    """

    documents: DataFrame
    n_documents: int
    _: KW_ONLY
    term_rule: TermRule = split_terms
    trigrams: TrigramIndex | None = None

    @abstractmethod
    def vocabulary(self) -> DataFrame:
        """Return the distinct ``(field, term)`` pairs."""

    @abstractmethod
    def postings_near(self, query_terms: DataFrame, *fields: str) -> DataFrame:
        """Return the postings of ``fields``, covering at least every ``term`` in ``query_terms``."""

    @abstractmethod
    def frequencies_near(self, query_words: DataFrame) -> DataFrame:
        """Return collection frequencies, covering at least every ``word`` in ``query_words``."""

    @abstractmethod
    def count_terms(
        self, query_terms: DataFrame, *fields: str
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """Return ``query_terms`` with each matching ``field`` and its ``df``, and a function to look up their postings."""

    def look_up_counted(self, query_terms: DataFrame, *fields: str) -> DataFrame:
        """Like ``look_up``, but add ``df``: the number of files that contain the term in that field."""
        term_stats, look_up = self.count_terms(query_terms, *fields)
        return look_up(materialize(term_stats))

    def look_up(self, query_terms: DataFrame, *fields: str) -> DataFrame:
        """Join the postings of ``fields`` to ``query_terms`` on ``term``, and on ``field`` if that column is present."""
        return skew_join(
            self.postings_near(query_terms, *fields),
            query_terms,
            _get_join_keys(query_terms),
            right_repeats=True,
        )

    def with_stored(self, hits: DataFrame, *columns: str) -> DataFrame:
        """Join the given stored columns to ``hits`` on ``file_id``."""
        return lookup_join(hits, self.documents.select("file_id", *columns), "file_id")


@dataclass(frozen=True)
class SavedDocumentIndex(DocumentIndex):
    """An index backed by saved tables of postings, document frequencies and collection frequencies.

    Each reader returns its whole table or, given lookup keys, a pruned subset that covers those keys.
    """

    read_documents: Callable[..., DataFrame]
    read_postings: Callable[..., DataFrame]
    read_terms: Callable[..., DataFrame]
    read_frequencies: Callable[..., DataFrame]

    def vocabulary(self) -> DataFrame:
        return self.read_terms().drop("df")

    def postings_near(self, query_terms: DataFrame, *fields: str) -> DataFrame:
        return self.read_postings(query_terms).where(col("field").isin(*fields))

    def frequencies_near(self, query_words: DataFrame) -> DataFrame:
        return self.read_frequencies(query_words)

    def count_terms(
        self, query_terms: DataFrame, *fields: str
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        term_stats = self.read_terms(query_terms).where(col("field").isin(*fields))
        return skew_join(
            term_stats, query_terms, _get_join_keys(query_terms), right_repeats=True
        ), lambda terms: self.look_up(terms, *fields)

    def with_stored(self, hits: DataFrame, *columns: str) -> DataFrame:
        return pruned_lookup_join(
            hits,
            self.documents.select("file_id", *columns),
            "file_id",
            self.read_documents,
        )


class ScannedDocumentIndex(DocumentIndex):
    """An index that scans the documents and counts only the queried words, which is cheaper for a single batch."""

    def vocabulary(self) -> DataFrame:
        return (
            build_document_postings(self.documents, term_rule=self.term_rule)
            .drop("file_id")
            .distinct()
        )

    def postings_near(self, query_terms: DataFrame, *fields: str) -> DataFrame:
        return build_document_postings(
            self.documents, *fields, term_rule=self.term_rule
        )

    def frequencies_near(self, query_words: DataFrame) -> DataFrame:
        return compute_collection_frequencies(
            select_affected_rows(
                explode_abstract_words(self.documents), query_words, ["word"]
            )
        )

    def count_terms(
        self, query_terms: DataFrame, *fields: str
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        postings = materialize(
            select_affected_rows(
                self.postings_near(query_terms, *fields),
                query_terms,
                _get_join_keys(query_terms),
            )
        )
        term_stats = skew_join(
            compute_document_frequencies(postings),
            query_terms,
            _get_join_keys(query_terms),
            right_repeats=True,
        )
        return term_stats, partial(
            skew_join, postings, on=["field", "term"], right_repeats=True
        )


def explode_field_values(documents: DataFrame, *fields: str) -> DataFrame:
    """Return ``(file_id, field, text)`` for ``fields``, defaulting to all indexed fields."""
    field_exprs = {
        "file_name": col("file_name"),
        "title": when(col("kind") == "book", col("title")),
        "author": col("author"),
        WRITER_FIELD: when(col("kind") == "writer", col("title")),
        ABSTRACT_FIELD: col("abstract"),
    }
    field_values = documents.select(
        "file_id", *(field_exprs[field].alias(field) for field in fields or field_exprs)
    )
    return field_values.unpivot("file_id", None, "field", "text")


def build_document_postings(
    documents: DataFrame, *fields: str, term_rule: TermRule = split_terms
) -> DataFrame:
    """Return the distinct ``(field, term, file_id)`` postings of ``fields`` (default: all), without a shuffle."""
    exploded_term = explode(array_distinct(field_terms(col("text"), term_rule)))
    return explode_field_values(documents, *fields).select(
        "field", exploded_term.alias("term"), "file_id"
    )


def compare_term_rules(documents: DataFrame) -> DataFrame:
    """Tokenize each indexed value into ``terms`` at Unicode word boundaries, and flag where ``split_terms`` differs."""
    values = block_pushdown(explode_field_values(documents), "text").where(
        isnotnull("text")
    )
    tokenized = values.withColumn("terms", unicode_terms(col("text")))
    differs = col("terms") != split_terms(col("text"))
    return tokenized.select(
        "file_id",
        "field",
        "terms",
        size("terms").alias("n_terms"),
        differs.alias("differs"),
    )


def compute_document_frequencies(postings: DataFrame) -> DataFrame:
    """Aggregate postings into ``(field, term, df)``, where ``df`` is the document frequency."""
    return postings.groupBy("field", "term").agg(count("*").alias("df"))


def explode_abstract_words(documents: DataFrame) -> DataFrame:
    """Return ``(file_id, word)`` for every lower-cased word of every abstract, including duplicates."""
    return documents.select(
        "file_id", explode(split_lowercase_words(col("abstract"))).alias("word")
    )


def compute_collection_frequencies(words: DataFrame) -> DataFrame:
    """Aggregate the output of ``explode_abstract_words`` into ``(word, cf)``, where ``cf`` is the collection frequency."""
    return words.groupBy("word").agg(count("*").alias("cf"))


def compute_term_frequencies(documents: DataFrame) -> DataFrame:
    """Return ``(file_id, word, tf)`` for every distinct word of every abstract, without a shuffle."""
    return documents.select(
        "file_id",
        inline(term_counts(split_lowercase_words(col("abstract")))).alias("word", "tf"),
    )


def compute_word_statistics(index: DocumentIndex) -> DataFrame:
    """Return each word's collection frequency (``cf``), book count (``n_books``) and search weight (``idf``)."""
    word_stats = (
        compute_term_frequencies(index.documents)
        .groupBy("word")
        .agg(F.sum("tf").alias("cf"), count("*").alias("n_books"))
    )
    return word_stats.withColumn("idf", idf(index.n_documents, col("cf")))


def extract_top_keywords(index: DocumentIndex, k: int = 5) -> DataFrame:
    """Return the ``k`` words with the highest TF-IDF ``weight`` in each book."""
    counts = materialize(compute_term_frequencies(index.documents))
    counts = skew_join(
        counts, counts.groupBy("word").agg(F.sum("tf").alias("cf")), ["word"]
    )
    weighted = counts.withColumn(
        "weight", log_tf(col("tf")) * idf(index.n_documents, col("cf"))
    )
    top_words = top_k(weighted, ["file_id"], [score_desc("weight"), "word"], k)
    return top_words.select("file_id", "rank", "word", "tf", "weight")


def _get_join_keys(query_terms: DataFrame) -> list[str]:
    return [name for name in ("field", "term") if name in query_terms.columns]
