"""Term weights for ranking."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, ln, log10, rint

# Standard BM25 parameters: term frequency saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75


def log_tf(tf: Column) -> Column:
    """Return ``1 + log10(tf)``, or 0 if the term does not occur."""
    return coalesce(1 + log10(tf), lit(0.0))


def idf(n_documents: int, frequency: Column) -> Column:
    """Return the inverse document frequency, ``|log10(n_documents / frequency)|``."""
    return F.abs(log10(n_documents / frequency))


def bm25_idf(n_documents: Column, doc_freq: Column) -> Column:
    """Return the BM25 IDF of a term that occurs in ``doc_freq`` of ``n_documents`` documents."""
    return ln(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25_tf(tf: Column, doc_length: Column, avg_doc_length: Column) -> Column:
    """Return the BM25 term frequency factor for ``tf`` occurrences in a document of ``doc_length`` terms."""
    return (
        tf
        * (BM25_K1 + 1)
        / (tf + BM25_K1 * (1 - BM25_B + BM25_B * doc_length / avg_doc_length))
    )


def score_desc(score_col: str) -> Column:
    """Sort descending by score rounded to six decimals, so that floating-point summation order cannot break ties."""
    return rint(col(score_col) * 1e6).desc()
