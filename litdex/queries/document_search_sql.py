"""DuckDB SQL equivalents of the document search queries."""

from litdex.queries.documents_sql import (
    COLLECTION_FREQUENCY_SQL,
    DOC_INDEX_BUILD_SQL,
    PARSED_DOCUMENTS_SQL,
    WORD_COUNTS_SQL,
)
from litdex.queries.sql_text import statement

_MATCHES_SQL = statement(
    "SELECT * FROM wanted JOIN postings USING (term)",
    postings=DOC_INDEX_BUILD_SQL,
    wanted=r"""
    SELECT DISTINCT query_id, query_mode,
           unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}_]+(?:[\x27.][\p{L}\p{N}_]+)*')) AS term
    FROM search_queries
    """,
)

_SCORES_SQL = statement(
    """
    SELECT query_id, file_id, sum((1 + log10(tf)) * idf) AS tfidf, sqrt(sum((1 + log10(tf)) ^ 2)) AS norm
    FROM asked JOIN counts USING (word) JOIN frequencies USING (word) GROUP BY query_id, file_id
    """,
    counts=WORD_COUNTS_SQL,
    frequencies=COLLECTION_FREQUENCY_SQL,
    asked="""
    SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[^<space>]+')) AS word
    FROM search_queries WHERE query_mode = 'abstract'
    """,
)

ABSTRACT_SEARCH_TFIDF_SQL = statement(
    """
    SELECT query_id, file_id,
           row_number() OVER (PARTITION BY query_id ORDER BY round(coalesce(tfidf, 0), 6) DESC, file_id)::INT AS rank,
           coalesce(tfidf, 0) AS score, title, author
    FROM candidates LEFT JOIN scores USING (query_id, file_id) JOIN parsed USING (file_id)
    """,
    parsed=PARSED_DOCUMENTS_SQL,
    scores=_SCORES_SQL,
    matches=_MATCHES_SQL,
    weighted="""
    SELECT *, log10((SELECT count(*) FROM doc_files) / count(*) OVER (PARTITION BY query_id, term)) AS weight
    FROM matches WHERE query_mode = 'abstract' AND field = 'abstract'
    """,
    candidates="""
    SELECT query_id, file_id FROM weighted GROUP BY query_id, file_id
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(sum(weight), 6) DESC, file_id) <= 100
    """,
)

ABSTRACT_SEARCH_COSINE_SQL = statement(
    """
    SELECT query_id, file_id,
           row_number() OVER (PARTITION BY query_id ORDER BY round(tfidf / norm, 6) DESC, file_id)::INT AS rank,
           tfidf / norm AS score
    FROM scores QUALIFY rank <= 100
    """,
    scores=_SCORES_SQL,
)

WRITER_NAME_SEARCH_SQL = statement(
    """
    SELECT query_id, file_id, title AS name, nationality, n_matched,
           (SELECT count(*) FROM parsed AS book WHERE book.author = writer.title) AS n_books
    FROM hits JOIN parsed AS writer USING (file_id)
    """,
    parsed=PARSED_DOCUMENTS_SQL,
    matches=_MATCHES_SQL,
    hits="""
    SELECT query_id, file_id, count(*)::INT AS n_matched
    FROM matches WHERE query_mode = 'writer' AND field = 'writers_name' GROUP BY ALL
    """,
)
