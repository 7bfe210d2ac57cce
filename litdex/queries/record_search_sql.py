"""DuckDB SQL equivalents of the record search queries."""

from litdex.queries.records_sql import POSTINGS_SQL, STORED_RECORDS_SQL
from litdex.queries.sql_text import statement

_CLAUSES_SQL = statement(
    r"""
    SELECT query_id, place, split_part(piece, ':', 1) AS field, piece[instr(piece, ':') + 1:] AS rest,
           regexp_extract_all(regexp_replace(rest, '^[;<space>]+|[;<space>]+$', '', 'g'), '[^<space>]+') AS words,
           regexp_extract_all(rest, '[\p{L}\p{N}_]+(?:[\x27.][\p{L}\p{N}_]+)*') AS terms,
           contains(query_text, ';kw') AS is_ranked
    FROM pieces
    QUALIFY field = 'kw' OR place = min(place) OVER (PARTITION BY query_id, field)
    """,
    split=r"""
    SELECT *, string_split(regexp_replace(lower(query_text), '(^|[;<space>])(t|a|g|c|kw):', chr(1) || '\2:', 'g'),
                           chr(1))[2:] AS own
    FROM search_queries WHERE query_mode = 'fielded'
    """,
    pieces="SELECT query_id, query_text, unnest(own) AS piece, generate_subscripts(own, 1) AS place FROM split",
)

FIELDED_SEARCH_SQL = statement(
    """
    SELECT query_id, record_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, title NULLS FIRST, author) AS rank,
           score, title, author, genre, country
    FROM scored
    """,
    stored=STORED_RECORDS_SQL,
    postings=POSTINGS_SQL,
    clauses=_CLAUSES_SQL,
    wanted="SELECT query_id, place, field, unnest(terms) AS term FROM clauses",
    searches="""
    SELECT query_id, count(*) AS n_clauses, flatten(list(words) FILTER (is_ranked AND field = 'kw')) AS words
    FROM clauses GROUP BY query_id
    """,
    books="""
    SELECT query_id, min(record_id) AS record_id, count(DISTINCT place) AS n_clauses
    FROM wanted JOIN postings USING (field, term) JOIN stored USING (record_id) GROUP BY query_id, title, author
    """,
    scored="""
    SELECT *, coalesce(list_sum([len([own FOR own IN keywords IF own = word]) FOR word IN words]), 0)::BIGINT AS score
    FROM books JOIN searches USING (query_id, n_clauses) JOIN stored USING (record_id)
    """,
)

SEARCH_FACETS_SQL = statement(
    """
    SELECT query_id, facet, value, count(*) AS n_books,
           count(*) / sum(count(*)) OVER (PARTITION BY query_id, facet) AS share, min(rank) AS best_rank
    FROM tidy GROUP BY query_id, facet, value
    """,
    results=FIELDED_SEARCH_SQL,
    facets="SELECT query_id, rank, unnest(['genre', 'country']) AS facet, unnest([genre, country]) AS raw FROM results",
    tidy="""
    SELECT *, coalesce(nullif(trim(regexp_replace(raw, '[<space>]+', ' ', 'g')), ''), 'unknown') AS value FROM facets
    """,
)

PREFIX_SEARCH_SQL = statement(
    """
    SELECT query_id, record_id, count(*)::INT AS n_terms, sum(tf)::BIGINT AS total_tf, min(term) AS first_term
    FROM typed JOIN postings ON field = search_field AND starts_with(term, prefix)
    WHERE prefix <> '' GROUP BY query_id, record_id
    """,
    postings=POSTINGS_SQL,
    typed="""
    SELECT *, rtrim(lower(regexp_replace(query_text, '^[<space>]+|[<space>]+$', '', 'g')), '*') AS prefix
    FROM search_queries WHERE query_mode = 'prefix'
    """,
)
