"""DuckDB SQL equivalents of the document queries."""

from litdex.queries.sql_text import statement

PARSED_DOCUMENTS_SQL = statement(
    """
    SELECT *, if(regexp_full_match(publ_year, '[0-9]{4}'), publ_year, NULL)::INT AS year_number,
           regexp_extract_all(replace(num_pages, ',', ''), '^[^0-9]*([0-9]{1,9})([^0-9]|$)', 1)[1]::INT AS page_count
    FROM typed
    """,
    lines=r"""
    SELECT file_id, nullif(regexp_extract(file_text, '^(book|writer)(\n|$)', 1), '') AS kind,
           map_from_entries([
               (name, nullif(regexp_replace(regexp_extract(file_text, '\n' || name || ' ([^\n]*)', 1),
                                            '^[<space>]+|[<space>]+$', '', 'g'), ''))
               FOR name IN CASE split_part(file_text, chr(10), 1)
                           WHEN 'book' THEN ['title', 'author', 'genre', 'publ_year', 'num_pages', 'abstract']
                           WHEN 'writer' THEN ['name', 'nationality'] END
           ]) AS line
    FROM doc_files
    """,
    typed="""
    SELECT file_id, kind, coalesce(line['title'], line['name']) AS title, nullif(line['author'], 'none') AS author,
           nullif(line['genre'], 'none') AS genre, nullif(line['publ_year'], 'none') AS publ_year,
           nullif(line['num_pages'], 'none') AS num_pages, line['abstract'] AS abstract,
           nullif(line['nationality'], 'none') AS nationality
    FROM lines
    """,
)

DOC_INDEX_BUILD_SQL = statement(
    r"""
    SELECT DISTINCT field,
           unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+(?:[\x27.][\p{L}\p{N}_]+)*')) AS term, file_id
    FROM texts
    """,
    parsed=PARSED_DOCUMENTS_SQL,
    texts="""
    SELECT file_id, unnest(['file_name', if(kind = 'writer', 'writers_name', 'title'), 'author', 'abstract']) AS field,
           unnest([file_name, title, author, abstract]) AS content
    FROM parsed JOIN doc_files USING (file_id)
    """,
)

WORD_COUNTS_SQL = statement(
    "SELECT file_id, word, count(*) AS tf FROM words GROUP BY ALL",
    parsed=PARSED_DOCUMENTS_SQL,
    words="SELECT file_id, unnest(regexp_extract_all(lower(abstract), '[^<space>]+')) AS word FROM parsed",
)

COLLECTION_FREQUENCY_SQL = statement(
    """
    SELECT word, sum(tf)::BIGINT AS cf, count(*) AS n_books, abs(log10((SELECT count(*) FROM doc_files) / cf)) AS idf
    FROM counts GROUP BY word
    """,
    counts=WORD_COUNTS_SQL,
)
