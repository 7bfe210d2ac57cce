"""DuckDB SQL equivalents of the record queries."""

from litdex.queries.sql_text import statement

READ_RECORDS_SQL = statement(
    """
    SELECT record_id,
           arg_max(value, place) FILTER (name = 'title') AS title,
           arg_max(value, place) FILTER (name = 'author') AS author,
           arg_max(value, place) FILTER (name = 'genre') AS genre,
           arg_max(value, place) FILTER (name = 'pub_year') AS pub_year,
           arg_max(value, place) FILTER (name = 'pages') AS pages,
           arg_max(value, place) FILTER (name = 'abstract') AS abstract,
           arg_max(value, place) FILTER (name = 'nationality') AS nationality,
           count(*) FILTER (name = '' AND line <> '')::INT AS n_stray_lines,
           count(DISTINCT nullif(name, '')) = 7 AS complete
    FROM named_lines GROUP BY record_id
    """,
    split="SELECT record_id, string_split(coalesce(record_text, ''), chr(10)) AS own FROM book_records",
    lines="SELECT record_id, unnest(own) AS line, generate_subscripts(own, 1) AS place FROM split",
    named_lines=r"""
    SELECT *, regexp_extract(line, '^(title|author|genre|pub_year|pages|abstract|nationality)\t', 1) AS name,
           line[length(name) + 2:] AS value
    FROM lines
    """,
)

NORMALISE_RECORDS_SQL = statement(
    """
    SELECT record_id, title,
           CASE WHEN regexp_matches(author, '[^<space>]')
                THEN regexp_replace(unlinked, '^[<space>]+|[<space>]+$', '', 'g') ELSE 'unknown' END AS author,
           CASE WHEN stated[1] NOT IN ('', 'none')
                THEN translate(list_reduce([stated[1], ']],', ', [[', ', ', '[[', ']]'],
                                           lambda rest, piece: replace(rest, piece, ' ')), '()', '')
                ELSE 'unknown' END AS genre,
           CASE WHEN stated[2] NOT IN ('', 'none')
                THEN translate(replace(replace(stated[2], '[[', ''), ']]', ''), '().', '') ELSE 'unknown' END AS country
    FROM prepared
    """,
    parsed=READ_RECORDS_SQL,
    prepared=r"""
    SELECT *, replace(split_part(author, '(', 1), ' and ', ' ') AS people,
           if(contains(people, '[['), replace(replace(people, '[[', ' '), ']]', ' '), people) AS unlinked,
           [regexp_replace(replace(replace(lower(raw), '\' || chr(39), ''), '\n', ''),
                           '^[<space>]+|[<space>]+$', '', 'g') FOR raw IN [genre, nationality]] AS stated
    FROM parsed
    """,
)

STORED_RECORDS_SQL = statement(
    """
    SELECT normal.*, [word FOR word IN words IF NOT list_contains(stop_list, word)] AS keywords
    FROM normal JOIN worded USING (record_id)
    """,
    normal=NORMALISE_RECORDS_SQL,
    parsed=READ_RECORDS_SQL,
    worded=r"""
    SELECT record_id,
           regexp_replace(lower(coalesce(abstract, '')), '(?s)\{\{.*?\}\}', '', 'g') AS prose,
           translate(replace(replace(prose, '\' || chr(39), ''), '\n', ''), '[()|],.=', '') AS bare,
           regexp_extract_all(bare, '[^<space>]+') AS words,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
    FROM parsed
    """,
)

POSTINGS_SQL = statement(
    "SELECT field, term, record_id, count(*) AS tf FROM tokens GROUP BY ALL",
    stored=STORED_RECORDS_SQL,
    texts="""
    SELECT record_id, unnest(['t', 'a', 'g', 'c', 'kw']) AS field,
           unnest([title, author, genre, country, array_to_string(keywords, ' ')]) AS content
    FROM stored
    """,
    tokens=r"""
    SELECT record_id, field,
           unnest(regexp_extract_all(lower(content), '[\p{L}\p{N}_]+(?:[\x27.][\p{L}\p{N}_]+)*')) AS term
    FROM texts
    """,
)

TERM_DICTIONARY_SQL = statement(
    """
    SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS total_tf, max(tf)::INT AS max_tf,
           min(record_id) AS first_record_id
    FROM postings GROUP BY field, term
    """,
    postings=POSTINGS_SQL,
)

TERM_COMPLETIONS_SQL = statement(
    """
    SELECT field, prefix, row_number() OVER (PARTITION BY field, prefix ORDER BY df DESC, term)::INT AS rank,
           term, df, count(*) OVER (PARTITION BY field, prefix) AS n_terms
    FROM typed QUALIFY rank <= 5
    """,
    terms=TERM_DICTIONARY_SQL,
    typed="SELECT DISTINCT field, term, df, unnest([term[:1], term[:2], term[:3], term[:4]]) AS prefix FROM terms",
)
