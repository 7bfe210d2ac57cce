"""DuckDB SQL equivalents of the catalogue queries."""

from litdex.queries.pages_sql import PAGE_LEAD_SECTION_SQL
from litdex.queries.sql_text import statement

LEAD_ENTITIES_SQL = statement(
    """
    SELECT page_id, 'book' AS kind, title,
           coalesce(replace(replace(box['author'], '[[', ''), ']]', ''), box['authors'],
                    replace(replace(box['editor'], '[[', ''), ']]', ''), box['editors']) AS author,
           box['genre'] AS genre,
           coalesce(regexp_extract_all(concat_ws(' ', box['release_date'], box['published'], box['pub_date']),
                                       '[0-9]{4}')[1], box['pub_date']) AS pub_year,
           box['pages'] AS pages
    FROM valued WHERE contains(lead, '{{Infobox book')
    UNION ALL BY NAME
    SELECT page_id, 'writer' AS kind, title, string_split(box['birth_place'], ',')[-1] AS country
    FROM valued WHERE contains(lead, '{{Infobox writer') AND NOT contains(lead, '{{Infobox book')
    """,
    leads=PAGE_LEAD_SECTION_SQL,
    valued="""
    SELECT page_id, title, lead,
           map_from_entries([
               (name, regexp_extract_all(lead, name || ' *=([^|}]*)[|}]', 1)[1])
               FOR name IN ['author', 'authors', 'editor', 'editors', 'genre', 'release_date', 'published',
                            'pub_date', 'pages', 'birth_place']
           ]) AS box
    FROM leads JOIN dump_pages USING (page_id)
    """,
)

_NAMED_ENTITIES_SQL = statement(
    """
    SELECT *, regexp_replace(CASE kind WHEN 'book' THEN author ELSE title END,
                             '^[<space>]+|[<space>]+$', '', 'g') AS name
    FROM entities
    """,
    entities=LEAD_ENTITIES_SQL,
)

BOOKS_WITH_COUNTRY_SQL = statement(
    """
    SELECT book.page_id AS book_page_id, writer.page_id AS writer_page_id, book.title, book.name AS author,
           book.genre, book.pub_year, book.pages, writer.country
    FROM named AS book
    LEFT JOIN (FROM named WHERE kind = 'writer' AND name <> '') AS writer ON writer.name = book.name
    WHERE book.kind = 'book'
    """,
    named=_NAMED_ENTITIES_SQL,
)

AUTHOR_LINK_AUDIT_SQL = statement(
    """
    SELECT name, count(*) FILTER (kind = 'book') AS n_books, count(*) FILTER (kind = 'writer') AS n_writers,
           CASE WHEN n_writers = 0 THEN 'no_writer' WHEN n_books = 0 THEN 'no_books'
                WHEN n_writers > 1 THEN 'ambiguous' ELSE 'linked' END AS status,
           n_books * greatest(n_writers, 1) AS n_joined_rows
    FROM named WHERE name <> '' GROUP BY name
    """,
    named=_NAMED_ENTITIES_SQL,
)
