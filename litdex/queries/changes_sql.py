"""DuckDB SQL equivalent of the change feed merge."""

from litdex.queries.sql_text import statement

MERGE_PAGE_EDITS_SQL = statement(
    """
    SELECT page_id, revision_id, revised_at, title, wikitext,
           CASE WHEN edit_type IS NULL THEN 'kept'
                WHEN page_id IN (SELECT page_id FROM dump_pages) THEN 'updated' ELSE 'inserted' END AS origin
    FROM winners WHERE edit_type IS DISTINCT FROM 'delete'
    """,
    versions="FROM dump_pages UNION ALL BY NAME FROM page_edits",
    winners="""
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY revision_id DESC, edit_type NULLS FIRST) = 1
    """,
)
