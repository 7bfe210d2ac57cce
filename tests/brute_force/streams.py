"""Expected final results of the streaming queries, computed in batch over the full input."""

from collections import Counter
from datetime import timedelta

from tests.brute_force.catalogue import match
from tests.brute_force.common import group, select_columns
from tests.brute_force.pages import parse_lead, read_leads, parse_page
from tests.brute_force.record_search import hits
from tests.brute_force.records import parse_clauses, record_index_build, stored


def get_distinct_revisions(tables):
    return sorted(
        {edit.revision_id: edit for edit in tables.page_edits}.values(),
        key=lambda edit: edit.revision_id,
    )


def searches(tables):
    return sorted(
        {s.search_id: s for s in tables.search_log}.values(),
        key=lambda s: (s.searched_at, s.search_id),
    )


def stream_catalogue_upsert(tables):
    latest_edits = {
        edit.page_id: edit for edit in get_distinct_revisions(tables)
    }.values()
    pages = [
        parse_page(edit, tables) for edit in latest_edits if edit.edit_type != "delete"
    ]
    columns = (
        "page_id revision_id kind title author genre publ_year num_pages nationality"
    )
    return select_columns((page for page in pages if page.kind != "other"), columns)


def stream_books_with_country(tables):
    leads = [
        parse_lead(edit)
        for edit in get_distinct_revisions(tables)
        if edit.edit_type != "delete"
    ]
    return select_columns(
        match(leads, read_leads(tables)),
        "revision_id writer_id page_id title author country",
    )


def stream_edit_activity(tables):
    def get_group_key(edit):
        kind = next(
            (
                kind
                for kind in ("book", "writer")
                if "{{Infobox " + kind in (edit.wikitext or "")
            ),
            "other",
        )
        hour = edit.revised_at.replace(minute=0, second=0, microsecond=0)
        return hour, "deleted" if edit.edit_type == "delete" else kind

    for key, edits in group(get_distinct_revisions(tables), get_group_key).items():
        n_late = sum(
            edit.published_at - edit.revised_at > timedelta(hours=1) for edit in edits
        )
        yield *key, len(edits), len({edit.page_id for edit in edits}), n_late


def stream_record_index(tables):
    postings = group(record_index_build(tables), lambda row: row[:2])
    return [
        (*key, len(rows), sum(row[3] for row in rows), rows[-1][2])
        for key, rows in postings.items()
    ]


def stream_search_alerts(tables):
    for query in tables.searches("fielded"):
        if clauses := parse_clauses(query.query_text):
            matches = [
                record
                for record in stored(tables)
                if all(hits(record, clause) for clause in clauses)
            ]
            yield from (
                (query.query_id, record.record_id, record.title, record.author)
                for record in matches
            )


def stream_search_sessions(tables):
    sessions, session_by_user = [], {}
    for search in searches(tables):
        session = session_by_user.get(search.user_id)
        if not session or search.searched_at - session[-1].searched_at > timedelta(
            minutes=30
        ):
            session_by_user[search.user_id] = []
            sessions.append(session_by_user[search.user_id])
        session_by_user[search.user_id].append(search)
    return [
        (
            s[0].user_id,
            s[0].searched_at,
            s[-1].searched_at,
            len(s),
            s[0].query_text,
            s[-1].query_text,
        )
        for s in sessions
        if s[0].user_id is not None
    ]


def stream_trending_terms(tables):
    daily_counts = Counter(
        (search.searched_at.date(), term)
        for search in searches(tables)
        for term in {
            term
            for clause in parse_clauses(search.query_text)
            if clause.field == "kw"
            for term in clause.terms
        }
    )
    daily_changes = sorted(
        (day, daily_counts[day - timedelta(days=1), term] - n, term, n)
        for (day, term), n in daily_counts.items()
    )
    for day, rows in group(
        (row for row in daily_changes if row[1] < 0), lambda row: row[0]
    ).items():
        yield from (
            (day, rank, term, n, n + neg_growth, -neg_growth)
            for rank, (_, neg_growth, term, n) in enumerate(rows[:10], 1)
        )
