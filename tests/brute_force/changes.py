"""Reference implementations of the change feed queries, fully recomputed from the merged pages."""

from itertools import groupby, pairwise

from tests.brute_force.catalogue import COLUMNS, books_with_country, match
from tests.brute_force.common import Record, group, select_columns
from tests.brute_force.pages import build_word_histogram, parse_lead, parse_page


def group_versions_by_page(tables):
    base_pages = {
        page.page_id: Record(**vars(page), edit_type=None, origin="kept")
        for page in tables.dump_pages
    }
    edits = {
        edit.revision_id: Record(
            **vars(edit), origin="updated" if edit.page_id in base_pages else "inserted"
        )
        for edit in tables.page_edits
        if edit.page_id not in base_pages
        or edit.revision_id > base_pages[edit.page_id].revision_id
    }
    return group(
        [*base_pages.values(), *(edits[revision_id] for revision_id in sorted(edits))],
        lambda version: version.page_id,
    )


def merged(tables):
    return [
        versions[-1]
        for versions in group_versions_by_page(tables).values()
        if versions[-1].edit_type != "delete"
    ]


def merge_page_edits(tables):
    return select_columns(
        merged(tables), "page_id revision_id revised_at title wikitext origin"
    )


def refreshed_catalogue(tables):
    return select_columns(match([parse_lead(page) for page in merged(tables)]), COLUMNS)


def catalogue_refresh(tables):
    old, new = (
        {row[:2]: row[2:] for row in rows}
        for rows in (books_with_country(tables), refreshed_catalogue(tables))
    )
    for key, values in (old | new).items():
        if old.get(key) != new.get(key):
            yield *key, (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            ), *values


def index_upsert(tables):
    for page in merged(tables):
        yield from (
            (word, page.page_id, count, page.revision_id)
            for word, count in build_word_histogram(parse_page(page, tables)).items()
        )


def book_field_history(tables):
    def extract_book_facts(version):
        lead = parse_lead(version)
        is_book = lead.kind == "book" and version.edit_type != "delete"
        return (
            select_columns([lead], "title author genre pub_year pages")[0]
            if is_book
            else None
        )

    for page_id, versions in group_versions_by_page(tables).items():
        runs = [
            (facts, list(run)) for facts, run in groupby(versions, extract_book_facts)
        ]
        for (facts, run), (_, next_run) in pairwise(
            [*runs, (None, [Record(revised_at=None)])]
        ):
            if facts:
                yield page_id, run[0].revision_id, run[0].revised_at, next_run[
                    0
                ].revised_at, len(run), *facts
