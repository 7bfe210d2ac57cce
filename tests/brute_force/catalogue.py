"""Reference implementations of the queries that match books to writers."""

from collections import Counter

from tests.brute_force.common import (
    Record,
    remove_patterns,
    group,
    is_within_one_edit,
    select_columns,
    trim,
    parse_year,
)
from tests.brute_force.pages import filter_by_kind, read_leads

COLUMNS = "page_id writer_id title author genre pub_year pages country"
NO_WRITER = Record(page_id=None, country=None)


def group_writers_by_name(leads):
    return group(
        (page for page in filter_by_kind(leads, "writer") if trim(page.title)),
        lambda page: trim(page.title),
    )


def match(leads, writer_leads=None):
    writers_by_name = group_writers_by_name(
        leads if writer_leads is None else writer_leads
    )
    return [
        Record(
            **vars(book)
            | {
                "author": trim(book.author),
                "writer_id": writer.page_id,
                "country": writer.country,
            }
        )
        for book in filter_by_kind(leads, "book")
        for writer in writers_by_name.get(trim(book.author), [NO_WRITER])
    ]


def group_books_by_author(tables):
    return group(
        (
            book
            for book in filter_by_kind(read_leads(tables), "book")
            if trim(book.author)
        ),
        lambda book: trim(book.author),
    )


def lead_entities(tables):
    return select_columns(
        (page for page in read_leads(tables) if page.kind),
        "page_id kind title author genre pub_year pages country",
    )


def books_with_country(tables):
    return select_columns(match(read_leads(tables)), COLUMNS)


def author_bibliography(tables):
    writers_by_name = group_writers_by_name(read_leads(tables))
    for author, books in group_books_by_author(tables).items():
        books.sort(
            key=lambda book: (
                parse_year(book.pub_year) is None,
                parse_year(book.pub_year),
                book.page_id,
            )
        )
        years = [
            year for book in books if (year := parse_year(book.pub_year)) is not None
        ] or [None]
        titles = [book.title for book in books if book.title is not None][:3]
        writer = min(
            writers_by_name.get(author, [NO_WRITER]), key=lambda page: page.page_id
        )
        yield author, len(books), years[0], years[-1], titles, writer.country


def author_link_audit(tables):
    books_by_author = group_books_by_author(tables)
    writers_by_name = group_writers_by_name(read_leads(tables))
    for name in {*books_by_author, *writers_by_name}:
        n_books = len(books_by_author[name])
        n_writers = len(writers_by_name[name])
        status = (
            "no_writer"
            if not n_writers
            else (
                "no_books"
                if not n_books
                else "ambiguous" if n_writers > 1 else "linked"
            )
        )
        yield name, n_books, n_writers, status, n_books * max(n_writers, 1)


def author_name_matches(tables):
    def normalize_name(name):
        return trim(remove_patterns(name or "", r"\(.*")).lower()

    writers = [
        (normalize_name(page.title), page)
        for page in filter_by_kind(read_leads(tables), "writer")
    ]
    for author, n_books in Counter(
        book.author for book in match(read_leads(tables)) if book.writer_id is None
    ).items():
        author_name = normalize_name(author)
        candidates = sorted(
            (int(writer_name != author_name), page.page_id, page.title)
            for writer_name, page in writers
            if min(len(writer_name), len(author_name)) >= 6
            and (
                writer_name == author_name
                or is_within_one_edit(writer_name, author_name)
            )
        )
        if candidates:
            distance, page_id, title = candidates[0]
            yield author, page_id, title, distance, sum(
                candidate[0] == distance for candidate in candidates
            ), n_books
