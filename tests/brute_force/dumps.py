"""Reference implementations for XML dump parsing and the downstream pipelines."""

from datetime import UTC, datetime
from functools import cache
from xml.etree import ElementTree

from tests.brute_force import document_search, record_search
from tests.brute_force.catalogue import match
from tests.brute_force.common import (
    Record,
    find,
    first,
    group,
    nulls_first_key,
    select_columns,
    extract_terms,
    trim,
)
from tests.brute_force.documents import DocumentCollection
from tests.brute_force.pages import (
    group_by_document_name,
    format_file_text,
    build_word_histogram,
    parse_lead,
    parse_page,
)
from tests.brute_force.records import RECORD_LINE_NAMES, build_stored_record


def get_child_text(element, name):
    children = element.findall(name)
    return ((children[-1].text or "").strip(" \t\r\n") or None) if children else None


def integer(text):
    return (
        int(text)
        if find(r"\A[+-]?[0-9]+\Z", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


def parse(xml):
    try:
        page = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return None
    if (
        page.tag != "page"
        or integer(get_child_text(page, "id")) is None
        or not page.findall("revision")
    ):
        return None
    revision = page.findall("revision")[-1]
    return Record(
        page_id=integer(get_child_text(page, "id")),
        title=get_child_text(page, "title"),
        revision_id=integer(get_child_text(revision, "id")),
        revised_at=parse_timestamp(get_child_text(revision, "timestamp")),
        wikitext=get_child_text(revision, "text"),
    )


@cache
def valid_pages(tables):
    return [page for element in tables.dump_xml if (page := parse(element.page_xml))]


def extract_dump_documents(tables):
    for (kind, file_name), pages in group_by_document_name(
        [parse_page(page, tables) for page in valid_pages(tables)]
    ).items():
        page = max(
            pages,
            key=lambda p: nulls_first_key(
                p.page_id, p.revision_id, p.wikitext, p.title
            ),
        )
        fields = (
            ("author", "genre", "publ_year", "num_pages")
            if kind == "book"
            else ("nationality",)
        )
        vars(page).update(
            {field: first(getattr(page, field), "none") for field in fields},
            file_id=file_name,
        )
        page.abstract, page.size = (
            (" ".join(page.words), len(build_word_histogram(page)))
            if kind == "book"
            else (None, None)
        )
        yield page


def read_pages_xml(tables):
    return select_columns(
        valid_pages(tables), "page_id title revision_id revised_at wikitext"
    )


def problem_of(xml):
    try:
        ElementTree.fromstring(f"<dump>{xml}</dump>")
    except ElementTree.ParseError:
        return "not well-formed"
    try:
        page = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        return "not a page element"
    if page.tag != "page":
        return "not a page element"
    return (
        "bad or missing id"
        if integer(get_child_text(page, "id")) is None
        else "no revision"
    )


def dump_quarantine_report(tables):
    invalid_xml = [
        element.page_xml for element in tables.dump_xml if not parse(element.page_xml)
    ]
    return [
        (reason, len(fragments), min(fragments))
        for reason, fragments in group(invalid_xml, problem_of).items()
    ]


def dump_load_restart(tables):
    for page_id, pages in group(valid_pages(tables), lambda page: page.page_id).items():
        latest = max(
            pages,
            key=lambda page: nulls_first_key(
                page.revision_id, page.wikitext, page.title
            ),
        )
        yield page_id, latest.revision_id, latest.title, latest.wikitext, len(pages)


def dump_to_documents(tables):
    return select_columns(
        extract_dump_documents(tables),
        "kind file_id page_id title author genre publ_year num_pages abstract size nationality",
    )


def dump_to_text_files(tables):
    return [
        (f"{d.kind}s", d.file_id, format_file_text(d))
        for d in extract_dump_documents(tables)
        if len(d.file_id.encode()) < 256
    ]


def dump_to_doc_index(tables):
    for d in extract_dump_documents(tables):
        texts = {"writers_name": d.title}
        if d.kind == "book":
            texts = {
                "title": d.title,
                "author": None if trim(d.author) == "none" else d.author,
                "abstract": d.abstract,
            }
        for field, text in (texts | {"file_name": d.file_id}).items():
            yield from (
                (field, term, d.kind, d.file_id, trim(d.title) or None)
                for term in set(extract_terms(text))
            )


def dump_to_record_file(tables):
    for b in match([parse_lead(page) for page in valid_pages(tables)]):
        values = (
            b.title,
            b.author,
            b.genre,
            b.pub_year,
            b.pages,
            b.lead,
            "None" if b.writer_id is None else b.country,
        )
        yield tuple(first(value, "none").replace("\n", " ") for value in values)


def dump_to_search_results(tables):
    texts = sorted(
        "\n".join(map("\t".join, zip(RECORD_LINE_NAMES, values)))
        for values in dump_to_record_file(tables)
    )
    records = [
        build_stored_record(record_id, text, tables.stop_set())
        for record_id, text in enumerate(texts)
    ]
    return [
        (query_id, *rest)
        for query_id, _, *rest in record_search.search(
            records, tables.searches("fielded")
        )
    ]


def dump_to_abstract_search(tables):
    return document_search.search(
        DocumentCollection(list(extract_dump_documents(tables))),
        tables.searches("abstract"),
    )
