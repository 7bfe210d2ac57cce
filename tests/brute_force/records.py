"""Brute-force reference implementations for book record parsing and the inverted index."""

import math
from collections import Counter
from functools import cache, reduce
from itertools import pairwise

from tests.brute_force.common import (
    Record,
    remove_patterns,
    find,
    group,
    is_within_one_edit,
    select_columns,
    extract_terms,
    trim,
    split_words,
    parse_year,
)

RECORD_LINE_NAMES = "title author genre pub_year pages abstract nationality".split()
INDEX_FIELDS = ("t", "a", "g", "c", "kw")


def parse(text):
    lines = [line.partition("\t") for line in (text or "").split("\n") if line]
    known_fields = [
        (name, value) for name, tab, value in lines if tab and name in RECORD_LINE_NAMES
    ]
    return dict.fromkeys(RECORD_LINE_NAMES) | dict(known_fields), len(lines) - len(
        known_fields
    )


def replace_with_spaces(text, *substrings):
    return reduce(lambda acc, substring: acc.replace(substring, " "), substrings, text)


def missing_to_none(value):
    value = trim(remove_patterns((value or "").lower(), r"\\'", r"\\n"))
    return None if value in ("", "none") else value


def build_stored_record(record_id, text, stop_words):
    raw = Record(**parse(text)[0])
    authors = replace_with_spaces(remove_patterns(raw.author or "", r"\(.*"), " and ")
    genre = missing_to_none(raw.genre)
    country = missing_to_none(raw.nationality)
    abstract = remove_patterns(
        (raw.abstract or "").lower(), r"\{\{.*?\}\}", r"\\'", r"\\n", r"[\[()|\],.=]"
    )
    record = Record(
        record_id=record_id,
        title=raw.title,
        author=(
            trim(
                replace_with_spaces(authors, "[[", "]]") if "[[" in authors else authors
            )
            if trim(raw.author)
            else "unknown"
        ),
        genre=(
            remove_patterns(
                replace_with_spaces(genre, "]],", ", [[", ", ", "[[", "]]"), "[()]"
            )
            if genre
            else "unknown"
        ),
        country=(
            remove_patterns(country, r"\[\[", r"\]\]", "[().]")
            if country
            else "unknown"
        ),
        keywords=[word for word in split_words(abstract) if word not in stop_words],
        year=parse_year(trim(raw.pub_year)),
    )
    field_texts = (
        record.title,
        record.author,
        record.genre,
        record.country,
        " ".join(record.keywords),
    )
    record.terms = {
        field: extract_terms(text) for field, text in zip(INDEX_FIELDS, field_texts)
    }
    record.counts = {field: Counter(terms) for field, terms in record.terms.items()}
    return record


@cache
def stored(tables):
    stop_words = tables.stop_set()
    records = sorted(tables.book_records, key=lambda row: row.record_id)
    return [
        build_stored_record(row.record_id, row.record_text, stop_words)
        for row in records
    ]


def group_records_by_book(records):
    return list(group(records, lambda record: (record.title, record.author)).values())


def parse_clauses(text):
    text, clauses = (text or "").lower(), []
    clause_starts = [
        offset
        for offset in range(len(text))
        if text.startswith(tuple(f"{field}:" for field in INDEX_FIELDS), offset)
        and (offset == 0 or trim(text[offset - 1]) in ("", ";"))
    ]
    for start, end in pairwise([*clause_starts, len(text)]):
        field, _, value = text[start:end].partition(":")
        if field == "kw" or all(clause.field != field for clause in clauses):
            trimmed_value = (
                find(r"[^;\p{White_Space}](.*[^;\p{White_Space}])?", value) or ""
            )
            clauses.append(
                Record(
                    number=len(clauses) + 1,
                    field=field,
                    text=trimmed_value,
                    terms=extract_terms(value),
                )
            )
    return clauses


def read_records(tables):
    for row in tables.book_records:
        values, n_unparsed_lines = parse(row.record_text)
        yield row.record_id, *values.values(), n_unparsed_lines, None not in values.values()


def incomplete_record_report(tables):
    for row in tables.book_records:
        values, n_unparsed_lines = parse(row.record_text)
        if missing_fields := [name for name, value in values.items() if value is None]:
            yield row.record_id, missing_fields, n_unparsed_lines


def normalise_records(tables):
    return select_columns(stored(tables), "record_id title author genre country")


def record_keywords(tables):
    return [
        (record.record_id, record.keywords, len(record.keywords))
        for record in stored(tables)
    ]


def distinct_books(tables):
    for book_records in group_records_by_book(stored(tables)):
        countries = sorted({record.country for record in book_records} - {"unknown"})
        yield *select_columns(book_records, "record_id title author genre country")[
            0
        ], len(book_records), countries


def books_by_country_decade(tables):
    books = [book_records[0] for book_records in group_records_by_book(stored(tables))]
    for decade, decade_books in group(
        books, lambda book: book.year and book.year // 10 * 10
    ).items():
        for country, country_books in group(
            decade_books, lambda book: book.country
        ).items():
            yield country, decade, len(country_books), len(
                {book.author for book in country_books}
            ), len(country_books) / len(decade_books)


@cache
def record_index_build(tables):
    return [
        (field, term, record.record_id, len(positions), positions)
        for record in stored(tables)
        for field, terms in record.terms.items()
        for term, positions in group(range(len(terms)), terms.__getitem__).items()
    ]


@cache
def term_dictionary(tables):
    return [
        (
            *key,
            len(postings),
            sum(row[3] for row in postings),
            max(row[3] for row in postings),
            postings[0][2],
        )
        for key, postings in group(
            record_index_build(tables), lambda row: row[:2]
        ).items()
    ]


def index_field_stats(tables):
    for field in INDEX_FIELDS:
        term_counts = [
            record.counts[field] for record in stored(tables) if record.terms[field]
        ]
        lengths = [counter.total() for counter in term_counts]
        stats = (
            len(term_counts),
            len(set().union(*term_counts)),
            sum(map(len, term_counts)),
            sum(lengths),
            max(lengths, default=0),
        )
        yield field, len(stored(tables)), *stats, (
            sum(lengths) / len(lengths) if lengths else None
        )


def term_completions(tables):
    candidates = {
        (field, term[:n], -doc_freq, term)
        for field, term, doc_freq, *_ in term_dictionary(tables)
        for n in (1, 2, 3, 4)
    }
    for key, rows in group(sorted(candidates), lambda row: row[:2]).items():
        yield from (
            (*key, rank, term, -neg_doc_freq, len(rows))
            for rank, (_, _, neg_doc_freq, term) in enumerate(rows[:5], 1)
        )


def spelling_suggestions(tables):
    doc_freqs = {
        (field, term): doc_freq for field, term, doc_freq, *_ in term_dictionary(tables)
    }
    ranked_terms = group(
        sorted(doc_freqs, key=lambda key: (-doc_freqs[key], key)), lambda key: key[0]
    )
    search_terms = {
        (s.search_id, c.field, t)
        for s in tables.search_log
        for c in parse_clauses(s.query_text)
        for t in c.terms
    }
    for (field, term), n_searches in Counter(
        row[1:] for row in search_terms if row[1:] not in doc_freqs
    ).items():
        suggestion = next(
            (
                candidate
                for _, candidate in ranked_terms[field]
                if is_within_one_edit(term, candidate)
            ),
            None,
        )
        yield field, term, n_searches, suggestion, doc_freqs.get((field, suggestion))


def frequent_phrases(tables):
    term_lists = [record.terms["kw"] for record in stored(tables)]
    unigram_counts = Counter(term for terms in term_lists for term in terms)
    bigram_doc_freqs = Counter(
        bigram for terms in term_lists for bigram in set(pairwise(terms))
    )
    n_tokens = unigram_counts.total()
    for (a, b), n in Counter(
        bigram for terms in term_lists for bigram in pairwise(terms)
    ).items():
        if (
            bigram_doc_freqs[a, b] >= 5
            and n * n_tokens >= 8 * unigram_counts[a] * unigram_counts[b]
        ):
            yield a, b, n, bigram_doc_freqs[a, b], math.log2(
                n * n_tokens / (unigram_counts[a] * unigram_counts[b])
            )
