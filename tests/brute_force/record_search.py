"""Brute-force reference implementations of record search."""

import math
from collections import Counter
from fnmatch import fnmatchcase
from functools import cache
from itertools import count, product

from tests.brute_force.common import (
    Record,
    find,
    group,
    levenshtein,
    nulls_first_key,
    extract_terms,
    trim,
    split_words,
)
from tests.brute_force.records import (
    INDEX_FIELDS,
    group_records_by_book,
    parse_clauses,
    stored,
)


def hits(record, clause):
    return any(term in record.counts[clause.field] for term in clause.terms)


def search(records, queries, matches_clause=hits):
    books = group_records_by_book(records)
    for query in queries:
        clauses, results = parse_clauses(query.query_text), []
        keywords = [
            w
            for c in clauses
            if c.field == "kw" and ";kw" in query.query_text
            for w in split_words(c.text)
        ]
        for book_records in books:
            if clauses and all(
                any(matches_clause(record, clause) for record in book_records)
                for clause in clauses
            ):
                first_match = next(
                    record
                    for record in book_records
                    if any(matches_clause(record, clause) for clause in clauses)
                )
                results.append(
                    (sum(map(first_match.keywords.count, keywords)), first_match)
                )
        results.sort(
            key=lambda hit: (-hit[0], nulls_first_key(hit[1].title, hit[1].author))
        )
        for rank, (score, r) in enumerate(results, 1):
            yield query.query_id, r.record_id, rank, score, r.title, r.author, r.genre, r.country


@cache
def bm25(tables, field):
    counts = [record.counts[field] for record in stored(tables) if record.terms[field]]
    doc_freq = Counter(term for term_counts in counts for term in term_counts)
    n_tokens = sum(term_counts.total() for term_counts in counts)

    def score_term(record, term):
        tf = record.counts[field][term]
        relative_length = len(record.terms[field]) * len(counts) / n_tokens
        idf = math.log(
            1 + (len(counts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * relative_length))

    return score_term


def iter_field_queries(tables, mode):
    for query in tables.searches(mode):
        if query.search_field in INDEX_FIELDS:
            record_terms = [
                (record.record_id, record.terms[query.search_field])
                for record in stored(tables)
            ]
            yield query.query_id, query.query_text or "", record_terms


def split_query(tables):
    return [
        (query.query_id, clause.number, clause.field, clause.text, clause.terms)
        for query in tables.searches("fielded")
        for clause in parse_clauses(query.query_text)
    ]


@cache
def fielded_search(tables):
    return list(search(stored(tables), tables.searches("fielded")))


def book_operator_search(tables):
    cached_parse = cache(parse)

    def matches_clause(record, clause):
        return (
            score_group(
                cached_parse(clause.text, clause.field), record.terms, lambda *_: 1
            )
            is not None
        )

    return search(
        stored(tables), tables.searches("fielded", "operator_queries"), matches_clause
    )


def clause_search_bm25(tables):
    for query in tables.searches("fielded"):
        for clause in parse_clauses(query.query_text):
            score_term = bm25(tables, clause.field)
            scores = {
                r.record_id: sum(score_term(r, term) for term in clause.terms)
                for r in stored(tables)
                if hits(r, clause)
            }
            for rank, record_id in enumerate(
                sorted(scores, key=lambda key: -round(scores[key], 6)), 1
            ):
                yield query.query_id, clause.number, record_id, rank, scores[record_id]


def search_match_counts(tables):
    n_books = Counter(row[0] for row in fielded_search(tables))
    for query in tables.searches("fielded"):
        counts = [
            sum(hits(record, clause) for record in stored(tables))
            for clause in parse_clauses(query.query_text)
        ]
        reasons = {
            "no_clauses": not counts,
            "clause_without_hits": 0 in counts,
            "no_common_book": not n_books[query.query_id],
        }
        yield query.query_id, counts, n_books[query.query_id], next(
            (r for r in reasons if reasons[r]), "found"
        )


def search_facets(tables):
    for query_id, results in group(fielded_search(tables), lambda row: row[0]).items():
        facets = [
            (name, " ".join(split_words(row[i])) or "unknown", row[2])
            for row in results
            for i, name in ((6, "genre"), (7, "country"))
        ]
        for key, rows in group(facets, lambda row: row[:2]).items():
            yield query_id, *key, len(rows), len(rows) / len(results), rows[0][2]


def phrase_search(tables):
    for query_id, text, record_terms in iter_field_queries(tables, "phrase"):
        phrase = extract_terms(text)
        for record_id, terms in record_terms:
            if phrase and (
                starts := [
                    p for p in range(len(terms)) if terms[p : p + len(phrase)] == phrase
                ]
            ):
                yield query_id, record_id, len(starts), starts[0]


def required_excluded_search(tables):
    for query_id, text, record_terms in iter_field_queries(tables, "boolean"):
        parts = [
            (p[0] if p[0] in "+-" else "", set(extract_terms(p)))
            for p in split_words(text)
            if extract_terms(p)
        ]
        for record_id, terms in record_terms:
            required, excluded, optional = (
                [bool(part_terms & set(terms)) for s, part_terms in parts if s == sign]
                for sign in ("+", "-", "")
            )
            if all(required) and not any(excluded) and (required or any(optional)):
                yield query_id, record_id, sum(optional)


def prefix_search(tables):
    for query_id, text, record_terms in iter_field_queries(tables, "prefix"):
        prefix = trim(text).lower().rstrip("*")
        for record_id, terms in record_terms:
            if prefix and (
                matches := [term for term in terms if term.startswith(prefix)]
            ):
                yield query_id, record_id, len(set(matches)), len(matches), min(matches)


def fuzzy_search(tables):
    for query_id, text, record_terms in iter_field_queries(tables, "fuzzy"):
        word = trim(text).lower().rstrip("~")
        for record_id, terms in record_terms:
            if word and (
                matches := sorted(
                    {
                        (levenshtein(word, t), t)
                        for t in terms
                        if levenshtein(word, t) <= 2
                    }
                )
            ):
                yield query_id, record_id, matches[0][1], matches[0][0], len(matches)


def full_syntax_search(tables):
    def score_record(parts, record):
        return score_group(
            parts, record.terms, lambda field, term: bm25(tables, field)(record, term)
        )

    for query in tables.searches("syntax"):
        parts = parse(query.query_text, query.search_field)
        results = [
            (score, record)
            for record in stored(tables)
            if (score := score_record(parts, record)) is not None
        ]
        for rank, (score, record) in enumerate(
            sorted(results, key=lambda hit: -round(hit[0], 6)), 1
        ):
            yield query.query_id, record.record_id, rank, score, record.title, record.author


def syntax_query_parts(tables):
    def flatten(parts, parent_no, counter):
        for part in parts:
            part_no = next(counter)
            yield part_no, parent_no, part.role, part.field, part.kind, part.terms, part.slack, part.boost
            yield from flatten(part.inner, part_no, counter)

    for source in ("search_queries", "operator_queries"):
        for query in tables.searches("syntax", source):
            for row in flatten(
                parse(query.query_text, query.search_field), 0, count(1)
            ):
                yield source, query.query_id, *row


class QueryScanner:
    """A scanner that consumes tokens from a query string, left to right."""

    def __init__(self, text):
        self.rest = text

    def take(self, pattern):
        token = find(rf"\A(?:{pattern})", self.rest) or ""
        self.rest = self.rest[len(token) :]
        return token


def parse(text, field):
    return parse_query_parts(QueryScanner((text or "").lower()), field, outermost=True)[
        0
    ]


def parse_query_parts(scanner, default_field, outermost=False):
    """Parse up to the group's closing parenthesis or the end of input, and return the parts and the group's boost."""
    parts = []
    while scanner.take(r"[\s^~]*") or scanner.rest:
        role = {"+": "required", "-": "excluded", "": "optional"}[
            scanner.take(r"[+-](?![\s^~]|\Z)")
        ]
        field = scanner.take(r"[a-z_]+:\s*(?![\s^~]|\Z)").split(":")[0] or default_field
        text = scanner.take(r'[()]|"[^"]*"?|[^()"^~\s]+')
        tilde = scanner.take(r"~\d*")
        boost = float(scanner.take(r"\^\d+(\.\d+)?")[1:] or 1)
        part = Record(
            role=role,
            field=field,
            kind="word",
            terms=extract_terms(text),
            slack=None,
            boost=boost,
            inner=[],
        )
        if text == ")" and not outermost:
            return parts, boost
        if text == "(":
            part.kind, (part.inner, part.boost) = "group", parse_query_parts(
                scanner, field
            )
        elif text.startswith('"'):
            part.kind, part.slack = "phrase", int(tilde[1:] or 0)
        elif find("[*?]", text):
            part.kind, part.terms = "wildcard", [text]
        elif tilde:
            part.kind, part.terms, part.slack = (
                "fuzzy",
                [text],
                min(int(tilde[1:] or 2), 2),
            )
        if text not in ("", ")"):
            parts.append(part)
    return parts, 1.0


def score_group(parts, fields, score_term, in_order=True):
    scorable_parts = [part for part in parts if part.terms or part.kind == "group"]
    scores = [
        (part, score_part(part, fields, score_term, in_order))
        for part in scorable_parts
    ]
    if any(
        part.role == ("required" if score is None else "excluded")
        for part, score in scores
    ):
        return None
    boosted_scores = [part.boost * score for part, score in scores if score is not None]
    return sum(boosted_scores) if boosted_scores else None


def score_part(part, fields, score_term, in_order):
    terms = fields.get(part.field, [])
    if part.kind == "group":
        return score_group(part.inner, fields, score_term, in_order)
    if part.kind == "wildcard":
        return any(fnmatchcase(term, part.terms[0]) for term in terms) or None
    if part.kind == "fuzzy":
        return (
            any(levenshtein(part.terms[0], term) <= part.slack for term in terms)
            or None
        )
    matched_terms = [term for term in part.terms if term in terms]
    if not matched_terms or (
        part.kind == "phrase"
        and (matched_terms != part.terms or (in_order and not is_in_order(part, terms)))
    ):
        return None
    return sum(score_term(part.field, term) for term in matched_terms)


def is_in_order(phrase, terms):
    for positions in product(
        *(
            [position for position, token in enumerate(terms) if token == term]
            for term in phrase.terms
        )
    ):
        shifts = [position - offset for offset, position in enumerate(positions)]
        if (
            len(set(positions)) == len(positions)
            and max(shifts) - min(shifts) <= phrase.slack
        ):
            return True
    return False
