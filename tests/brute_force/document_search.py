"""Brute-force reference implementations of document search."""

import math
from collections import Counter, defaultdict
from statistics import fmean

from tests.brute_force.common import (
    Record,
    group,
    split_lowercase_words,
    extract_terms,
    split_words,
)
from tests.brute_force.documents import rank_top_k, collection, doc_index_build
from tests.brute_force.record_search import parse, score_group


def compute_query_weights(corpus, text):
    weights = Counter()
    for term in set(extract_terms(text)):
        matching_ids = [
            file_id for file_id, terms in corpus.terms.items() if term in terms
        ]
        for file_id in matching_ids:
            weights[file_id] += math.log10(len(corpus.documents) / len(matching_ids))
    return weights


def search(corpus, queries):
    for query in queries:
        candidates = rank_top_k(compute_query_weights(corpus, query.query_text), 100)
        scores = {
            file_id: corpus.score(file_id, query.query_text)
            for _, file_id in candidates
        }
        for rank, file_id in rank_top_k(scores, 100):
            book = corpus.books[file_id]
            yield query.query_id, file_id, rank, scores[
                file_id
            ], book.title, book.author


def get_graded_pairs(tables):
    corpus = collection(tables)
    query_texts = {
        query.query_id: query.query_text for query in tables.searches("abstract")
    }
    valid_judgments = [
        j
        for j in tables.search_judgments
        if j.grade is not None
        and j.query_id in query_texts
        and j.file_id in corpus.books
    ]
    for (query_id, file_id), judgments in group(
        valid_judgments, lambda judgment: (judgment.query_id, judgment.file_id)
    ).items():
        gain = fmean(j.grade for j in judgments)
        held_out = any(j.fold != "train" for j in judgments)
        yield Record(
            query_id=query_id,
            file_id=file_id,
            gain=gain,
            held_out=held_out,
            score=corpus.score(file_id, query_texts[query_id]),
        )


def agreement(pairs):
    outcomes = [
        1 if better.score > worse.score else 0.5 * (better.score == worse.score)
        for query_pairs in group(pairs, lambda pair: pair.query_id).values()
        for better in query_pairs
        for worse in query_pairs
        if better.gain > worse.gain
    ]
    return fmean(outcomes)


def abstract_search_tfidf(tables):
    return search(collection(tables), tables.searches("abstract"))


def document_field_search(tables):
    corpus = collection(tables)
    postings = list(doc_index_build(tables))
    doc_freq = Counter(row[:2] for row in postings)
    fields = defaultdict(lambda: defaultdict(list))
    for field, term, file_id in postings:
        fields[file_id][field].append(term)

    def idf(*field_and_term):
        return math.log10(len(corpus.documents) / doc_freq[field_and_term])

    def build_abstract_query(parts):
        included = [part for part in parts if part.role != "excluded"]
        term_lists = [
            part.terms
            for part in included
            if part.kind in ("word", "phrase") and part.field == "abstract"
        ]
        return " ".join(
            [
                *map(" ".join, term_lists),
                *(build_abstract_query(part.inner) for part in included),
            ]
        )

    for query in tables.searches("document", "operator_queries"):
        parts = parse(query.query_text, "abstract")
        weights = {
            f: w
            for f in fields
            if (w := score_group(parts, fields[f], idf, in_order=False)) is not None
        }
        scores = {
            f: corpus.score(f, build_abstract_query(parts)) if f in corpus.books else 0
            for _, f in rank_top_k(weights, 100)
        }
        results = [d for d in corpus.documents if d.file_id in scores]
        results.sort(
            key=lambda d: (
                -round(scores[d.file_id], 6),
                -round(weights[d.file_id], 6),
                d.file_id,
            )
        )
        for rank, d in enumerate(results, 1):
            metrics = float(scores[d.file_id]), float(weights[d.file_id]), len(weights)
            yield query.query_id, d.file_id, rank, *metrics, d.kind, d.title, d.author


def abstract_search_cosine(tables):
    corpus = collection(tables)
    for query in tables.searches("abstract"):
        words = split_lowercase_words(query.query_text)
        norms = {
            file_id: math.hypot(*(corpus.wf(file_id, word) for word in words))
            for file_id in corpus.books
        }
        scores = {
            file_id: corpus.score(file_id, query.query_text) / norm
            for file_id, norm in norms.items()
            if norm
        }
        yield from (
            (query.query_id, file_id, rank, scores[file_id])
            for rank, file_id in rank_top_k(scores, 100)
        )


def writer_name_search(tables):
    documents = collection(tables).documents
    n_books = Counter(document.author for document in documents)
    for query in tables.searches("writer"):
        for d in documents:
            if d.kind == "writer" and (
                matched_terms := set(extract_terms(d.title))
                & set(extract_terms(query.query_text))
            ):
                yield query.query_id, d.file_id, d.title, d.nationality, len(
                    matched_terms
                ), n_books[d.title]


def name_mention_search(tables):
    postings_by_file = group(
        (row for row in doc_index_build(tables) if row[0] != "abstract"),
        lambda row: row[2],
    )
    for query in tables.searches("writer"):
        for d in collection(tables).documents:
            if matches := [
                row
                for row in postings_by_file[d.file_id]
                if row[1] in extract_terms(query.query_text)
            ]:
                fields, terms, _ = map(set, zip(*matches))
                yield query.query_id, d.file_id, d.kind, d.title, d.author, sorted(
                    fields
                ), len(terms)


def search_snippets(tables):
    words_by_query = {
        query.query_id: set(split_lowercase_words(query.query_text))
        for query in tables.search_queries
    }
    for query_id, file_id, rank, *_ in abstract_search_tfidf(tables):
        if rank <= 10:
            words, query_words = (
                split_words(collection(tables).books[file_id].abstract),
                words_by_query[query_id],
            )
            windows = [
                words[start : start + 12] for start in range(max(len(words) - 11, 1))
            ]
            window_matches = [
                [word.lower() for word in window if word.lower() in query_words]
                for window in windows
            ]
            start = window_matches.index(
                max(
                    window_matches,
                    key=lambda matches: (len(set(matches)), len(matches)),
                )
            )
            snippet = " ".join(
                f"[{word}]" if word.lower() in query_words else word
                for word in windows[start]
            )
            yield query_id, file_id, rank, start, len(window_matches[start]), snippet


def candidate_cut_loss(tables):
    corpus = collection(tables)
    for query in tables.searches("abstract"):
        weights = compute_query_weights(corpus, query.query_text)
        ideal_ids = [
            file_id
            for _, file_id in rank_top_k(
                {f: corpus.score(f, query.query_text) for f in weights}, 10
            )
        ]
        n_retained = sum(
            file_id in ideal_ids for _, file_id in rank_top_k(weights, 100)
        )
        recall, best_id = (
            (n_retained / len(ideal_ids), ideal_ids[0]) if ideal_ids else (None, None)
        )
        yield query.query_id, len(weights), len(ideal_ids), n_retained, recall, best_id


def search_quality_ndcg(tables):
    for query_id, pairs in group(
        get_graded_pairs(tables), lambda pair: pair.query_id
    ).items():
        gains, scores = {p.file_id: p.gain for p in pairs}, {
            p.file_id: p.score for p in pairs
        }
        dcg, idcg = (
            sum(gains[f] / math.log2(rank + 1) for rank, f in rank_top_k(values, 10))
            for values in (scores, gains)
        )
        yield query_id, len(pairs), dcg, idcg, dcg / idcg if idcg else None
