"""Reference implementations for parsing and indexing book and writer files."""

import math
from collections import Counter
from functools import cache

import regex

from tests.brute_force.common import (
    Record,
    remove_patterns,
    find,
    split_lowercase_words,
    select_columns,
    extract_terms,
    trim,
    parse_year,
)
from tests.brute_force.word_breaks import extract_unicode_terms

VALUES = "title author genre publ_year num_pages abstract nationality".split()
LINE_NAMES_BY_KIND = {
    "book": {name: name for name in VALUES[:6]},
    "writer": {"title": "name", "nationality": "nationality"},
}


def parse(file):
    lines = (file.file_text or "").split("\n")
    kind = lines[0] if lines[0] in LINE_NAMES_BY_KIND else None
    values = dict.fromkeys(VALUES)
    for column, name in LINE_NAMES_BY_KIND.get(kind, {}).items():
        value = next(
            (trim(line[len(name) :]) for line in lines if line.startswith(name + " ")),
            "",
        )
        if value and (value != "none" or column in ("title", "abstract")):
            values[column] = value
    digits = find("[0-9]+", remove_patterns(values["num_pages"], ","))
    numeric_fields = {
        "year_number": parse_year(values["publ_year"]),
        "page_count": int(digits) if digits and len(digits) < 10 else None,
    }
    return Record(
        file_id=file.file_id,
        file_name=file.file_name,
        kind=kind,
        **values,
        **numeric_fields,
    )


class DocumentCollection:
    """A document corpus with term statistics computed from the book abstracts."""

    def __init__(self, documents):
        self.documents = documents
        self.books = {
            document.file_id: document
            for document in documents
            if document.kind == "book"
        }
        self.counts = {
            file_id: Counter(split_lowercase_words(book.abstract))
            for file_id, book in self.books.items()
        }
        self.terms = {
            file_id: set(extract_terms(book.abstract))
            for file_id, book in self.books.items()
        }
        self.cf = Counter(
            word for counts in self.counts.values() for word in counts.elements()
        )
        self.df = Counter(word for counts in self.counts.values() for word in counts)

    def idf(self, word):
        return (
            abs(math.log10(len(self.documents) / self.cf[word]))
            if word in self.cf
            else 0
        )

    def wf(self, file_id, word):
        return 1 + math.log10(tf) if (tf := self.counts[file_id][word]) else 0

    def score(self, file_id, text):
        return float(
            sum(
                self.wf(file_id, word) * self.idf(word)
                for word in split_lowercase_words(text)
            )
        )


@cache
def collection(tables):
    return DocumentCollection([parse(file) for file in tables.doc_files])


def rank_top_k(scores, k):
    return list(
        enumerate(sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:k], 1)
    )


def compute_cosine_similarities(tables, min_similarity):
    """Return each book's TF-IDF cosine similarities to other books, keeping those of at least ``min_similarity``."""
    corpus = collection(tables)
    nonempty_counts = {
        file_id: counts for file_id, counts in corpus.counts.items() if counts
    }
    postings = {word: {} for word in corpus.df}
    vectors = {}
    for file_id, counts in nonempty_counts.items():
        weights = {
            word: corpus.wf(file_id, word)
            * math.log10(len(nonempty_counts) / corpus.df[word])
            for word in counts
        }
        norm = math.hypot(*weights.values())
        vectors[file_id] = {
            word: weight / norm for word, weight in weights.items() if weight
        }
        for word, weight in vectors[file_id].items():
            postings[word][file_id] = weight
    similarities = {}
    for file_id, vector in vectors.items():
        dot_products = Counter()
        for word, weight in vector.items():
            for other_id, other_weight in postings[word].items():
                dot_products[other_id] += weight * other_weight
        similarities[file_id] = {
            other_id: value
            for other_id, value in dot_products.items()
            if other_id != file_id and value >= min_similarity
        }
    return similarities


def read_doc_files(tables):
    return select_columns(
        collection(tables).documents,
        " ".join(["file_id kind", *VALUES, "year_number page_count"]),
    )


def unrecognised_file_report(tables):
    return select_columns(
        (document for document in collection(tables).documents if not document.kind),
        "file_id file_name",
    )


def doc_index_build(tables):
    for d in collection(tables).documents:
        title_field = "writers_name" if d.kind == "writer" else "title"
        texts = {
            "file_name": d.file_name,
            title_field: d.title,
            "author": d.author,
            "abstract": d.abstract,
        }
        yield from {
            (field, term, d.file_id)
            for field, text in texts.items()
            for term in extract_terms(text)
        }


def collection_frequency(tables):
    corpus = collection(tables)
    return [
        (word, cf, corpus.df[word], corpus.idf(word)) for word, cf in corpus.cf.items()
    ]


def top_keywords_per_book(tables):
    corpus = collection(tables)
    for file_id, counts in corpus.counts.items():
        weights = {word: corpus.wf(file_id, word) * corpus.idf(word) for word in counts}
        yield from (
            (file_id, rank, word, counts[word], weights[word])
            for rank, word in rank_top_k(weights, 5)
        )


def genre_tagging(tables):
    def tokenize(text):
        return [word.lower() for word in regex.findall(r"[\p{L}\p{N}]+", text or "")]

    phrases = {
        phrase: tokenize(phrase) for phrase in tables.genre_set() if tokenize(phrase)
    }
    for file_id, book in collection(tables).books.items():
        words = tokenize(book.genre)
        spans = [
            (phrase, set(range(start, start + len(phrase_words))))
            for phrase, phrase_words in phrases.items()
            for start in reversed(range(len(words)))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        tag_positions = {
            phrase: min(span)
            for phrase, span in spans
            if not any(span < other for _, other in spans)
        }
        yield from ((file_id, *entry) for entry in tag_positions.items())


def unicode_word_breaks(tables):
    for d in collection(tables).documents:
        title_field = "writers_name" if d.kind == "writer" else "title"
        texts = {
            "file_name": d.file_name,
            title_field: d.title,
            "author": d.author,
            "abstract": d.abstract,
        }
        for field, text in texts.items():
            if text is not None:
                terms = extract_unicode_terms(text)
                yield d.file_id, field, terms, len(terms), terms != extract_terms(text)
