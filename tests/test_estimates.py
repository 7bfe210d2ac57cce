"""Test that approximate queries stay within their error bounds relative to the brute-force results."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from litdex.operators import buckets
from litdex.operators.similarity import recommend_similar_documents
from litdex.queries import document_search, documents
from tests.brute_force.common import Tables, group, split_lowercase_words, extract_terms
from tests.brute_force.documents import collection, compute_cosine_similarities
from tests.columns import assert_query_columns
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Enough synthetic books to saturate the sketches: a third are exact duplicates and a third are near-duplicates."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("crowded")
    abstracts = [
        *(" ".join(f"w{rng.randrange(60_000)}" for _ in range(60)) for _ in range(400)),
        *(
            " ".join(f"v{n}" for n in range(40) if rng.random() < 0.8)
            for _ in range(400)
        ),
        *["the very same words"] * 400,
    ]
    files = [
        (n, "books", "b.txt", f"book\nnum_pages {rng.randrange(900)}\nabstract {a}")
        for n, a in enumerate(abstracts)
    ]
    write_tables(
        data_dir,
        doc_files=files,
        search_queries=[
            (1, "abstract", None, "v1 v2 same"),
            (2, "abstract", None, "SAME v2 v1"),
        ],
    )
    return Tables(data_dir)


@pytest.fixture(params=["odd", "sample", "crowded"])
def tables(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_vocabulary_size(spark, tables):
    books = list(collection(tables).books.values())
    books_by_period = group(
        books,
        lambda book: (
            "unknown" if book.year_number is None else str(book.year_number // 10 * 10)
        ),
    )
    books_by_period["all"] = books
    rows = documents.approx_vocabulary_size(spark, tables.folder).collect()
    assert sorted(row.period for row in rows) == sorted(books_by_period)
    for row in rows:
        words = [
            word
            for book in books_by_period[row.period]
            for word in split_lowercase_words(book.abstract)
        ]
        assert (row.n_books, row.n_words) == (
            len(books_by_period[row.period]),
            len(words),
        )
        assert is_close(row.approx_distinct_words, len(set(words)))


def test_frequent_words(spark, tables):
    counts = collection(tables).cf
    total = counts.total()
    rows = documents.approx_frequent_words(spark, tables.folder).collect()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= total / 1000
    }
    for row in rows:
        assert (
            abs(row.approx_count - counts[row.word]) <= total / 2000 <= counts[row.word]
        )
        assert (row.total_words, row.is_stop_word) == (
            total,
            row.word in tables.stop_set(),
        )


def test_page_count_quantiles(spark, tables):
    books_with_page_count = [
        book
        for book in collection(tables).books.values()
        if book.page_count is not None
    ]
    books_by_genre = group(
        books_with_page_count, lambda book: (book.genre or "unknown").lower()
    )
    rows = documents.approx_page_count_quantiles(spark, tables.folder).collect()
    assert sorted(row.genre for row in rows) == sorted(books_by_genre)
    for row in rows:
        counts = [book.page_count for book in books_by_genre[row.genre]]
        assert (row.n_books, row.min_pages, row.max_pages) == (
            len(counts),
            min(counts),
            max(counts),
        )
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value in counts
            assert (
                sum(count <= value for count in counts)
                >= (quantile - 0.01) * len(counts) - 1
            )
            assert (
                sum(count < value for count in counts)
                <= (quantile + 0.01) * len(counts) + 1
            )


def test_match_counts(spark, tables):
    book_terms = collection(tables).terms.values()
    query_terms = {
        query.query_id: frozenset(extract_terms(query.query_text))
        for query in tables.searches("abstract")
    }
    rows = document_search.approx_match_counts(spark, tables.folder).collect()
    assert sorted(row.query_id for row in rows) == sorted(query_terms)
    assert len({(query_terms[row.query_id], row.approx_hits) for row in rows}) == len(
        set(query_terms.values())
    )
    for row in rows:
        assert row.n_known_terms == len(
            query_terms[row.query_id] & set().union(*book_terms)
        )
        assert is_close(
            row.approx_hits,
            sum(bool(query_terms[row.query_id] & terms) for terms in book_terms),
        )


def test_similar_books(spark, tables, either_plan):
    exact_scores = compute_cosine_similarities(tables, 0.5 - 1e-9)
    rows = documents.similar_books(spark, tables.folder).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    assert max(Counter(row.file_id for row in rows).values()) <= 5
    assert all(
        row.similarity >= 0.5
        and math.isclose(row.similarity, exact_scores[row[0]][row[1]])
        for row in rows
    )
    top_scores = {
        file_id: sorted(scores.values())[-5:]
        for file_id, scores in exact_scores.items()
    }
    n_found = sum(row.similarity >= top_scores[row.file_id][0] - 1e-9 for row in rows)
    assert n_found >= 0.9 * sum(map(len, top_scores.values()))


@pytest.mark.parametrize(
    "n_books", [4_000, pytest.param(16_000, marks=pytest.mark.exhaustive)]
)
def test_similar_books_recall_with_small_shared_vocabulary(spark, n_books, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 256)
    term_matrix = np.random.default_rng(1).random((n_books, 120)).argsort(axis=1) < 40
    books = [
        (file_id, " ".join(f"w{word}" for word in np.flatnonzero(mask)))
        for file_id, mask in enumerate(term_matrix)
    ]
    rows = recommend_similar_documents(
        spark.createDataFrame(books, ["file_id", "abstract"])
    ).collect()

    vectors = term_matrix * np.log10(n_books / term_matrix.sum(axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    top_scores = np.array([np.sort(vectors @ vector)[-6:-1] for vector in vectors])
    assert (
        sum(row.similarity >= top_scores[row.file_id, 0] - 1e-9 for row in rows)
        >= 0.98 * (top_scores >= 0.5).sum()
    )


def test_empty_tables(spark, empty):
    assert documents.approx_vocabulary_size(spark, empty.folder).collect() == [
        ("all", 0, 0, 0)
    ]
    other_queries = (
        documents.approx_frequent_words,
        documents.approx_page_count_quantiles,
        documents.similar_books,
    )
    for query in (*other_queries, document_search.approx_match_counts):
        assert assert_query_columns(query, query(spark, empty.folder)).isEmpty()
