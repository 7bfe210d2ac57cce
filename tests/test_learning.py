"""Tests for model quality on held-out rows, label leakage, and handling of edge-case or empty input."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    split,
    substring_index,
    when,
)

from litdex.learning.book_genre import train_genre_classifier
from litdex.learning.page_kind import train_page_classifier
from litdex.learning.search_ranking import train_ranking_model
from litdex.learning.topics import TOPICS, _fit_vectorizer, assign_topics
from litdex.learning.word_vectors import train_word_vectors, find_nearest_words
from litdex.operators.search_quality import (
    score_graded_pairs,
    measure_pairwise_accuracy,
)
from litdex.queries import learning
from litdex.queries.inputs import Inputs
from litdex.sources.store import Store
from tests.brute_force.common import (
    Record,
    group,
    split_lowercase_words,
    select_columns,
)
from tests.brute_force.document_search import agreement, get_graded_pairs
from tests.brute_force.documents import collection
from tests.columns import assert_query_columns
from tests.support import assert_same_rows

QUERIES = [
    getattr(learning, name) for name in dir(learning) if name.startswith("learn_")
]
QUERIES = [query for query in QUERIES if query.__module__ == learning.__name__]


def get_genre_families(tables):
    known_families = {
        phrase.split()[0] for phrase in tables.genre_set() if len(phrase.split()) > 1
    }
    books = [book for book in collection(tables).books.values() if book.abstract]
    return {
        book.file_id: next(
            (
                word
                for word in split_lowercase_words(book.genre)[:1]
                if word in known_families
            ),
            None,
        )
        for book in books
    }


def largest(values):
    return Counter(values).most_common(1)[0][1]


def test_page_classifier_uses_only_training_fold_labels(spark, sample, tmp_path):
    inputs = Inputs(spark, sample.folder)
    pages = inputs.table("dump_pages")
    labels = inputs.table("page_labels")
    predictions = train_page_classifier(pages, labels, str(tmp_path))
    rows = predictions.collect()
    accuracy = fmean(
        row.predicted_kind == row.labelled_kind
        for row in rows
        if row.fold == "test" and row.labelled_kind
    )
    assert len(rows) == len(sample.dump_pages) and all(
        0 <= row.confidence <= 1 for row in rows
    )
    assert accuracy >= 0.9 and math.isclose(
        Store(spark, str(tmp_path)).head().note("accuracy"), accuracy
    )

    corrupted_labels = labels.withColumn(
        "page_kind", when(col("fold") == "train", col("page_kind")).otherwise("film")
    )
    retrained_predictions = train_page_classifier(
        pages, corrupted_labels, str(tmp_path)
    )
    assert_same_rows(
        retrained_predictions.select("page_id", "predicted_kind"),
        predictions.select("page_id", "predicted_kind"),
    )


def test_genre_classifier_beats_majority_class_baseline(spark, sample):
    rows = learning.learn_book_genre(spark, sample.folder).collect()
    expected = [
        (file_id, family, bool(family) and file_id % 5 == 0)
        for file_id, family in get_genre_families(sample).items()
    ]
    assert_same_rows(select_columns(rows, "file_id family held_out"), expected)
    held_out = [row for row in rows if row.held_out]
    n_correct = sum(row.predicted_family == row.family for row in held_out)
    assert n_correct - largest(row.family for row in held_out) >= 0.4 * len(held_out)


def test_family_absent_from_training_set_is_never_predicted(spark, tmp_path):
    books = spark.createDataFrame(
        [(1, "sea", "salt"), (5, "ash", "ember")], ["file_id", "abstract", "family"]
    )
    predictions = train_genre_classifier(books, str(tmp_path)).select(
        "file_id", "predicted_family"
    )
    assert_same_rows(predictions, [(1, "salt"), (5, "salt")])
    assert_same_rows(
        train_genre_classifier(books.where("file_id = 5"), str(tmp_path)),
        [(5, "ember", True, None, None)],
    )


def test_ranking_model_is_no_worse_than_tfidf_on_held_out_books(
    spark, sample, tmp_path
):
    inputs = Inputs(spark, sample.folder)
    pairs = score_graded_pairs(
        inputs.document_index(),
        inputs.searches("abstract"),
        inputs.table("search_judgments"),
    )
    rows = train_ranking_model(pairs, str(tmp_path)).collect()
    held_out = [pair for pair in get_graded_pairs(sample) if pair.held_out]
    assert_same_rows(
        select_columns(rows, "query_id file_id gain"),
        select_columns(held_out, "query_id file_id gain"),
    )
    for query_rows in group(rows, lambda row: row.query_id).values():
        assert [
            row.rank
            for row in sorted(query_rows, key=lambda row: (-row.score, row.file_id))
        ] == list(range(1, len(query_rows) + 1))
    assert agreement(rows) >= agreement(held_out)
    saved_metrics = Store(spark, str(tmp_path)).head().note("agreement")
    assert saved_metrics == pytest.approx(
        {"score": agreement(rows), "tfidf": agreement(held_out)}
    )

    corrupted_pairs = pairs.withColumn(
        "gain", when(col("held_out"), 0.0).otherwise(col("gain"))
    )
    assert_same_rows(
        train_ranking_model(corrupted_pairs, str(tmp_path)).drop("gain", "rank"),
        select_columns(rows, "query_id file_id score"),
    )


@pytest.mark.parametrize("n_training", [1, 19])
def test_ranking_model_is_saved_with_few_training_pairs(spark, tmp_path, n_training):
    pairs = spark.range(30).selectExpr(
        "1 AS query_id",
        "id AS file_id",
        "double(id % 4) AS gain",
        f"id >= {n_training} AS held_out",
        "id % 4 / 3 AS score",
        "'sea' AS query_text",
        "'' AS title",
        "array_repeat('sea', int(id % 4)) AS words",
    )
    assert agreement(train_ranking_model(pairs, str(tmp_path)).collect()) == 1
    assert "model" in Store(spark, str(tmp_path)).head().parts


def test_pairwise_accuracy_from_rank_sums_matches_brute_force(spark, either_plan):
    pairs = [
        Record(query_id=n % 3, file_id=n, gain=n * 7 % 11 / 4, score=float(n * 5 % 13))
        for n in range(200)
    ]
    actual = measure_pairwise_accuracy(
        spark.createDataFrame([vars(pair) for pair in pairs]),
        "score",
        max_group_rows=200,
    )
    assert actual == pytest.approx({"score": agreement(pairs)})


def test_topics_align_with_genre_families(spark, sample):
    rows = learning.learn_book_topics(spark, sample.folder).collect()
    assert_same_rows(
        select_columns(rows, "file_id family"), get_genre_families(sample).items()
    )
    rows_by_topic = group((row for row in rows if row.family), lambda row: row.topic)
    families = [
        row.family for topic_rows in rows_by_topic.values() for row in topic_rows
    ]
    n_in_majority_family = sum(
        largest(row.family for row in topic_rows)
        for topic_rows in rows_by_topic.values()
    )
    assert set(rows_by_topic) <= set(range(12))
    assert n_in_majority_family - largest(families) >= 0.3 * len(families)


def test_topics_are_saved_with_top_words(spark, odd, tmp_path):
    assignments_df = assign_topics(
        Inputs(spark, odd.folder).books().dropna(subset="abstract"), str(tmp_path)
    )
    words_by_topic = dict(Store(spark, str(tmp_path)).head().read(TOPICS).collect())
    assert all(
        row.top_words == words_by_topic[row.topic] for row in assignments_df.collect()
    )
    for words in words_by_topic.values():
        assert 1 <= len(set(words)) == len(words) <= 10 and set(words) <= set(
            collection(odd).cf
        )


def test_topic_vectorizer_keeps_rare_words_in_large_vocabulary(spark):
    # Synthetic books: 400 cover a vocabulary of 9,000 common words, and two groups of six each share one rarer word.
    common_texts = [
        " ".join(f"w{n}" for n in range(i % 10, 9_000, 10)) + f" own{i}"
        for i in range(400)
    ]
    rare_texts = [
        f"{word} own{word}{i}" for word in ("salt", "ember") for i in range(6)
    ]
    books = spark.createDataFrame(
        enumerate(rare_texts + common_texts), ["file_id", "abstract"]
    )
    tokenized_df = books.select(split("abstract", " ").alias("words"), "file_id")
    vectors = (
        _fit_vectorizer(tokenized_df, 412)(tokenized_df)
        .where("file_id IN (0, 1, 6)")
        .orderBy("file_id")
        .collect()
    )
    salt_vec, other_salt_vec, ember_vec = (row.features for row in vectors)
    assert (
        salt_vec.dot(other_salt_vec) > 0.99 * salt_vec.dot(salt_vec)
        and salt_vec.dot(ember_vec) == 0
    )


def test_every_frequent_word_in_large_vocabulary_gets_neighbours(spark, tmp_path):
    abstract_expr = "array_join(transform(sequence(0, 16), n -> concat('w', id % 3000, '_', n)), ' ') AS abstract"
    neighbours_df = find_nearest_words(
        train_word_vectors(spark.range(30_000).selectExpr(abstract_expr), str(tmp_path))
    )
    is_from_same_text = substring_index("word", "_", 1) == substring_index(
        "related_word", "_", 1
    )
    assert neighbours_df.agg(
        count_distinct("word"), count_if(is_from_same_text)
    ).first() == (51_000, 5 * 51_000)


def test_related_words_tend_to_share_genre_family(spark, sample):
    word_family_pairs = [
        (word, family)
        for file_id, family in get_genre_families(sample).items()
        for word in collection(sample).counts[file_id]
        if family
    ]
    family_counts = {
        word: Counter(family for _, family in pairs)
        for word, pairs in group(word_family_pairs, lambda pair: pair[0]).items()
    }
    dominant_family = {
        word: max(counts, key=counts.get)
        for word, counts in family_counts.items()
        if max(counts.values()) > 0.6 * counts.total()
    }
    rows = learning.learn_related_words(spark, sample.folder).collect()
    assert set(Counter(row.word for row in rows).values()) == {5}
    assert (
        fmean(
            dominant_family.get(row.related_word) == dominant_family[row.word]
            for row in rows
            if row.word in dominant_family
        )
        >= 0.4
    )


def test_lsh_nearest_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 32))[rng.integers(60, size=3_000)] + rng.normal(
        size=(3_000, 32)
    )
    vectors = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "word int, vector array<float>"
    )
    actual = {
        (row.word, row.related_word) for row in find_nearest_words(vectors).collect()
    }

    centred = matrix - matrix.mean(axis=0)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    expected = {
        (word, neighbour)
        for word, vector in enumerate(unit_vectors)
        for neighbour in np.argsort(-unit_vectors @ vector)[1:6]
    }
    assert len(actual & expected) >= 0.97 * len(expected)


def test_nearest_words_are_ranked_by_cosine_similarity(spark):
    vectors = {"a": [3.0, 4.0], "b": [4.0, 3.0], "c": [-3.0, -4.0], "d": [-4.0, -3.0]}
    rows = find_nearest_words(
        spark.createDataFrame(vectors.items(), "word string, vector array<float>"), 2
    ).collect()
    actual = sorted(
        (row.rank, row.related_word, round(row.similarity, 5))
        for row in rows
        if row.word == "a"
    )
    assert actual == [(1, "b", 0.96), (2, "d", -0.96)]


@pytest.mark.parametrize("query", QUERIES)
def test_query_handles_edge_case_and_empty_tables(spark, odd, empty, query):
    edge_case_df = assert_query_columns(query, query(spark, odd.folder))
    empty_df = query(spark, empty.folder)
    assert (
        edge_case_df.collect()
        and not empty_df.collect()
        and edge_case_df.dtypes == empty_df.dtypes
    )
