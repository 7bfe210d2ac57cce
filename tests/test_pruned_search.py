"""Tests that search pruning reduces work without changing results. All test data is synthetic."""

import random
from fnmatch import fnmatchcase
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from litdex.operators import fielded_search
from litdex.operators.abstract_search import (
    top_k_by_score,
    get_top_candidates,
    score_candidates,
)
from litdex.operators.bitmaps import intersect_sets
from litdex.operators.joins import skew_join
from litdex.operators.max_score import best_sums
from litdex.operators.record_index import SavedRecordIndex
from litdex.operators.sieves import (
    deduplicate_by_key,
    apply_bloom_filter,
    split_by_keys,
)
from litdex.operators.word_lists import WordList
from litdex.plans import indexing
from litdex.settings import MAX_GROUP_ROWS
from litdex.sources.document_files import parse_documents
from litdex.sources.scratch import materialize
from litdex.sources.store import Store
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    measure_shuffle_rows,
    settings,
)


def make_records_df(spark, rows):
    records = [
        (record_id, "title\t{}\nauthor\tBo\ngenre\t{}\nabstract\t{}".format(*values))
        for record_id, *values in rows
    ]
    return spark.createDataFrame(records, "record_id bigint, record_text string")


@pytest.fixture(scope="module")
def grown_index(spark, tmp_path_factory):
    """Build an index in two batches. Only the book "Split" matches both "saga" and "kraken", via one record per batch."""
    rng = random.Random(1)
    path = str(tmp_path_factory.mktemp("index"))
    stop_words = WordList(spark.sql("SELECT 'the'"))

    def random_abstract():
        return " ".join(
            "".join(rng.choices("abeilnorst_", k=rng.randint(1, 7))) for _ in range(8)
        )

    first_batch = [(i, f"Book {i}", "saga", random_abstract()) for i in range(300)] + [
        (400, "Split", "saga", "nation")
    ]
    second_batch = [
        (-1, "Split", "tale", "kraken station 𝒳tion"),
        (500, "Other", "tale", "kraken nation"),
    ]
    indexing.build_record_index(
        make_records_df(spark, first_batch), stop_words, path, trigrams=True
    )
    with Store(spark, path).update() as commit:
        indexing.add_records(commit, make_records_df(spark, second_batch), stop_words)
    return indexing.open_record_index(spark, path)


def test_fetches_only_books_matching_all_clauses(spark, grown_index, monkeypatch):
    fetched_ids = []
    original_with_stored = SavedRecordIndex.with_stored

    def spy_with_stored(index, hits, *names):
        fetched_ids.extend(row.record_id for row in hits.collect())
        return original_with_stored(index, hits, *names)

    monkeypatch.setattr(SavedRecordIndex, "with_stored", spy_with_stored)
    results_df = fielded_search.search(
        grown_index,
        spark.sql("SELECT 1L AS query_id, 'g: saga;kw: kraken' AS query_text"),
    )
    assert results_df.select("record_id", "title").collect() == [
        (-1, "Split")
    ] and fetched_ids == [-1]


def test_bitmap_intersection_matches_set_intersection(spark, either_plan):
    rng = random.Random(2)
    boundary_values = [
        -(2**63),
        -32_769,
        -32_768,
        -1,
        0,
        1,
        63,
        64,
        32_767,
        32_768,
        2**40,
        2**63 - 1,
    ]
    universe = [
        *boundary_values,
        *rng.sample(range(-100_000, 100_000), 300),
        *range(1_000, 1_200),
    ]
    sets_by_key = {
        key: [set(rng.sample(universe, 350)) for _ in range(key)] for key in (1, 2, 3)
    } | {4: [set(boundary_values), set()]}
    rows = [
        (key, set_no, len(sets), item)
        for key, sets in sets_by_key.items()
        for set_no, items in enumerate(sets)
        for item in items
    ]
    rows += rows[::2]
    df = materialize(spark.createDataFrame(rows, ["key", "set_no", "n_sets", "item"]))
    expected = [
        row for row in rows if all(row[3] in items for items in sets_by_key[row[0]])
    ]
    assert_same_rows(intersect_sets(df, *df.columns), expected)


def test_wildcard_expansion_matches_full_scan_with_few_candidates(spark, grown_index):
    patterns = [
        "*tion",
        "*a*",
        "*ab*",
        "s*",
        "?",
        "??t",
        "*",
        "a*b?*e",
        "*_",
        "*%",
        "?tion",
        "*zzz*a",
        "n?t*n",
        "*ill*",
    ]
    patterns_df = spark.createDataFrame(
        [*(("kw", pattern) for pattern in patterns), ("zz", "*"), (None, "*")],
        ["field", "word"],
    )
    terms = [
        row.term for row in grown_index.vocabulary().where("field = 'kw'").collect()
    ]
    expected = [
        ("kw", pattern, term)
        for pattern in patterns
        for term in terms
        if fnmatchcase(term, pattern)
    ]
    assert_same_rows(grown_index.trigrams.expand(patterns_df), expected)
    assert (
        3
        <= grown_index.trigrams.candidates(patterns_df.where("word = '*tion'")).count()
        < len(terms) / 100
    )


def test_pruning_avoids_shuffling_high_frequency_terms(spark, tmp_path):
    words_sql = "if(id % 10 > 0, 'sea', ''), if(id % 3 > 0, 'salt', ''), if(id % 97 = 0, 'kraken', ''), 'w' || id % 2000"
    files_df = spark.range(40_000).selectExpr(
        "id", "'x.txt'", f"concat_ws(' ', 'book\nabstract', {words_sql})"
    )
    documents_df = parse_documents(files_df.toDF("file_id", "file_name", "file_text"))
    index = indexing.build_document_index(documents_df, str(tmp_path))
    query_texts = [
        "sea kraken",
        "sea",
        "sea w7",
        "salt sea kraken w5 zzz",
        "w1 w2 w3 w4 w5 w6 sea salt",
    ]
    queries_df = materialize(
        spark.createDataFrame(list(enumerate(query_texts)), ["query_id", "query_text"])
    )

    baseline, baseline_shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: top_k_by_score(
            score_candidates(index, queries_df), "weight", 100
        ).collect(),
    )
    with settings(spark, {MAX_GROUP_ROWS.key: "10000"}):
        pruned, pruned_shuffle_rows = measure_shuffle_rows(
            spark, lambda: get_top_candidates(index, queries_df, 100).collect()
        )
    assert_same_rows(pruned, baseline)
    assert len(baseline) == 500 and pruned_shuffle_rows < baseline_shuffle_rows / 20


@pytest.mark.parametrize("k", [1, 7])
def test_max_score_pruning_preserves_top_k_with_unequal_weights(spark, k):
    rng = random.Random(k)
    posting_lists = {
        term: rng.sample(range(300), rng.choice([2, 6, 30, 100, 280]))
        for term in range(25)
    }
    weights = [
        (term, item, rng.randint(0, 4) * (300 // len(items)) / 4)
        for term, items in posting_lists.items()
        for item in items
    ]
    query_terms = [
        (query, term)
        for query in range(60)
        for term in rng.choices(range(25), k=rng.randint(1, 5))
    ]
    postings_df = materialize(
        spark.createDataFrame(weights, ["term", "item", "weight"])
    )
    bounds_df = postings_df.groupBy("term").agg(
        count("*"), F.min("weight"), F.max("weight")
    )
    terms_df = bounds_df.toDF("term", "df", "least", "most").join(
        spark.createDataFrame(query_terms, ["query", "term"]), "term"
    )

    compute_top_k = partial(
        best_sums,
        materialize(terms_df),
        partial(skew_join, postings_df, on=["term"]),
        ["query"],
        "item",
        k,
    )
    with settings(spark, {MAX_GROUP_ROWS.key: "1"}):
        pruned = compute_top_k().collect()
    assert_same_rows(pruned, compute_top_k())


def test_bloom_filter_keeps_all_matching_keys_and_limits_shuffle(spark):
    df = materialize(spark.range(50_000))
    keys_df = spark.range(0, 50_000, 100).selectExpr("int(id) AS id")
    with settings(spark, LARGE_DATA_CONF):
        assert apply_bloom_filter(df, keys_df).agg(
            count_if(col("id") % 100 == 0), count("*") < 1_500
        ).first() == (500, True)
        row_counts, shuffle_rows = measure_shuffle_rows(
            spark, lambda: [split_df.count() for split_df in split_by_keys(df, keys_df)]
        )
    assert row_counts == [500, 49_500] and shuffle_rows < 5_000


def test_deduplicate_by_key_keeps_one_row_per_non_null_key(spark, either_plan):
    df = materialize(
        spark.createDataFrame(
            [(1, "b"), (1, "a"), (1, "a"), (2, "c"), (None, "d")], ["id", "value"]
        )
    )
    assert_same_rows(deduplicate_by_key(df, "id", ["value"]), [(1, "a"), (2, "c")])
