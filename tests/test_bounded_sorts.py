"""Test that rows sorted per task stay bounded even when postings and hits are small on disk. All data is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    input_file_name,
    lit,
    spark_partition_id,
    substring_index,
)

from litdex.operators.barriers import estimate_sort_partitions
from litdex.operators.fielded_search import search_with_operators
from litdex.operators.syntax_search import match_records
from litdex.operators.word_lists import WordList
from litdex.plans import indexing
from litdex.settings import BUCKET_BYTES, MAX_SORT_ROWS
from litdex.sources.document_files import parse_documents
from litdex.sources.store import Store
from tests.support import assert_same_rows, settings

SORT_ROWS = 500
N_BOOKS = 2_000
SMALL_SORT_CONF = {MAX_SORT_ROWS.key: str(SORT_ROWS)}


@pytest.fixture
def stop_words(spark):
    return WordList(spark.sql("SELECT 'the'"))


@pytest.fixture
def records(spark):
    """Single-partition book records with one author and genre; all abstracts contain "sea", every third also "war"."""
    abstract_expr = "if(id % 3 = 0, 'sea war', 'sea')"
    text_expr = f"'title\tt' || id || '\nauthor\tBo\ngenre\tsaga\nnationality\tIs\nabstract\t' || {abstract_expr}"
    return spark.range(0, N_BOOKS, 1, 1).selectExpr(
        "id AS record_id", f"{text_expr} AS record_text"
    )


def max_rows_per_task(df, task_col):
    return (
        df.select(task_col.alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def assert_postings_written_in_bounded_partitions(postings_df, id_col, expected):
    assert (
        max_rows_per_task(postings_df, substring_index(input_file_name(), "/", -1))
        < 1.5 * SORT_ROWS
    )
    assert_same_rows(postings_df.select("field", "term", id_col), expected)


@pytest.mark.parametrize("bucket_bytes", [BUCKET_BYTES.default, 8_000])
def test_record_postings_are_sorted_in_bounded_partitions_on_build_append_and_compaction(
    spark, tmp_path, records, stop_words, bucket_bytes
):
    store = Store(spark, str(tmp_path))
    common_terms = [("a", "bo"), ("g", "saga"), ("c", "is"), ("kw", "sea")]
    expected = [
        (*term, book_id)
        for book_id in range(N_BOOKS)
        for term in (("t", f"t{book_id}"), *common_terms)
    ]
    expected += [("kw", "war", book_id) for book_id in range(0, N_BOOKS, 3)]
    with settings(spark, {**SMALL_SORT_CONF, BUCKET_BYTES.key: str(bucket_bytes)}):
        indexing.build_record_index(
            records.where("record_id % 2 = 0"), stop_words, store.path
        )
        with store.update() as commit:
            indexing.add_records(commit, records.where("record_id % 2 = 1"), stop_words)
        assert_postings_written_in_bounded_partitions(
            store.head().read(indexing.POSTINGS), "record_id", expected
        )
        store.compact()
        assert_postings_written_in_bounded_partitions(
            store.head().read(indexing.POSTINGS), "record_id", expected
        )


def test_document_postings_are_sorted_in_bounded_partitions(spark, tmp_path):
    text_expr = "'book\ntitle t' || id || '\nauthor Bo\nabstract sea'"
    files_df = spark.range(0, N_BOOKS, 1, 1).selectExpr("id", "'x'", text_expr)
    documents_df = parse_documents(files_df.toDF("file_id", "file_name", "file_text"))
    with settings(spark, SMALL_SORT_CONF):
        index = indexing.build_document_index(documents_df, str(tmp_path))
    common_terms = [("file_name", "x"), ("author", "bo"), ("abstract", "sea")]
    expected = [
        (*term, book_id)
        for book_id in range(N_BOOKS)
        for term in (("title", f"t{book_id}"), *common_terms)
    ]
    assert_postings_written_in_bounded_partitions(
        index.read_postings(), "file_id", expected
    )


def test_common_term_hits_are_scored_in_bounded_partitions(
    spark, tmp_path, records, stop_words
):
    index = indexing.build_record_index(
        records, stop_words, str(tmp_path), trigrams=True
    )
    queries = [(1, "+sea -war"), (2, '"sea war"')]
    clauses_df = spark.createDataFrame(
        queries, "query_id bigint, query_text string"
    ).withColumn("search_field", lit("kw"))
    queries_df = clauses_df.withColumn(
        "query_text", format_string("g: saga;kw: (%s)", "query_text")
    )
    expected = [(1 if book_id % 3 else 2, book_id) for book_id in range(N_BOOKS)]
    with settings(spark, {MAX_SORT_ROWS.key: str(N_BOOKS)}):
        hits_df = match_records(index, clauses_df)
        assert max_rows_per_task(hits_df, spark_partition_id()) < N_BOOKS / 4
        assert_same_rows(hits_df.select("query_id", "record_id"), expected)
        assert_same_rows(
            search_with_operators(index, queries_df).select("query_id", "record_id"),
            expected,
        )


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"),
    [(0, 1), (499, 1), (9_999, 20), (399_999, 200), (999_999, 500)],
)
def test_partition_size_grows_at_most_4x_to_allow_bypass_merge_shuffle(
    spark, n_rows, n_tasks
):
    with settings(spark, SMALL_SORT_CONF):
        assert estimate_sort_partitions(spark.range(n_rows)) == n_tasks
