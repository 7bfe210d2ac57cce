"""Tests that trigrams are sorted in bounded partitions, even though the vocabulary is small on disk. All data is synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, substring_index

from litdex.operators.word_lists import WordList
from litdex.plans import indexing
from litdex.settings import MAX_SORT_ROWS
from litdex.sources.document_files import parse_documents
from litdex.sources.store import Store
from tests.support import assert_same_rows, settings

SORT_ROWS = 2_000


def assert_trigrams_written_in_bounded_partitions(spark, path, vocabulary_df):
    trigrams_df = Store(spark, path).head().read(indexing.TRIGRAMS)
    task_counts_df = (
        trigrams_df.select(substring_index(input_file_name(), "/", -1).alias("task"))
        .groupBy("task")
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] < 1.5 * SORT_ROWS
    padded_terms = [
        (field, term, f"\n{term}\n\n")
        for field, term in vocabulary_df.select("field", "term").collect()
    ]
    expected = {
        (field, padded[i : i + 3], term)
        for field, term, padded in padded_terms
        for i in range(len(padded) - 2)
    }
    assert len(expected) > 5 * SORT_ROWS
    assert_same_rows(trigrams_df.select("field", "gram", "term"), expected)


def test_document_index_sorts_trigrams_in_bounded_partitions(spark, tmp_path):
    files_df = spark.range(500).selectExpr(
        "id", "'x.txt'", "'book\ntitle t' || id || '\nabstract ' || md5(string(id))"
    )
    documents_df = parse_documents(files_df.toDF("file_id", "file_name", "file_text"))
    with settings(spark, {MAX_SORT_ROWS.key: str(SORT_ROWS)}):
        index = indexing.build_document_index(
            documents_df, str(tmp_path), trigrams=True
        )
    assert_trigrams_written_in_bounded_partitions(
        spark, str(tmp_path), index.vocabulary()
    )


def test_incremental_record_index_sorts_trigrams_in_bounded_partitions(spark, tmp_path):
    path = str(tmp_path)
    stop_words = WordList(spark.sql("SELECT 'the'"))
    record_text_sql = (
        "'title\tt' || id || '\nauthor\tBo\nabstract\t' || md5(string(id))"
    )
    records_df = spark.range(600).selectExpr(
        "id AS record_id", f"{record_text_sql} AS record_text"
    )
    with settings(spark, {MAX_SORT_ROWS.key: str(SORT_ROWS)}):
        indexing.build_record_index(
            records_df.where("record_id < 300"), stop_words, path, trigrams=True
        )
        with Store(spark, path).update() as commit:
            indexing.add_records(
                commit, records_df.where("record_id >= 300"), stop_words
            )
    assert_trigrams_written_in_bounded_partitions(
        spark, path, indexing.open_record_index(spark, path).vocabulary()
    )
