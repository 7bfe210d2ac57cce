"""The two pipelines from an XML dump to search results. Each stage reads the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession

from litdex.operators.ranking import assign_ordered_ids
from litdex.operators.word_lists import WordList
from litdex.plans.extraction import write_documents, write_record_file
from litdex.plans.indexing import build_document_index, build_record_index
from litdex.plans.searching import run_searches
from litdex.sources.tables import read_queries


def run_fielded_pipeline(
    spark: SparkSession,
    dump_path: str,
    stop_words: str,
    queries: str,
    output: str,
    *,
    search_only: bool = False,
) -> DataFrame:
    """Write ``records``, ``index`` and ``results`` under ``output``, and return the results.

    With ``search_only``, skip the dump and query the index from an earlier run;
    raise ``OutputNotFoundError`` if there is none.
    """
    index_path = f"{output}/index"
    if not search_only:
        record_texts = write_record_file(spark, dump_path, f"{output}/records")
        # Assign ids in text order, so that duplicates and file order do not affect which record represents a book.
        records = assign_ordered_ids(
            record_texts.distinct(), ["record_text"], "record_id"
        )
        build_record_index(records, WordList.read(spark, stop_words), index_path)
    return run_searches(
        read_queries(spark, queries), "fielded", index_path, f"{output}/results"
    ).drop("record_id")


def run_abstract_pipeline(
    spark: SparkSession,
    dump_path: str,
    genres: str,
    stop_words: str,
    queries: str,
    output: str,
) -> DataFrame:
    """Write ``documents``, ``index`` and ``results`` under ``output``, and return the results."""
    genre_list = WordList.read(spark, genres)
    stop_list = WordList.read(spark, stop_words)
    documents = write_documents(
        spark, dump_path, genre_list, stop_list, f"{output}/documents"
    )
    index_path = f"{output}/index"
    build_document_index(
        assign_ordered_ids(
            documents.drop("histogram"), ["file_name", "kind"], "file_id"
        ),
        index_path,
    )
    return run_searches(
        read_queries(spark, queries), "abstract", index_path, f"{output}/results"
    ).drop("file_id")
