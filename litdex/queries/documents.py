"""Queries on the book and writer files in ``doc_files``."""

from pyspark.sql import DataFrame, SparkSession

from litdex.operators import document_index, genres, similarity, sketches
from litdex.plans.indexing import build_document_index
from litdex.plans.validation import check_documents
from litdex.queries.inputs import Inputs
from litdex.sources.document_files import unrecognised_files
from litdex.sources.scratch import scratch_path


def read_doc_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the files into one typed table, and report those that are neither a book nor a writer."""
    return check_documents(
        Inputs(spark, data_dir).texts("doc_files"), scratch_path(spark, "report")
    ).drop("file_name")


def unrecognised_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that are neither a book nor a writer."""
    return unrecognised_files(Inputs(spark, data_dir).documents())


def doc_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index of the documents and return its postings."""
    return build_document_index(
        Inputs(spark, data_dir).documents(), scratch_path(spark, "index")
    ).read_postings()


def unicode_word_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every indexed value at Unicode word boundaries, and report differences from the plain tokeniser."""
    return document_index.compare_term_rules(Inputs(spark, data_dir).documents())


def collection_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's collection frequency across all abstracts, and its IDF weight."""
    return document_index.compute_word_statistics(
        Inputs(spark, data_dir).document_index()
    )


def top_keywords_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five most distinctive keywords from each book's abstract."""
    return document_index.extract_top_keywords(Inputs(spark, data_dir).document_index())


def genre_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each book with the entries of the genre list that appear in its free-text genre field."""
    inputs = Inputs(spark, data_dir)
    return genres.tag_genres(inputs.books(), inputs.genres())


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five similar books per book, requiring an abstract cosine similarity of at least 0.5."""
    return similarity.recommend_similar_documents(Inputs(spark, data_dir).books())


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct abstract words per decade and overall, for index sizing."""
    return sketches.estimate_vocabulary(Inputs(spark, data_dir).books())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: heavy hitters that account for at least 0.1% of all abstract words."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_frequent_words(inputs.books(), inputs.stop_words())


def approx_page_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page count quantiles per genre."""
    return sketches.estimate_page_quantiles(Inputs(spark, data_dir).books())
