"""Queries on the book records and the fielded index built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from litdex.operators import records, vocabulary
from litdex.operators.record_index import (
    TERM_KEY,
    invert_term_vectors,
    compute_term_statistics,
    build_term_vectors,
)
from litdex.plans.indexing import build_record_index
from litdex.plans.validation import check_records
from litdex.queries.inputs import Inputs
from litdex.sources.record_files import incomplete_records
from litdex.sources.scratch import materialize, scratch_path


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record into its seven raw fields and report the records that are not ``complete``."""
    return check_records(
        Inputs(spark, data_dir).texts("book_records"), scratch_path(spark, "report")
    )


def incomplete_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete records with the names of their missing fields."""
    return incomplete_records(Inputs(spark, data_dir).parsed_records())


def normalise_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each record's author, genre and country for indexing and display."""
    return records.normalise(Inputs(spark, data_dir).parsed_records())


def record_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keywords from each record's abstract, removing templates, markup and stop words."""
    stored_df = Inputs(spark, data_dir).stored_records()
    return stored_df.select(
        "record_id", "keywords", array_size("keywords").alias("n_keywords")
    )


def distinct_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by title and author, collecting the countries across duplicates."""
    return records.deduplicate_records(normalise_records(spark, data_dir))


def books_by_country_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct books and authors by the author's country and the decade of publication."""
    return records.count_by_country_and_decade(Inputs(spark, data_dir).parsed_records())


def record_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the positional index of title, author, genre, country and keywords, and return its postings."""
    inputs = Inputs(spark, data_dir)
    index = build_record_index(
        inputs.texts("book_records"), inputs.stop_words(), scratch_path(spark, "index")
    )
    return index.read_postings().select(*TERM_KEY, "record_id", "tf", "positions")


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms in each index field with their document and term frequencies."""
    term_vectors = build_term_vectors(
        Inputs(spark, data_dir).stored_records(), positions=False
    )
    return compute_term_statistics(invert_term_vectors(term_vectors)).drop(
        "last_record_id"
    )


def index_field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each index field."""
    return vocabulary.summarise_fields(
        build_term_vectors(Inputs(spark, data_dir).stored_records(), positions=False)
    )


def term_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autocomplete table: the five most frequent terms per field and prefix of one to four characters."""
    return vocabulary.build_autocomplete_table(
        _get_document_frequencies(spark, data_dir)
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for logged search terms that have no matches."""
    search_log = Inputs(spark, data_dir).texts("search_log")
    return vocabulary.suggest_spellings(
        _get_document_frequencies(spark, data_dir), search_log
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations (keywords adjacent far more often than by chance) to suggest as phrase searches."""
    return vocabulary.find_collocations(Inputs(spark, data_dir).stored_records())


def _get_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(term_dictionary(spark, data_dir).select(*TERM_KEY, "df"))
