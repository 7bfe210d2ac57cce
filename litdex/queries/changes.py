"""Queries that build a dataset from the dump and then apply the ``page_edits`` change feed to it."""

from pyspark.sql import DataFrame, SparkSession

from litdex.plans import catalogue, page_table, word_index
from litdex.queries.inputs import Inputs
from litdex.sources.scratch import scratch_path


def merge_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed's inserts, updates and deletes into the page table, and return the non-deleted pages."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "pages")
    page_table.save_pages(inputs.table("dump_pages"), path)
    page_table.merge_edits(inputs.table("page_edits"), path)
    return page_table.read_pages(spark, path)


def catalogue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the saved catalogue and return the changes, including books affected only by an edit to their writer."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "catalogue")
    catalogue.save_catalogue(inputs.texts("dump_pages"), path)
    return catalogue.refresh_catalogue(inputs.table("page_edits"), path)


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved abstract word index for the edited pages only, and return its entries."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "index")
    genres = inputs.genres()
    stop_words = inputs.stop_words()
    word_index.build_word_index(inputs.texts("dump_pages"), genres, stop_words, path)
    return word_index.update_word_index(
        inputs.table("page_edits"), genres, stop_words, path
    ).read(word_index.ENTRIES)


def book_field_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each version of a book's fields with its validity interval (SCD Type 2)."""
    inputs = Inputs(spark, data_dir)
    path = scratch_path(spark, "history")
    return catalogue.save_history(
        inputs.texts("dump_pages"), inputs.texts("page_edits"), path
    )
