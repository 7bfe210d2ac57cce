"""Build, incrementally refresh and track the history of the stored catalogue of books and their authors' countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from litdex.operators.catalogue import (
    CATALOGUE_COLUMNS,
    ENTITY_COLUMNS,
    add_countries,
    select_books,
    enrich_books,
    parse_leads,
    select_writers,
)
from litdex.operators.joins import prefilter_for_join, select_affected_rows
from litdex.operators.revisions import (
    diff_catalogues,
    build_book_history,
    get_latest_edits,
)
from litdex.sources.store import Store, Table

# The parsed fields and revision of every page, stored so that a refresh parses only the edits.
PARSED_PAGES = Table("readings", key=("page_id",))
CATALOGUE = Table("catalogue", key=("book_page_id",))
HISTORY = Table("history")


def save_catalogue(pages: DataFrame, path: str) -> DataFrame:
    """Build the catalogue at ``path``, overwriting any existing one, and return the saved table."""
    with Store(pages.sparkSession, path).replace() as commit:
        return commit.write(
            CATALOGUE, enrich_books(commit.write(PARSED_PAGES, _parse_pages(pages)))
        )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Return the current rows of the catalogue at ``path``."""
    return Store(spark, path).head().read(CATALOGUE)


def refresh_catalogue(edits: DataFrame, path: str) -> DataFrame:
    """Apply the change feed to the catalogue, and return the rows that were added, removed or changed.

    The join is recomputed only for edited books and for books whose author matches an edited writer
    page, either before or after the edit.
    """
    with Store(edits.sparkSession, path).update() as commit:
        old_pages = commit.read(PARSED_PAGES)
        old_catalogue = commit.read(CATALOGUE)
        edited_pages = commit.write(
            PARSED_PAGES, _parse_pages(get_latest_edits(edits, old_pages))
        )
        replaced_pages = old_pages.join(edited_pages, "page_id", "left_semi")
        unedited_pages = old_pages.join(edited_pages, "page_id", "left_anti")

        dependent_books = select_affected_rows(
            select_books(unedited_pages),
            select_writers(edited_pages.unionByName(replaced_pages)),
            ["author"],
        )
        books = (
            select_books(edited_pages)
            .unionByName(dependent_books)
            .withColumnRenamed("page_id", "book_page_id")
        )
        writers = prefilter_for_join(
            select_writers(edited_pages.unionByName(unedited_pages)), books, ["author"]
        )
        enriched_books = add_countries(books, writers).select(*CATALOGUE_COLUMNS)

        edited_ids = edited_pages.select(col("page_id").alias("book_page_id"))
        upserted_rows = commit.write(CATALOGUE, enriched_books, clear=edited_ids)
    affected_ids = edited_ids.unionByName(upserted_rows.select("book_page_id"))
    return diff_catalogues(
        select_affected_rows(old_catalogue, affected_ids, ["book_page_id"]),
        upserted_rows,
    )


def save_history(pages: DataFrame, edits: DataFrame, path: str) -> DataFrame:
    """Write one row per book and period of unchanged attributes (SCD type 2) to ``path``, and return the saved table."""
    with Store(pages.sparkSession, path).replace() as commit:
        return commit.write(HISTORY, build_book_history(pages, edits))


def _parse_pages(pages: DataFrame) -> DataFrame:
    return parse_leads(pages).select(*ENTITY_COLUMNS, "revision_id")
